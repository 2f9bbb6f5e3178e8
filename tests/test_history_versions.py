"""Archive, compaction and withdrawal: no row is lost or doubled, also when a job stops between two writes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintager import schemas
from vintager.operators import quality, versions
from vintager.plans import refresh
from vintager.session import fresh_folder
from vintager.sinks import warehouse
from vintager.sinks.warehouse import HistoryError, Warehouse
from vintager.sources import tables


def rows(df) -> Counter:
    plain = lambda x: x + 0.0 if isinstance(x, float) else x  # -0 is 0
    return Counter(str(tuple(map(plain, r))) for r in df.select(*schemas.HISTORY_COLUMNS).collect())


def pulls(spark, *found):
    """Made-up pulls: (day of January, city, forecast day, maximum)."""
    full = [
        {"date_updated": dt.datetime(2026, 1, day, 6, tzinfo=dt.timezone.utc), "city": city, "time": time, "temperature_2m_max": high}
        for day, city, time, high in found
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.HISTORY_COLUMNS) for r in full], schemas.HISTORY)


JOBS = {
    "archive": lambda wh: wh.archive_history(dt.datetime(2026, 6, 1)),
    "compact": lambda wh: wh.compact_history(),
    "withdraw": lambda wh: wh.withdraw_history(dt.datetime(2026, 3, 1), dt.datetime(2026, 8, 1)),
}


def adopted(spark, root) -> Warehouse:
    """A warehouse over every twentieth pull day, as each day makes a folder."""
    folder = fresh_folder(spark, "tables")
    days = F.unix_date(F.col("date_updated").cast("date")) % 20 == 3
    tables.history(spark, root).where(days).write.parquet(tables.table_path(folder, "pull_history"))
    wh = Warehouse.fresh(spark, "versions")
    wh.adopt_history(tables.table_path(folder, "pull_history"))
    return wh


def test_archive_of_small_rows(spark):
    wh = Warehouse.fresh(spark, "archive")
    old, tied = (1, "a", "2026-01-05", 1.0), (4, "a", "2026-01-05", 3.0)
    history = pulls(spark, old, old, (2, "a", "2026-01-05", 2.0), tied, (4, "a", "2026-01-05", 4.0), (1, None, None, 5.0), (3, None, None, 6.0), (9, "b", "x", 7.0), (8, "b", "x", 7.0))
    wh.append_history(history)
    wh.archive_history(dt.datetime(2026, 1, 3))
    gone = pulls(spark, old, old, (2, "a", "2026-01-05", 2.0), (1, None, None, 5.0))
    assert rows(wh.archived_history()) == rows(gone)
    assert rows(wh.raw_history()) == rows(history) - rows(gone)
    wh.archive_history(dt.datetime(2026, 1, 3))
    assert rows(wh.archived_history()) == rows(gone)
    wh.append_history(pulls(spark, old))  # a late batch stays visible
    assert rows(wh.raw_history()) == rows(history) - rows(gone) + rows(pulls(spark, old))
    wh.archive_history(dt.datetime(2026, 1, 10))
    assert rows(wh.whole_history()) == rows(history) + rows(pulls(spark, old))
    assert rows(wh.raw_history()) == rows(pulls(spark, tied, (4, "a", "2026-01-05", 4.0), (3, None, None, 6.0), (9, "b", "x", 7.0)))


def test_archive_and_time_travel_over_stored_tables(spark, odd):
    wh = adopted(spark, odd)
    before = wh.raw_history()
    wh.archive_history(dt.datetime(2026, 6, 1))
    assert sum(rows(wh.archived_history()).values()) > 0
    assert rows(wh.whole_history()) == rows(before)
    assert rows(versions.latest_per_key(wh.raw_history())) == rows(versions.latest_per_key(before))
    past = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    assert rows(versions.as_of_snapshot(wh.whole_history(), past)) == rows(versions.as_of_snapshot(before, past))


def test_compaction_proves_that_no_row_is_lost(spark, odd, monkeypatch):
    wh = adopted(spark, odd)
    before = rows(wh.raw_history())
    proof = wh.compact_history().collect()
    assert sum(r["rows_before"] for r in proof) == sum(before.values()) > len(before)
    assert all(r["rows_after"] == r["distinct_rows"] and r["missing_rows"] == 0 for r in proof)
    assert rows(wh.raw_history()) == Counter(set(before))
    assert all(r["rows_before"] == r["rows_after"] for r in wh.compact_history().collect())
    write = wh._write_history
    monkeypatch.setattr(wh, "_write_history", lambda df, path: write(df.where("city <> 'Kestrel Harbour'"), path))  # loses rows
    with pytest.raises(HistoryError):
        wh.compact_history()
    assert rows(wh.raw_history()) == Counter(set(before))


def test_withdrawn_rows_can_be_loaded_again(spark, odd):
    wh = adopted(spark, odd)
    before = rows(wh.raw_history())
    JOBS["withdraw"](wh)
    left, taken = rows(wh.raw_history()), rows(wh.withdrawn_history())
    assert left and taken and left + taken == before
    JOBS["withdraw"](wh)
    assert rows(wh.withdrawn_history()) == taken
    wh.append_history(wh.withdrawn_history())
    assert rows(wh.raw_history()) == before


@pytest.mark.parametrize("job", JOBS)
def test_a_job_that_stops_before_the_switch_changes_nothing(spark, odd, monkeypatch, job):
    wh = adopted(spark, odd)
    wh.append_history(pulls(spark, (1, "a", "2026-01-05", 1.0), (2, "a", "2026-01-05", 2.0)))
    before = rows(wh.raw_history())
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            JOBS[job](wh)
    again = Warehouse(spark, wh.root)
    assert rows(again.raw_history()) == rows(again.whole_history()) == before
    JOBS[job](again)
    assert rows(again.whole_history()) + rows(again.withdrawn_history()) == (Counter(set(before)) if job == "compact" else before)


def test_one_spelling_for_each_place(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "city-keys")
    wh.load_codes(spark.createDataFrame([(1, "Clear")], schemas.WEATHER_CODES))
    day = "2026-01-05"
    wh.append_history(pulls(spark, (1, "Åre", day, 1.0), (1, "Åre", day, 1.0), (2, "åre ", day, 2.0), (2, "Åre", day, 0.5), (3, "b", day, 3.0), (3, "B", day, 4.0), (1, None, day, 5.0)))
    wh.archive_history(dt.datetime(2026, 1, 2))
    before = rows(wh.whole_history().drop("city").withColumn("city", F.lit(None)))
    wh.replace_locations(spark.createDataFrame([("åre ", 1.0, 2.0), ("b", 1.0, 3.0), ("New", 1.0, 4.0), ("new", 1.0, 4.0), (None, 1.0, 4.0)], schemas.LOCATIONS))
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.repair_city_keys(wh, dt.date(2026, 1, 5))
    assert wh.raw_history().where("city = 'åre '").count() == 1
    for tied in (0.5, 2.0):  # the second run finds one spelling, so that the measures decide between tied rows
        found = {(r["city"], r["old_city"], r["temperature_2m_max"]) for r in refresh.repair_city_keys(wh, dt.date(2026, 1, 5)).collect()}
        assert found == {("Åre", "Åre", tied), ("B", "B", 4.0), (None, None, 5.0)}
        assert quality.city_key_variants(wh.whole_history()).isEmpty()
        assert rows(wh.whole_history().drop("city").withColumn("city", F.lit(None))) == before
        assert sorted(str(r["city"]) for r in wh.locations().collect()) == ["B", "New", "New", "None", "Åre"]
        assert {r["city"] for r in wh.mart().collect()} == {"Åre", "B", None}


def test_one_large_batch_is_compacted_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_A_TASK", 100, raising=False)
    wh = Warehouse.fresh(spark, "test-large-batch")
    days = [(5, city, f"2026-01-{day:02}", 1.0) for city in map(str, range(40)) for day in range(5, 15)]
    wh.append_history(pulls(spark, *days, *days))
    before = wh.raw_history().distinct()
    proof = wh.compact_history().collect()
    assert [(r.rows_before, r.distinct_rows, r.rows_after, r.missing_rows) for r in proof] == [(800, 400, 400, 0)]
    assert rows(wh.raw_history()) == rows(before)
    assert len(wh.raw_history().inputFiles()) > 4
