"""The refresh pipeline, sinks and fetch: reruns, failed runs, bad ranges and retries."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vintager import schemas
from vintager.operators import history as hist
from vintager.operators import ingest, mart, quality, versions
from vintager.plans import params, refresh
from vintager.session import write_text
from vintager.sinks.warehouse import Warehouse
from vintager.sources import fetch, tables


def _warehouse(spark, root):
    wh = Warehouse.fresh(spark, "test")
    wh.append_history(tables.history(spark, root))
    wh.load_codes(tables.weather_codes(spark, root))
    return wh


def _loaded_run(outcomes):
    """The newest run that extracted rows."""
    s = ingest.run_summary(outcomes).where("row_count > 0").orderBy(F.col("date_updated").desc()).first()
    return int(s["run_id"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_refresh_twice_appends_twice_and_keeps_the_mart(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    run_id = _loaded_run(outcomes)
    wh = _warehouse(spark, sf0001)
    before = wh.raw_history().count()
    batch = ingest.extract_batch(outcomes, [run_id]).count()
    first = _rows(refresh.daily_refresh(wh, outcomes, run_id, dt.date(2026, 8, 31)))
    assert batch > 0 and wh.raw_history().count() == before + batch
    second = _rows(refresh.daily_refresh(wh, outcomes, run_id, dt.date(2026, 8, 31)))
    assert wh.raw_history().count() == before + 2 * batch
    assert first == second
    log = wh.run_log().collect()
    assert len(log) == 2 and {r.run_mode for r in log} == {"Auto"}
    assert {r.run_status for r in log} <= {"Success", "Warning"}
    checks = {r.check_name for r in wh.spark.read.parquet(wh.path("test_failures", "quality_summary")).collect()}
    assert checks == set(refresh.quality.CHECK_NAMES)


def test_keys_outside_the_batch_keep_their_rows(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    run_id = _loaded_run(outcomes)
    wh = _warehouse(spark, sf0001)
    old = mart.forecast_mart(wh.raw_history(), wh.codes())
    new = refresh.daily_refresh(wh, outcomes, run_id, dt.date(2026, 8, 31))
    batch = ingest.extract_batch(outcomes, [run_id]).select(
        "city", F.col("time").try_cast("date").alias("forecast_date")
    ).distinct()
    def untouched(m):
        cond = m["city"].eqNullSafe(batch["city"]) & m["forecast_date"].eqNullSafe(batch["forecast_date"])
        return m.join(batch, cond, "left_anti")

    untouched_old, untouched_new = untouched(old), untouched(new)
    assert untouched_new.count() > 0
    assert untouched_old.exceptAll(untouched_new).count() == 0
    assert untouched_new.exceptAll(untouched_old).count() == 0


def test_a_run_where_every_fetch_failed_logs_an_error_and_loads_nothing(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    failed = outcomes.withColumn("payload", F.lit(None).cast("string")).withColumn("run_id", F.lit(99).cast("bigint"))
    wh = _warehouse(spark, sf0001)
    before = wh.raw_history().count()
    refresh.daily_refresh(wh, failed, 99, dt.date(2026, 8, 31))
    assert wh.raw_history().count() == before
    (row,) = wh.run_log().collect()
    assert (row.run_status, row.run_message, row.row_count) == ("Error", "All locations failed to extract", 0)


def test_a_run_with_no_outcomes_still_logs_one_row(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    none = tables.fetch_outcomes(spark, sf0001).where("false")
    refresh.daily_refresh(wh, none, 12345, dt.date(2026, 8, 31))
    (row,) = wh.run_log().collect()
    assert row.run_status == "Error" and row.row_count == 0


def test_backfill_rejects_a_bad_range_before_writing(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    wh = _warehouse(spark, sf0001)
    before = wh.raw_history().count()
    with pytest.raises(ingest.RangeError):
        refresh.backfill_range(wh, outcomes, 1, "2026-07-20", "2026-07-01")
    with pytest.raises(ingest.RangeError):
        refresh.backfill_range(wh, outcomes, 1, "2026-02-30", "2026-03-01")
    assert wh.raw_history().count() == before
    assert not wh._exists(("main", "run_history_log"))


def test_backfill_logs_manual_mode_and_the_requested_range(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    run_id, start, end = params.oldest_valid_run(ingest.run_summary(outcomes))
    wh = _warehouse(spark, sf0001)
    refresh.backfill_range(wh, outcomes, run_id, start, end)
    (row,) = wh.run_log().collect()
    assert row.run_mode == "Manual"
    assert (row.min_date_ran.date(), row.max_date_ran.date()) == (start, end)


def test_locations_reload_replaces_every_row(spark, odd):
    wh = Warehouse.fresh(spark, "test-locations")
    src = tables.locations(spark, odd)
    wh.replace_locations(src.limit(3).union(src.limit(3)))
    got = wh.replace_locations(src)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_compaction_keeps_every_version(spark, odd):
    h = tables.history(spark, odd)
    c = hist.history_compaction(h)
    assert c.count() == h.distinct().count()
    a, b = versions.latest_per_key(c), versions.latest_per_key(h)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_partitioned_by_pull_date(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    plan = wh.history().where(F.col("pull_date") == F.lit("2026-08-31").cast("date"))._jdf.queryExecution()
    assert "PartitionFilters: [isnotnull(pull_date" in plan.executedPlan().toString()


def test_request_plan_rejects_bad_manual_ranges(spark, odd):
    locs = tables.locations(spark, odd)
    with pytest.raises(ingest.RangeError):
        ingest.request_plan(locs, ingest.MANUAL, start="2026-01-10", end="2026-01-01")
    with pytest.raises(ingest.RangeError):
        ingest.request_plan(locs, ingest.MANUAL, start="not a date", end="2026-01-01")
    plan = ingest.request_plan(locs, ingest.AUTO, as_of="2026-08-31")
    assert plan.count() == locs.distinct().count()
    assert {(r.start_date, r.end_date) for r in plan.collect()} == {(dt.date(2026, 8, 31), dt.date(2026, 9, 7))}


def _document(days):
    # A made-up response with one value per day, for the tests.
    daily = {n: ["2026-08-31"] * days if n in ("time", "sunrise", "sunset") else [1] * days for n in schemas.DAILY_ARRAYS}
    daily["sunrise"] = ["2026-08-31T13:00"] * days
    daily["sunset"] = ["2026-09-01T02:00"] * days
    return json.dumps({"daily": daily})


# Executors cannot import this test module, so its transport is pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyService:
    """Made up for the test: fails the first two calls per URL, then answers."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        self.calls[url] = self.calls.get(url, 0) + 1
        if self.calls[url] <= 2:
            return 500, None
        return 200, _document(3)


def test_fetch_retries_then_succeeds(spark):
    reqs = spark.createDataFrame(
        [("A", 1.0, 2.0, dt.date(2026, 8, 31), dt.date(2026, 9, 2), "Auto")],
        "city string, lat double, lon double, start_date date, end_date date, run_mode string",
    )
    out = fetch.fetch_forecasts(reqs, run_id=7, transport=FlakyService(), retry_delay=0.0).collect()
    (row,) = out
    assert row.attempts == 3 and row.http_status == 200 and row.error is None and row.payload
    summary = ingest.run_summary(spark.createDataFrame(out, schemas.FETCH_OUTCOMES)).collect()[0]
    assert summary.run_status == "Success" and summary.row_count == 3


def test_bad_documents_are_classified_not_fatal(spark):
    t = dt.datetime(2026, 8, 31, tzinfo=dt.timezone.utc)
    base = (1, "Auto", "2026-08-31", "2026-09-07")
    # Made up for the test: one good document and one of each kind of bad one.
    docs = {
        "ok": _document(2),
        "failed": None,
        "unparseable": '{"daily": {"time": ["2026-08-31"',
        "not_object": "[1, 2]",
        "no_daily": '{"latitude": 1}',
        "null_daily": '{"daily": null}',
        "ragged": json.dumps({"daily": {**json.loads(_document(2))["daily"], "rain_sum": [1]}}),
        "missing_array": json.dumps({"daily": {"time": ["2026-08-31"]}}),
    }
    rows = [(*base, name, 1.0, 2.0, 1, 200, None, t, doc) for name, doc in docs.items()]
    df = spark.createDataFrame(rows, schemas.FETCH_OUTCOMES)
    got = {r.city: (r.outcome, r.day_count) for r in ingest.payload_validation(df).collect()}
    assert got == {
        "ok": ("ok", 2),
        "failed": ("failed", None),
        "unparseable": ("unparseable", None),
        "not_object": ("unparseable", None),
        "no_daily": ("no_daily", None),
        "null_daily": ("no_daily", None),
        "ragged": ("ragged", None),
        "missing_array": ("ragged", None),
    }
    summary = ingest.run_summary(df).collect()[0]
    assert summary.run_status == "Warning" and summary.row_count == 2
    assert summary.run_message.startswith(ingest.PARTIAL_PREFIX)
    assert ingest.extract_batch(df).count() == 2


def test_current_rows_merge_in_place_and_ignore_redelivery(spark, odd):
    h = tables.history(spark, odd)
    cutoff = F.lit("2026-01-01 00:00:00Z").cast("timestamp")
    wh = Warehouse.fresh(spark, "test-current")
    wh.replace_current(versions.latest_per_key(h.where(F.col("date_updated") < cutoff)))
    batch = h.where(F.col("date_updated") >= cutoff)
    once = wh.upsert_current(batch)
    want = versions.latest_per_key(h)
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    twice = wh.upsert_current(batch)
    assert twice.exceptAll(want).count() == 0 and want.exceptAll(twice).count() == 0


def test_compaction_switches_versions_and_appends_follow(spark, odd):
    wh = Warehouse.fresh(spark, "test-compact")
    h = tables.history(spark, odd)
    wh.append_history(h)
    old_location = wh.history_location()
    wh.compact_history()
    compacted = wh.raw_history()
    assert wh.history_location() != old_location
    assert compacted.count() == h.distinct().count()
    assert spark.read.parquet(old_location).count() == h.count()
    wh.append_history(h.limit(5))
    assert wh.raw_history().count() == h.distinct().count() + 5


def test_csv_seed_with_quoted_commas(spark, tmp_path):
    from vintager.sources.seeds import read_seed_csv

    seed = tmp_path / "weather_codes.csv"
    # Made-up seed rows for the test.
    seed.write_text('Code,Description\n0,Clear sky\n1,"Mainly clear, partly cloudy, and overcast"\n1,"Mainly clear, partly cloudy, and overcast"\n')
    codes = read_seed_csv(spark, str(seed))
    assert mart.seed_load(codes).orderBy("code").collect() == [
        (0, "Clear sky"),
        (1, "Mainly clear, partly cloudy, and overcast"),
    ]


def test_refresh_publishes_the_views(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    wh = _warehouse(spark, sf0001)
    refresh.daily_refresh(wh, outcomes, _loaded_run(outcomes), dt.date(2026, 8, 31))
    assert spark.table("forecast_staging").count() == wh.mart().count()
    assert spark.table("run_history_log_view").count() == 1


def test_incremental_refresh_equals_a_full_one(spark, sf0001):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    runs = [r.run_id for r in ingest.run_summary(outcomes).where("row_count > 0").orderBy("date_updated").collect()]
    full, inc = _warehouse(spark, sf0001), _warehouse(spark, sf0001)
    for run_id in runs:
        a = refresh.daily_refresh(full, outcomes, run_id, dt.date(2026, 8, 31))
        b = refresh.daily_refresh(inc, outcomes, run_id, dt.date(2026, 8, 31), incremental=True)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = {tuple(r) for r in spark.read.parquet(full.path("test_failures", "quality_summary")).collect()}
    sb = {tuple(r) for r in spark.read.parquet(inc.path("test_failures", "quality_summary")).collect()}
    assert sa == sb


def test_incremental_refresh_catches_up_with_other_changes(spark, sf0001, monkeypatch):
    outcomes = tables.fetch_outcomes(spark, sf0001)
    runs = [r.run_id for r in ingest.run_summary(outcomes).where("row_count > 0").orderBy("date_updated").collect()]
    day, wh = dt.date(2026, 8, 31), Warehouse.fresh(spark, "test")
    wh.load_codes(tables.weather_codes(spark, sf0001))

    def load(run_id):
        got = refresh.daily_refresh(wh, outcomes, run_id, day, incremental=True)
        want = mart.forecast_mart(wh.raw_history(), wh.codes())
        assert _rows(got) == _rows(want.select(*got.columns))

    load(runs[0])
    refresh.backfill_range(wh, outcomes, runs[-1], "2026-08-01", "2026-08-31")
    load(runs[0])
    with monkeypatch.context() as broken:
        broken.setattr(wh, "upsert_current", lambda batch: 1 / 0)  # stops between the append and the merge
        with pytest.raises(ZeroDivisionError):
            refresh.daily_refresh(wh, outcomes, runs[1], day, incremental=True)
    load(runs[0])
    wh.load_codes(wh.codes().withColumn("description", F.upper("description")).checkpoint())
    load(runs[0])


def test_overwrites_are_full_under_dynamic_partition_overwrite(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    wh.replace_mart(mart.forecast_mart(wh.raw_history(), wh.codes()))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        august = wh.raw_history().where("time like '2026-08%'")
        rebuilt = wh.replace_mart(mart.forecast_mart(august, wh.codes()))
        assert {r[0] for r in rebuilt.select(F.date_format("forecast_date", "yyyy-MM")).distinct().collect()} == {"2026-08"}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_an_empty_history_pointer_is_an_error(spark):
    wh = Warehouse.fresh(spark, "test")
    write_text(spark, wh.path("raw", "_pull_history_location"), "first")
    write_text(spark, wh.path("raw", "_pull_history_location"), "second")
    assert wh.history_location() == "second"
    write_text(spark, wh.path("raw", "_pull_history_location"), "")
    with pytest.raises(RuntimeError):
        wh.history_location()


@pytest.mark.parametrize("text", ["20260101", "2026-W05-1", "2026-1-1", "2026-02-30"])
def test_a_range_needs_whole_dates(text):
    with pytest.raises(ingest.RangeError):
        ingest.requested_range(ingest.MANUAL, start=text, end="2026-12-31")


def test_text_behind_a_document_makes_it_unparseable(spark):
    # Documents made up for the test, most of them broken on purpose.
    good = json.dumps({"daily": {name: [] for name in schemas.DAILY_ARRAYS}})
    texts = [good, f" {good}\n", good + " garbage", good + good, good + ",", good + "]", good + ', "x": 1', good + "}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, payload string")
    found = [r["outcome"] for r in ingest.classified(rows).orderBy("n").collect()]
    assert found == [ingest.OK] * 2 + [ingest.UNPARSEABLE] * 6


def test_of_a_repeated_member_the_last_one_counts(spark):
    # Documents made up for the test.
    daily = json.loads(_document(2))["daily"]
    good, ragged = json.dumps(daily), json.dumps({**daily, "time": []})
    twice = good[:-1] + ', "rain_sum": [7, 8.5]}'
    texts = [f'{{"daily": {ragged}, "daily": {twice}}}', f'{{"daily": {good}, "daily": null}}', f'{{"daily": {good}, "daily": {ragged}}}', '{"daily": 5}', "5", "", "{'daily': 1}"]
    rows = [(i, "Auto" if i else "Manual", "", "", "A", 1.0, 2.0, 1, 200, None, dt.datetime(2026, 1, 1), t) for i, t in enumerate(texts)]
    outcomes = spark.createDataFrame(rows, schemas.FETCH_OUTCOMES)
    found = {r["run_id"]: r["outcome"] for r in ingest.payload_validation(outcomes).collect()}
    assert [found[i] for i in range(7)] == [ingest.OK, ingest.NO_DAILY, ingest.RAGGED, ingest.RAGGED, *[ingest.UNPARSEABLE] * 3]
    assert [r["rain_sum"] for r in ingest.extract_batch(outcomes).collect()] == [7.0, 8.5]
    summary = ingest.run_summary(outcomes.withColumn("run_id", F.lit(1).cast("long"))).first()
    assert (summary["run_mode"], summary["row_count"]) == ("Auto", 2)


def test_the_run_log_returns_the_rows_that_it_gained(spark, odd):
    wh, outcomes = Warehouse.fresh(spark, "test-log"), tables.fetch_outcomes(spark, odd)
    first = refresh.record_runs(wh, outcomes)
    again = refresh.record_runs(wh, outcomes)
    assert first.schema == again.schema == wh.run_log().schema
    assert first.count() == again.count() == outcomes.select("run_id").distinct().count() == wh.run_log().count() / 2


def test_a_rule_with_a_missing_measure_does_not_fire(spark):
    rows = [("a", None, 10.0, 12.0), ("b", 5.0, None, 2.0), ("c", 5.0, 10.0, 12.0)]
    data = spark.createDataFrame(rows, "city string, temperature_2m_min float, temperature_2m_max float, temperature_2m_mean float")
    for field in schemas.HISTORY.fields:
        if field.name not in data.columns:
            data = data.withColumn(field.name, F.lit(None).cast(field.dataType))
    assert [tuple(r) for r in quality.measure_consistency_check(data).select("city", "rule").collect()] == [("c", "mean_outside_range")]
