"""Streams give the batch result whatever the file order, batch boundaries and restarts.

Each test lands the odd tables in several files, shuffled so that older pulls
arrive after newer ones, processes part of them, stops, lands the rest and
resumes from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vintager.operators import history as hist
from vintager.operators import ingest, versions
from vintager.sources import tables
from vintager import schemas
from vintager.session import path_exists
from vintager.sinks.warehouse import Warehouse
from vintager.streaming import common, deadlines, latest, outcomes, volume


def _land_in_pieces(df, folder, pieces, seed):
    parts = df.withColumn("__piece", (F.rand(seed) * pieces).cast("int"))
    for i in range(pieces):
        parts.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_latest_stream_with_late_files_and_a_restart(spark, odd):
    h = tables.history(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-latest-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    first, second = h.randomSplit([0.5, 0.5], seed=3)
    _land_in_pieces(second, src, 3, seed=1)
    latest.maintain_latest(spark, src, out, ck, max_files_per_trigger=1)
    _land_in_pieces(first, src, 3, seed=2)
    result = latest.maintain_latest(spark, src, out, ck, max_files_per_trigger=2)
    _same(result, versions.latest_per_key(h))
    again = latest._merger(out)  # a batch processed twice, and one with older rows only
    again(versions.latest_per_key(h), 1000)
    again(versions.latest_per_key(h), 1000)
    again(h.where("date_updated < '2020-01-01'"), 1001)
    _same(latest.current_table(spark, out), versions.latest_per_key(h))


def test_current_table_holds_one_row_per_key_and_writes_only_changed_months(spark):
    out = tempfile.mkdtemp(prefix="stream-current-")

    def pulls(*found):
        rows = [{"date_updated": dt.datetime(2026, 1, d), "time": t, "city": c, "weather_code": w} for d, t, c, w in found]
        return spark.createDataFrame([tuple(r.get(c) for c in schemas.HISTORY_COLUMNS) for r in rows], schemas.HISTORY)

    def rows():
        return sorted(latest.current_table(spark, out).select("time", "city", "weather_code").collect(), key=str)

    merge = latest._merger(out)
    assert rows() == []
    merge(pulls(), 0)
    merge(pulls((1, "2026-01-05", "a", 1), (1, "2026-02-05", "a", 2), (1, None, None, 3), (1, "no day", "a", 4)), 1)
    first = latest._folders(spark, out)
    merge(pulls((2, "2026-01-05", "a", 5), (2, "2026-01-06", "a", 6), (2, None, None, 7)), 2)
    second = latest._folders(spark, out)
    assert first["2026-02"] == second["2026-02"] and first["2026-01"] != second["2026-01"]
    want = [("2026-01-05", "a", 5), ("2026-01-06", "a", 6), ("2026-02-05", "a", 2), (None, None, 7), ("no day", "a", 4)]
    assert [tuple(r) for r in rows()] == sorted(want, key=lambda r: str(spark.createDataFrame([r], "time string, city string, weather_code int").first()))
    merge(pulls((3, "2026-01-07", "a", 8)), 3)
    assert not path_exists(spark, first["2026-01"]) and path_exists(spark, second["2026-01"])
    assert len(rows()) == 6


def test_volume_stream_with_late_files_and_a_restart(spark, odd):
    h = tables.history(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-volume-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    first, second = h.randomSplit([0.6, 0.4], seed=5)
    _land_in_pieces(second, src, 2, seed=1)
    volume.maintain_volume(spark, src, out, ck, max_files_per_trigger=1)
    _land_in_pieces(first, src, 3, seed=2)
    result = volume.maintain_volume(spark, src, out, ck)
    _same(result, hist.load_volume(h))


def test_outcome_stream_with_late_files_a_restart_and_a_replayed_batch(spark, odd):
    landed = tables.fetch_outcomes(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-outcomes-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    first, second = landed.randomSplit([0.5, 0.5], seed=11)
    _land_in_pieces(second, src, 2, seed=1)
    warehouse = Warehouse(spark, f"{work}/warehouse")
    appended = tables.history(spark, odd)
    warehouse.append_history(appended)
    outcomes.ingest_outcomes(spark, src, out, ck, warehouse, max_files_per_trigger=1)
    _land_in_pieces(first, src, 2, seed=2)
    outcomes.ingest_outcomes(spark, src, out, ck, Warehouse(spark, f"{work}/warehouse"))
    # Rows delivered again in a later batch, and that batch processed twice (as
    # after a crash before its commit), change nothing.
    replay = outcomes._processor(out, history=warehouse, status=True)
    again = spark.read.parquet(src)
    replay(again, 1000)
    replay(again, 1000)
    _same(warehouse.streamed_history(), ingest.extract_batch(landed))
    _same(warehouse.raw_history(), appended.unionByName(ingest.extract_batch(landed)))
    warehouse.append_history(appended.limit(5))  # batch loads go on beside the stream
    everything = appended.unionByName(ingest.extract_batch(landed))
    warehouse.compact_history()
    _same(warehouse.raw_history(), everything.distinct())
    _same(outcomes.status_table(spark, out), ingest.run_summary(landed))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.col("outcome") == "ok").count() == 0
    assert quarantined.count() > 0


def test_a_partition_gets_one_file_however_many_tasks_hold_its_rows(spark):
    out = tempfile.mkdtemp(prefix="stream-files-")
    rows = spark.range(400).selectExpr("id % 4 as run_id", "id").repartition(8)
    common.overwrite_partitions(rows, out, "run_id")
    written = spark.read.parquet(out)
    assert len(written.inputFiles()) == 4
    _same(written.select("run_id", "id"), rows)


def test_runs_are_reported_at_their_deadline_and_corrected_by_late_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-deadlines-")
    places = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 2.0, 2.0), (None, 3.0, 3.0)], schemas.LOCATIONS)

    def land(*found):
        """Made-up outcomes: (run, city, minute at which its fetch finished)."""
        rows = [{"run_id": r, "city": c, "fetched_at": dt.datetime(2026, 1, 1, 6, m, tzinfo=dt.timezone.utc)} for r, c, m in found]
        rows = [tuple(r.get(c) for c in schemas.FETCH_OUTCOMES.fieldNames()) for r in rows]
        spark.createDataFrame(rows, schemas.FETCH_OUTCOMES).coalesce(1).write.mode("append").parquet(f"{work}/src")

    def late():
        found = deadlines.watch_deadlines(spark, f"{work}/src", places, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
        return {r["run_id"]: (r["missing"], r["missing_cities"]) for r in found.collect()}

    land((1, "a", 0), (1, "unlisted", 4))
    assert late() == {}  # its time isn't up
    land((2, "a", 5), (2, "b", 6))
    assert late() == {1: (2, ["b", "c"])}  # run 1 sent nothing more
    land((1, "b", 5), (1, "c", 6), (2, None, 9))  # b came in time, c too late
    assert late() == {1: (1, ["c"])}
    land((3, "a", 10), (2, "c", 10), (1, "c", 3), (1, "c", 3))
    assert late() == {}
    land((3, "b", 20))
    assert late() == {3: (2, ["b", "c"])}
    again = deadlines._processor(f"{work}/out", places, deadlines.LIMIT)
    again(spark.read.schema(schemas.FETCH_OUTCOMES).parquet(f"{work}/src"), 1000)
    assert late() == {3: (2, ["b", "c"])}
