"""Watch fetch runs as their outcomes land: which listed locations had brought none when the run's time was up?

A run's deadline is its earliest fetch time plus a limit. The clock is the latest
fetch time of any run, so a run that sends nothing more falls due through the
others. Each micro batch stores when every location's outcome came, and then
reports the runs that the clock has passed since the last batch, and again
those due before that just got more outcomes. Both writes are keyed by what they hold, so a
replayed batch changes nothing, and an outcome that was fetched in time counts however late it lands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager import schemas
from vintager.session import path_exists
from vintager.sources import tables
from vintager.streaming.common import overwrite_partitions, run_to_completion, stream_folders, stream_source

LIMIT = dt.timedelta(minutes=5)
PARTS = 64  # parts of the listed locations, so that one run's are looked up by many tasks

# Instants are kept in epoch microseconds.
ARRIVALS = "city string, arrived bigint, run_id bigint, batch_id bigint"
RUNS = "run_id bigint, first bigint, latest bigint, batch_id bigint"
REPORT = "deadline timestamp, missing bigint, missing_cities array<string>, run_id bigint"


def _processor(output: str, locations: DataFrame, limit: dt.timedelta):
    allowed = limit // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, at = batch.sparkSession, F.unix_micros("fetched_at")
        seen = batch.where("run_id IS NOT NULL AND fetched_at IS NOT NULL")
        arrivals = seen.groupBy("run_id", "city").agg(F.min(at).alias("arrived")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(arrivals, f"{output}/arrivals", "run_id", "batch_id")
        seen.groupBy("run_id").agg(F.min(at).alias("first"), F.max(at).alias("latest")).write.mode("overwrite").parquet(f"{output}/runs/batch_id={batch_id}")

        known = spark.read.schema(RUNS).parquet(f"{output}/runs")
        earlier = F.when(F.col("batch_id") < batch_id, F.col("latest"))
        clock = known.agg(F.max("latest").alias("now"), F.max(earlier).alias("before")).first()
        if clock["now"] is None:
            return
        runs = known.groupBy("run_id").agg((F.min("first") + allowed).alias("deadline"), F.max("batch_id").alias("last_batch"))
        news = (F.col("last_batch") >= batch_id) | (F.col("deadline") > F.lit(clock["before"]))
        due = runs.where((F.col("deadline") <= clock["now"]) & news).select("run_id", "deadline")

        listed = locations.where("city IS NOT NULL").select("city").distinct().withColumn("part", F.pmod(F.xxhash64("city"), F.lit(PARTS)))
        parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))
        expected = due.withColumn("part", parts).join(listed, "part").drop("part")
        came = spark.read.schema(ARRIVALS).parquet(f"{output}/arrivals").groupBy("run_id", "city").agg(F.min("arrived").alias("arrived"))
        in_time = (expected["run_id"] == came["run_id"]) & (expected["city"] == came["city"]) & (came["arrived"] <= expected["deadline"])
        missing = expected.join(came, in_time, "left_anti").groupBy("run_id").agg(
            F.count(F.lit(1)).alias("missing"), F.sort_array(F.collect_list("city")).alias("missing_cities")
        )
        # A run that lacks nothing gets a row too, in place of an earlier one that did.
        report = due.join(missing, "run_id", "left").select(
            F.timestamp_micros("deadline").alias("deadline"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce("missing_cities", F.array().cast("array<string>")).alias("missing_cities"),
            "run_id",
        )
        overwrite_partitions(report, f"{output}/report", "run_id")

    return process


def late_runs(spark: SparkSession, output: str) -> DataFrame:
    """Every run seen so far whose time is up and that lacks listed locations."""
    if not path_exists(spark, f"{output}/report"):
        return spark.createDataFrame([], REPORT).select("run_id", "deadline", "missing", "missing_cities")
    stored = spark.read.schema(REPORT).parquet(f"{output}/report")
    return stored.where("missing > 0").select("run_id", "deadline", "missing", "missing_cities")


def watch_deadlines(
    spark: SparkSession,
    source: str,
    locations: DataFrame,
    output: str,
    checkpoint: str,
    limit: dt.timedelta = LIMIT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every outcome that has arrived under `source`, then return the late runs; progress is kept in `checkpoint`."""
    outcomes = stream_source(spark, source, schemas.FETCH_OUTCOMES, max_files_per_trigger)
    run_to_completion(outcomes, _processor(output, locations, limit), checkpoint)
    return late_runs(spark, output)


def streaming_run_deadline(spark: SparkSession, root: str) -> DataFrame:
    output, checkpoint = stream_folders(spark, "streaming-run-deadline")
    return watch_deadlines(spark, tables.table_path(root, "fetch_outcomes"), tables.locations(spark, root), output, checkpoint)


STREAMING_RUN_DEADLINE_SQL = """
WITH r AS (SELECT run_id, min(fetched_at) + INTERVAL 5 MINUTE AS deadline FROM fetch_outcomes GROUP BY run_id),
l AS (SELECT DISTINCT city FROM locations WHERE city IS NOT NULL)
SELECT r.run_id, r.deadline, count(*) AS missing, list(l.city ORDER BY l.city) AS missing_cities
FROM r, l WHERE r.deadline <= (SELECT max(fetched_at) FROM fetch_outcomes)
  AND NOT EXISTS (SELECT 1 FROM fetch_outcomes o WHERE o.run_id = r.run_id AND o.city = l.city AND o.fetched_at <= r.deadline)
GROUP BY r.run_id, r.deadline
"""
