"""Continuous ingest of landed fetch outcomes: history rows, run status and quarantine.

A run's rows are stamped with the latest fetch time over all its outcomes,
and an outcome may land late or twice, so a run's output is only final once
all its outcomes are in. Each micro batch therefore:

1. lands its outcome rows under (run, batch id), replacing what a
   replay of the same batch wrote before;
2. quarantines the outcomes whose document cannot be loaded;
3. recomputes, for only the runs it touched, their load batch and their
   status from everything landed for those runs (exact repeats counted once),
   and replaces those runs' rows in the warehouse's history, which batch loads
   append to as well, and in the status table.

Runs not touched by a batch are never rewritten, so the work per batch grows
with the runs it touches, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintager import schemas
from vintager.operators import ingest
from vintager.sinks.warehouse import Warehouse
from vintager.sources import tables
from vintager.streaming.common import overwrite_partitions, run_to_completion, stream_folders, stream_source

LANDED_SCHEMA = T.StructType(
    list(schemas.FETCH_OUTCOMES.fields) + [T.StructField("batch_id", T.LongType())]
)


def _landed(spark: SparkSession, output: str, runs: DataFrame) -> DataFrame | None:
    """Everything landed for these runs, or None if there are none. Only folders in the range of their ids are read."""
    ends = runs.agg(F.min("run_id").alias("low"), F.max("run_id").alias("high")).first()
    if ends["low"] is None:
        return None
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{output}/landed")
    return landed.where(F.col("run_id").between(ends["low"], ends["high"])).join(runs, "run_id", "left_semi").drop("batch_id")


def _processor(output: str, history: Warehouse | None, status: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(rows, f"{output}/landed", "run_id", "batch_id")
        ingest.quarantine(batch).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        outcomes = _landed(batch.sparkSession, output, batch.select("run_id").distinct())
        if outcomes and history:
            history.replace_streamed_runs(ingest.extract_batch_by_run(outcomes))
        if outcomes and status:
            overwrite_partitions(ingest.run_summary(outcomes), f"{output}/status", "run_id")
        batch.unpersist()

    return process


STATUS_COLUMNS = (
    "run_id",
    "date_updated",
    "run_mode",
    "min_date_ran",
    "max_date_ran",
    "row_count",
    "run_status",
    "run_message",
)


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("min_date_ran", T.TimestampNTZType()),
        T.StructField("max_date_ran", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("run_message", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)


def status_table(spark: SparkSession, output: str) -> DataFrame:
    """The status of every run seen so far."""
    return spark.read.schema(STATUS_SCHEMA).parquet(f"{output}/status").select(*STATUS_COLUMNS)


def ingest_outcomes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    history: Warehouse | None = None,
    status: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every outcome that has arrived under `source`; progress is kept in `checkpoint`.

    Rows go to the history of the warehouse `history`, if one is given.
    """
    outcomes = stream_source(spark, source, schemas.FETCH_OUTCOMES, max_files_per_trigger)
    run_to_completion(outcomes, _processor(output, history, status), checkpoint)


def streaming_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream all outcomes into a warehouse that holds the stored history; returns the rows of the streamed runs."""
    output, checkpoint = stream_folders(spark, "streaming-history-ingest")
    warehouse = Warehouse(spark, f"{output}/warehouse")
    warehouse.adopt_history(tables.table_path(root, "pull_history"))
    ingest_outcomes(spark, tables.table_path(root, "fetch_outcomes"), output, checkpoint, warehouse, status=False)
    return warehouse.streamed_history()


def streaming_run_status(spark: SparkSession, root: str) -> DataFrame:
    output, checkpoint = stream_folders(spark, "streaming-run-status")
    ingest_outcomes(spark, tables.table_path(root, "fetch_outcomes"), output, checkpoint)
    return status_table(spark, output)
