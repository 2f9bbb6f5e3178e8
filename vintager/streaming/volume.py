"""Per-day load volume of the history, maintained as rows are appended.

Counting repeated rows needs to know every row already seen for that day, so
each micro batch lands a compact fact per row (pull day, stamp, city and a
128-bit fingerprint of the whole row) under its batch id, sorted by day so
that a later read of a few days skips the rest by Parquet statistics, then
recomputes the volume of only the days it touched from their facts and
writes those rows under its batch id. The volume of a day is its row from the
newest batch that touched it. Late rows of an old day simply touch that day
again; nothing is dropped. Two rows count as one distinct row when their
fingerprints agree, which for differing rows is a 2^-128 event per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintager import schemas
from vintager.functions import clock
from vintager.streaming.common import run_to_completion, stream_folders, stream_source

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("fp1", T.LongType()),
        T.StructField("fp2", T.LongType()),
        T.StructField("pull_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row; NULLs are marked so they stay distinct."""
    cols = [F.col(c) for c in columns]
    nulls = [F.col(c).isNull() for c in columns]
    fp1 = F.xxhash64(*cols, *nulls)
    fp2 = F.xxhash64(F.lit("second"), *reversed(cols), *reversed(nulls))
    return fp1, fp2


def row_facts(history: DataFrame) -> DataFrame:
    fp1, fp2 = fingerprint(list(schemas.HISTORY_COLUMNS))
    return history.select(
        "date_updated",
        "city",
        fp1.alias("fp1"),
        fp2.alias("fp2"),
        clock.utc_date("date_updated").alias("pull_day"),
    )


def volume_from_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("pull_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date_updated").alias("batches"),
        F.count_distinct("city").alias("cities"),
        (F.count(F.lit(1)) - F.count_distinct("fp1", "fp2")).alias("repeated_rows"),
    )


def _processor(output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = row_facts(batch).persist()
        facts.sortWithinPartitions("pull_day").write.mode("overwrite").parquet(f"{output}/facts/batch_id={batch_id}")
        days = [r["pull_day"] for r in facts.select("pull_day").distinct().collect()]
        facts.unpersist()
        if not days:
            return
        seen = spark.read.schema(FACTS_SCHEMA).parquet(f"{output}/facts").where(F.col("pull_day").isin(days))
        volume_from_facts(seen).hint("rebalance").write.mode("overwrite").parquet(
            f"{output}/volume/batch_id={batch_id}"
        )

    return process


def volume_table(spark: SparkSession, output: str) -> DataFrame:
    """Per day, the volume written by the newest batch that touched it (one small row per day and batch)."""
    schema = T.StructType(
        [
            T.StructField("pull_day", T.DateType()),
            T.StructField("rows", T.LongType()),
            T.StructField("batches", T.LongType()),
            T.StructField("cities", T.LongType()),
            T.StructField("repeated_rows", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    versions = spark.read.schema(schema).parquet(f"{output}/volume")
    newest = Window.partitionBy("pull_day").orderBy(F.col("batch_id").desc())
    return (
        versions.withColumn("__rank", F.row_number().over(newest))
        .where("__rank = 1")
        .select("pull_day", "rows", "batches", "cities", "repeated_rows")
    )


def maintain_volume(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    rows = stream_source(spark, source, schemas.HISTORY, max_files_per_trigger)
    run_to_completion(rows, _processor(output), checkpoint)
    return volume_table(spark, output)


def streaming_load_volume(spark: SparkSession, root: str) -> DataFrame:
    output, checkpoint = stream_folders(spark, "streaming-load-volume")
    return maintain_volume(spark, f"{root.rstrip('/')}/pull_history.parquet", output, checkpoint)
