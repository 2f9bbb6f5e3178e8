"""Shared pieces of the streaming jobs: sources, runs to completion, idempotent batch writes.

Every stream here writes through `foreachBatch`, and each write of a micro
batch is keyed by the batch id or by the keys the batch touched, with
overwrite of exactly those partitions. Structured Streaming replays a batch
whose commit was not recorded, so after a crash or a stop the replay rewrites
the same folders instead of adding rows: nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vintager.session import fresh_folder


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read appended Parquet files under `path` as a stream, with a declared schema.

    A file source watches a folder; a table stored as a single file is
    watched through a glob that matches only that file.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace exactly the partitions present in `df`, leaving all others as they are.

    Rows are first dealt out by the first partition column, so that a partition gets a few files,
    not one from each task. Spark splits large partitions over several tasks.
    """
    (
        df.hint("rebalance", partition_columns[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh (output folder, checkpoint folder) pair in the workspace."""
    root = fresh_folder(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"
