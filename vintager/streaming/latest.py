"""Keep the newest row per (city, time) continuously as pulls arrive in any order.

The current row of each key is streaming state: one `max` of a struct that
starts with the pull stamp and goes on with the measures. Structs compare
field by field with NULL lowest, so the maximum is the newest row, ties broken
exactly as the batch rule does (measures descending, NULL last). A late, older
row never replaces a newer one, and no watermark is used, because a backfill
can touch any day however old.

Each micro batch emits the keys it changed (update mode) and merges them into
the current-row table, which holds one row per key in a folder for each
forecast month. Only months with changed keys are written anew. Then one
small file that names every month's folder is replaced, so readers see all of a
batch or nothing of it, and a batch that stops midway or runs twice changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions.columns import iso_date
from vintager.operators.versions import RAW_KEY, merge_current
from vintager.session import read_text, remove_folder, write_text
from vintager.streaming.common import run_to_completion, stream_folders, stream_source

_VALUE_COLUMNS = [c for c in schemas.HISTORY_COLUMNS if c not in RAW_KEY]
MONTHS = "months.json"
NO_MONTH = "none"  # of a day that isn't a date


def current_row_updates(pulls: DataFrame) -> DataFrame:
    """The stateful current row per key of a stream of raw pulls."""
    newest = F.max(F.struct(*[F.col(c) for c in _VALUE_COLUMNS])).alias("__row")
    return pulls.groupBy(*RAW_KEY).agg(newest).select(*RAW_KEY, "__row.*").select(*schemas.HISTORY_COLUMNS)


def _folders(spark: SparkSession, output: str) -> dict[str, str]:
    """The folder of each forecast month in the current-row table."""
    return json.loads(read_text(spark, f"{output}/{MONTHS}") or "{}")


def _rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(schemas.HISTORY).parquet(*folders) if folders else spark.createDataFrame([], schemas.HISTORY)


def _merger(output: str) -> Callable[[DataFrame, int], None]:
    written: set[str] = set()  # month folders of this run
    replaced: set[str] = set()  # those of them that the last batch replaced; it may still be read

    def process(updates: DataFrame, batch_id: int) -> None:
        spark, month = updates.sparkSession, F.coalesce(F.date_format(iso_date("time"), "yyyy-MM"), F.lit(NO_MONTH))
        target = f"{output}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        changes = f"{target}-changes"  # stored, so that the state is updated once
        updates.write.parquet(changes)
        updates = _rows(spark, [changes])
        months = [r["month"] for r in updates.select(month.alias("month")).distinct().collect()]
        if months:
            before = _folders(spark, output)
            merged = merge_current(_rows(spark, [before[m] for m in months if m in before]), updates)
            merged.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(target)
            after = {m: f"{target}/month={m}" for m in months}
            write_text(spark, f"{output}/{MONTHS}", json.dumps(before | after))
            for folder in replaced:
                remove_folder(spark, folder)
            replaced.clear()
            replaced.update(written & {before.get(m) for m in months})
            written.difference_update(replaced)
            written.update(after.values())
        remove_folder(spark, changes)

    return process


def current_table(spark: SparkSession, output: str) -> DataFrame:
    """The current-row table as it is now: the newest row per key. Read it again after further batches."""
    return _rows(spark, sorted(_folders(spark, output).values()))


def maintain_latest(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over everything that has arrived under `source`, then return the current table."""
    pulls = stream_source(spark, source, schemas.HISTORY, max_files_per_trigger)
    run_to_completion(current_row_updates(pulls), _merger(output), checkpoint, output_mode="update")
    return current_table(spark, output)


def streaming_latest(spark: SparkSession, root: str) -> DataFrame:
    """The stream over the stored history, from a fresh checkpoint."""
    output, checkpoint = stream_folders(spark, "streaming-latest")
    return maintain_latest(spark, f"{root.rstrip('/')}/pull_history.parquet", output, checkpoint)
