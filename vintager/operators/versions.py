"""Versions of a keyed daily series: newest row per key, numbering, time travel, merge.

The history is append-only, so one (city, day) key collects many versions. The
newest version is chosen with `row_number()` over the key ordered by the pull
stamp, then filtered to 1. Catalyst turns that into a `WindowGroupLimit`: each
map task keeps only its newest row per key before the shuffle, so even a key
pulled thousands of times ships one row per task, and the whole row (NULLs
included) is kept, unlike a per-column `max`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions import clock

RAW_KEY = ("city", "time")
STAMP = "date_updated"

# Rows of one key tied on the stamp (a location listed twice in one run) are
# ordered by their measures, each descending with NULL last, so that the kept
# row is always the same one. Any tied row would be a correct answer; a fixed
# choice makes reruns and the streaming form agree exactly.
TIE_BREAK = schemas.MEASURES


def newest_first(stamp: str = STAMP, tie_break: Sequence[str] = TIE_BREAK) -> list[Column]:
    """Ordering of the versions of one key: newest stamp first, ties by `tie_break`."""
    return [F.col(stamp).desc()] + [F.col(c).desc_nulls_last() for c in tie_break]


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    stamp: str = STAMP,
    tie_break: Sequence[str] = TIE_BREAK,
    rank_column: str | None = None,
) -> DataFrame:
    """Keep the row with the latest `stamp` for each key; NULL keys form their own group.

    Rows tied on the stamp are ordered by `tie_break` (each descending, NULL
    last), so the same whole row is always kept. With `rank_column` the rank
    (always 1) is kept as that column.
    """
    order = newest_first(stamp, tie_break)
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_column or "__version_rank"
    kept = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    return kept if rank_column else kept.drop(name)


def latest_per_key(history: DataFrame) -> DataFrame:
    """Newest whole raw row per (city, time), texts compared exactly."""
    return newest_per_key(history, RAW_KEY).select(*schemas.HISTORY_COLUMNS)


def version_rank(history: DataFrame) -> DataFrame:
    """Every raw row numbered within its (city, time) key, 1 for the newest pull.

    A key pulled very often must not be numbered in one task, so the numbering
    is split by UTC pull day: rows are numbered within (key, day), and each
    (key, day) adds the number of rows its key has on newer days, a running
    sum over the key's days (one row per day, whatever the key's size).
    Newer days hold newer stamps, so this is the same order as numbering the
    whole key at once. The key is one struct, in which NULLs are equal: by it the
    numbered rows meet their offsets where they are.
    """
    day = clock.utc_date(STAMP)
    others = [c for c in schemas.HISTORY_COLUMNS if c not in RAW_KEY]
    h = history.select(F.struct(*RAW_KEY).alias("__key"), day.alias("__day"), *others)
    per_day = h.groupBy("__key", "__day").agg(F.count(F.lit(1)).alias("__n"))
    newer_days = Window.partitionBy("__key").orderBy(F.col("__day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_day.select(
        "__key",
        "__day",
        F.coalesce(F.sum("__n").over(newer_days), F.lit(0)).alias("__before"),
    )
    within = Window.partitionBy("__key", "__day").orderBy(*newest_first())
    numbered = h.withColumn("__within", F.row_number().over(within))
    columns = [F.col(f"__key.{c}" if c in RAW_KEY else c) for c in schemas.HISTORY_COLUMNS]
    return numbered.join(offsets, ["__key", "__day"]).select(
        *columns, (F.col("__before") + F.col("__within")).cast("int").alias("version_num")
    )


def pulled_until(history: DataFrame, instant, inclusive: bool = True) -> DataFrame:
    """History rows pulled at or before (or strictly before) `instant`.

    The filter is on the bare stamp, so it reaches the Parquet scan. On a
    warehouse history partitioned by UTC pull date, the matching bound on
    `pull_date` is added as well, so whole folders are skipped.
    """
    ts = F.lit(instant).cast("timestamp")
    kept = history.where(F.col(STAMP) <= ts if inclusive else F.col(STAMP) < ts)
    if "pull_date" in history.columns:
        kept = kept.where(F.col("pull_date") <= clock.utc_date(ts))
    return kept


def pulled_since(history: DataFrame, instant) -> DataFrame:
    """History rows pulled at or after `instant` (with the pull-date bound when partitioned)."""
    ts = F.lit(instant).cast("timestamp")
    kept = history.where(F.col(STAMP) >= ts)
    if "pull_date" in history.columns:
        kept = kept.where(F.col("pull_date") >= clock.utc_date(ts))
    return kept


def as_of_snapshot(history: DataFrame, as_of) -> DataFrame:
    """Current row per (city, time) as known at instant `as_of`: only pulls at or before it count."""
    return latest_per_key(pulled_until(history, as_of))


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into a current-row table (one row per (city, time)).

    For every key the newer of the existing row and the batch's newest row wins;
    keys only in the batch are inserted and none is deleted. Both sides are
    reduced per key before they meet, and the existing row wins a tie on the
    stamp, so merging the same batch again changes nothing.
    """
    incoming = latest_per_key(batch).withColumn("__side", F.lit(1))
    existing = current.select(*schemas.HISTORY_COLUMNS).withColumn("__side", F.lit(0))
    both = existing.unionByName(incoming)
    w = Window.partitionBy(*RAW_KEY).orderBy(*newest_first(), F.col("__side").asc())
    return (
        both.withColumn("__rank", F.row_number().over(w))
        .where("__rank = 1")
        .select(*schemas.HISTORY_COLUMNS)
    )


def snapshot_diff(history: DataFrame, t1, t2) -> DataFrame:
    """Keys whose current row was added or replaced between instants t1 and t2.

    Only the stamps matter, so each snapshot is the latest stamp per key (a hash
    aggregate, no window), and the two are joined with a null-safe key match.
    """
    def stamps(t, name):
        return (
            pulled_until(history, t)
            .groupBy(*RAW_KEY)
            .agg(F.max(STAMP).alias(name))
        )

    old = stamps(t1, "old_date_updated")
    new = stamps(t2, "new_date_updated")
    cond = [old[k].eqNullSafe(new[k]) for k in RAW_KEY]
    joined = new.join(old, cond, "left").select(
        *[new[k] for k in RAW_KEY], "old_date_updated", "new_date_updated"
    )
    return joined.where(
        F.col("old_date_updated").isNull() | (F.col("old_date_updated") != F.col("new_date_updated"))
    ).select(
        *RAW_KEY,
        F.when(F.col("old_date_updated").isNull(), "added").otherwise("replaced").alias("change"),
        "old_date_updated",
        "new_date_updated",
    )


NEWEST_FIRST_SQL = "date_updated DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK)

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, "time" ORDER BY {NEWEST_FIRST_SQL}) AS rn
  FROM pull_history) WHERE rn = 1
"""

VERSION_RANK_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY city, "time" ORDER BY {NEWEST_FIRST_SQL}) AS INT) AS version_num
FROM pull_history
"""
