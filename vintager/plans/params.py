"""Run parameters derived from the data itself: 'as of the newest pull', and chosen runs.

Each is one small aggregate returned to the Spark driver as a scalar; no rows are
collected. Instants travel as epoch microseconds so that neither the session
zone nor the Python process zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.functions import clock

# How far before the newest pull the time-travel and merge jobs look by default.
LOOKBACK = dt.timedelta(days=30)


def instant(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def newest_pull(history: DataFrame) -> dt.datetime | None:
    """The latest pull instant of the history (UTC-aware), or None when it is empty."""
    row = history.agg(F.max(F.unix_micros("date_updated")).alias("m")).first()
    return instant(row["m"])


def newest_pull_day(history: DataFrame) -> dt.date | None:
    """The UTC date of the latest pull."""
    row = history.agg(F.max(clock.utc_date("date_updated")).alias("d")).first()
    return row["d"]


def lookback_instant(history: DataFrame, lookback: dt.timedelta = LOOKBACK) -> dt.datetime | None:
    newest = newest_pull(history)
    return None if newest is None else newest - lookback


def latest_loaded_run(summary: DataFrame, mode: str) -> int | None:
    """The newest run of `mode` that extracted rows."""
    row = (
        summary.where((F.col("run_mode") == mode) & (F.col("row_count") > 0))
        .orderBy(F.col("date_updated").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    return None if row is None else int(row["run_id"])


def oldest_valid_run(summary: DataFrame) -> tuple[int, dt.date, dt.date] | None:
    """The oldest run whose requested range holds two real dates in order, with that range."""
    row = (
        summary.where(
            F.col("min_date_ran").isNotNull()
            & F.col("max_date_ran").isNotNull()
            & (F.col("min_date_ran") <= F.col("max_date_ran"))
        )
        .orderBy(F.col("date_updated").asc(), F.col("run_id").asc())
        .select(
            "run_id",
            F.col("min_date_ran").cast("date").cast("string").alias("s"),
            F.col("max_date_ran").cast("date").cast("string").alias("e"),
        )
        .first()
    )
    if row is None:
        return None
    return int(row["run_id"]), dt.date.fromisoformat(row["s"]), dt.date.fromisoformat(row["e"])


def answered_range(replies: DataFrame, newest: bool) -> tuple[dt.date, dt.date]:
    """The newest or the oldest range (start not after end) that recorded replies answer."""
    pick = F.max if newest else F.min
    row = replies.where("start_date <= end_date").agg(pick(F.struct("start_date", "end_date")).alias("r")).first()
    if row["r"] is None:
        raise ValueError("no recorded reply has a valid range")
    return row["r"]["start_date"], row["r"]["end_date"]


# The same parameters as DuckDB expressions over the tables, for reference SQL.
NEWEST_PULL_DAY_SQL = "(SELECT CAST(max(date_updated) AT TIME ZONE 'UTC' AS DATE) FROM pull_history)"
NEWEST_PULL_SQL = "(SELECT max(date_updated) FROM pull_history)"
LOOKBACK_SQL = "(SELECT max(date_updated) - INTERVAL 30 DAY FROM pull_history)"
