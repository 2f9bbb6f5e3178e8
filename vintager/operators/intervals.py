"""When each forecast held: versions as intervals, and what past runs could know.

A version holds from its pull until the next one with other values. Stored as
intervals, the state of knowledge at any instant is a plain filter, without a
window over the history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions.columns import iso_date
from vintager.operators.versions import RAW_KEY, STAMP, newest_per_key

VALUES = schemas.MEASURES


def version_intervals(history: DataFrame) -> DataFrame:
    """One row per (city, time) and stretch of consecutive versions with equal values.

    `valid_to` is the next stretch's `valid_from`, NULL for the last one. Of
    rows tied on a stamp one is taken whole. Values that come back after others
    begin a stretch of their own.
    """
    # Dealt out by key once, rows stay where they are in all later steps.
    versions = newest_per_key(history.repartition(*RAW_KEY), [*RAW_KEY, STAMP])
    in_order = Window.partitionBy(*RAW_KEY).orderBy(STAMP)
    values = F.struct(*VALUES)
    changed = F.lag(STAMP).over(in_order).isNull() | ~values.eqNullSafe(F.lag(values).over(in_order))
    stretches = versions.withColumn("changed", changed).withColumn("stretch", F.count_if("changed").over(in_order))
    held = stretches.groupBy(*RAW_KEY, "stretch").agg(
        F.min(STAMP).alias("valid_from"), F.count(F.lit(1)).alias("versions"), F.min_by(values, STAMP).alias("held")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*RAW_KEY).orderBy("valid_from"))
    return held.select(*RAW_KEY, "valid_from", valid_to.alias("valid_to"), "versions", "held.*")


def known_at(intervals: DataFrame, instant) -> DataFrame:
    """The intervals that hold at an instant: at most one per (city, time)."""
    at = F.lit(instant).cast("timestamp")
    return intervals.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# The parts of a number whose sums go up and down with it, and what each counts for. NaN, infinities and
# absurd values have sums of their own, because a sum that took them in could not give them back.
PARTS = {"plain": 1.0, "absurd": 1.0, "nan": math.nan, "up": math.inf, "down": -math.inf}


def _parts(number: Column) -> dict[str, Column]:
    """What a number adds to the sum of each part; NULL adds nothing."""
    size, one, endless = F.abs(number), F.lit(1.0), F.lit(math.inf)
    found = {
        "plain": F.when(size < 1e6, number),
        "absurd": F.when((size >= 1e6) & (size < endless), number),
        "nan": F.when(F.isnan(number), one),
        "up": F.when(number == endless, one),
        "down": F.when(number == -endless, one),
    }
    return {name: F.coalesce(part, F.lit(0.0)) for name, part in found.items()}


def forecast_seen_by_run(run_log: DataFrame, history: DataFrame, pipeline_name: str) -> DataFrame:
    """What each logged run of a pipeline had to go on: per day of its range, the forecasts known when it ended.

    Every version of a city's forecast changes the totals of its day: one more city or none,
    and its maximum in place of the former one. The changes are added up per pull, and a run takes the totals
    as they stood at its end. No run meets the cities one by one.
    """
    run = ["date_updated_utc", "min_date_ran", "max_date_ran"]
    first, last = F.to_date("min_date_ran"), F.to_date("max_date_ran")
    runs = run_log.where(F.col("pipeline_name") == pipeline_name).select(*run).distinct().where(first <= last)
    asked = runs.withColumn("forecast_date", F.explode(F.sequence(first, last))).withColumn("at", F.col("date_updated_utc"))

    pulls = history.select("city", iso_date("time").alias("forecast_date"), STAMP, "temperature_2m_max")
    pulls = pulls.where("city IS NOT NULL AND forecast_date IS NOT NULL")
    pulls = pulls.groupBy("city", "forecast_date", STAMP).agg(F.max("temperature_2m_max").cast("double").alias("high"))
    in_order = Window.partitionBy("city", "forecast_date").orderBy(STAMP)
    pulls = pulls.select(
        "*", F.lag(STAMP).over(in_order).alias("former"), F.lag("high").over(in_order).alias("former_high"), F.lead(STAMP).over(in_order).alias("later")
    )
    now, before = _parts(F.col("high")), _parts(F.col("former_high"))
    changes = pulls.groupBy("forecast_date", F.col(STAMP).alias("at")).agg(
        F.count_if(F.col("former").isNull()).alias("cities"),
        (F.count("high") - F.count("former_high")).alias("highs"),
        *[F.sum(now[part] - before[part]).alias(part) for part in PARTS],
        F.min("former").alias("replaced"),
        F.min(F.when(F.col("later").isNull(), F.col(STAMP))).alias("final"),
    )

    # In both directions a run takes in the pulls up to its end, or else those after it.
    merged, day = changes.withColumn("pull", F.col("at")).unionByName(asked, allowMissingColumns=True), Window.partitionBy("forecast_date")
    so_far = day.orderBy("at", F.col("date_updated_utc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_on = day.orderBy(F.desc("at"), F.col("date_updated_utc").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = merged.select(
        *run,
        "forecast_date",
        *[F.sum(c).over(so_far).alias(c) for c in ("cities", "highs", *PARTS)],
        # The oldest forecast still held is the oldest of those replaced later or never.
        F.least(F.min("replaced").over(later_on), F.min("final").over(day)).alias("oldest_pull"),
        F.max("pull").over(so_far).alias("newest_pull"),
    )
    total = sum(F.when(F.col(part) != 0, F.col(part) * weight).otherwise(0.0) for part, weight in PARTS.items())
    mean = F.when(F.col("highs") > 0, total / F.col("highs"))
    return seen.where("date_updated_utc IS NOT NULL AND cities > 0").select(
        *run, "forecast_date", "cities", "oldest_pull", "newest_pull", mean.alias("mean_max")
    )


VERSION_INTERVALS_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, "time", date_updated ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VALUES)}) AS n
           FROM pull_history) WHERE n = 1),
c AS (SELECT *, row({", ".join(VALUES)})::VARCHAR AS held FROM v),
s AS (SELECT *, lag(date_updated) OVER w IS NULL OR held <> lag(held) OVER w AS changed FROM c WINDOW w AS (PARTITION BY city, "time" ORDER BY date_updated)),
g AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY city, "time" ORDER BY date_updated) AS stretch FROM s)
SELECT city, "time", min(date_updated) AS valid_from,
  lead(min(date_updated)) OVER (PARTITION BY city, "time" ORDER BY min(date_updated)) AS valid_to, count(*) AS versions,
  {", ".join(f"any_value({c}) AS {c}" for c in VALUES)}
FROM g GROUP BY city, "time", stretch
"""

FORECAST_SEEN_BY_RUN_SQL = """
WITH r AS (SELECT DISTINCT date_updated_utc, min_date_ran, max_date_ran FROM run_log WHERE pipeline_name = 'forecast_load'),
h AS (SELECT city, TRY_CAST("time" AS DATE) AS forecast_date, date_updated, max(temperature_2m_max) AS high FROM pull_history WHERE city IS NOT NULL GROUP BY ALL),
k AS (SELECT r.*, forecast_date, city, max(date_updated) AS pulled, arg_max(coalesce(high, 'nan'), date_updated) AS high FROM r JOIN h
      ON forecast_date BETWEEN CAST(min_date_ran AS DATE) AND CAST(max_date_ran AS DATE) AND date_updated <= date_updated_utc GROUP BY ALL)
SELECT date_updated_utc, min_date_ran, max_date_ran, forecast_date, count(*) AS cities, min(pulled) AS oldest_pull, max(pulled) AS newest_pull,
  avg(CAST(high AS DOUBLE)) FILTER (WHERE NOT isnan(high)) AS mean_max
FROM k GROUP BY ALL
"""
