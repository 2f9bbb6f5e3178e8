"""Small stored records that answer questions about any period without reading the history.

- Day coverage: which forecast days each city has, as bits, 64 days to a number.
- Pull-day sketches: per UTC pull day the number of rows, and mergeable sketches
  of its cities, keys and maximum temperatures.

Both can be added up: a new load appends what it holds, and a reader merges the
parts. Loading the same days again changes no coverage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager.functions import clock
from vintager.functions.columns import iso_date

HLL_BITS = 14  # a standard error of 0.8 percent
KLL_SIZE = 800  # ranks are off by less than half a percent


def covered_days(history: DataFrame) -> DataFrame:
    """(city, word, days): the forecast days in the history, day `64 * word + b` after 1970-01-01 as bit b."""
    day = F.unix_date(iso_date("time"))
    days = history.select("city", day.alias("day")).where("city IS NOT NULL AND day IS NOT NULL").distinct()
    bit = F.expr("shiftleft(1L, CAST(pmod(day, 64) AS INT))")
    return days.groupBy("city", F.expr("CAST(floor(day / 64) AS INT)").alias("word")).agg(F.bit_or(bit).alias("days"))


def coverage(record: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per city, the days from `start` to `end` that it has and lacks, and its runs of missing days.

    Without dates the range is that of the whole record. Cities without a day in the range are listed too.
    """
    merged = record.groupBy("city", "word").agg(F.bit_or("days").alias("days"))
    day = merged.select("city", F.explode(F.expr("filter(sequence(0, 63), b -> getbit(days, b) = 1)")).alias("b"), "word")
    day = day.select("city", (F.col("word") * 64 + F.col("b")).alias("day"))
    if start is None or end is None:
        known = day.agg(F.date_from_unix_date(F.min("day")).alias("a"), F.date_from_unix_date(F.max("day")).alias("b")).first()
        start, end = start or known["a"], end or known["b"]
    first, last = F.unix_date(F.lit(start).cast("date")), F.unix_date(F.lit(end).cast("date"))
    before = F.lag("day").over(Window.partitionBy("city").orderBy("day"))
    inside = day.where(F.col("day").between(first, last)).withColumn("gap", F.col("day") - F.coalesce(before, first - 1) - 1)
    per_city = inside.groupBy("city").agg(
        F.count(F.lit(1)).alias("covered"), F.count_if(F.col("gap") > 0).alias("gaps"), F.max("gap").alias("longest"), F.max("day").alias("newest")
    )
    found = record.select("city").distinct().join(per_city, "city", "left")
    tail = last - F.coalesce("newest", first - 1)
    covered = F.coalesce("covered", F.lit(0)).cast("long")
    return found.select(
        "city",
        covered.alias("covered_days"),
        (last - first + 1 - covered).cast("long").alias("missing_days"),
        (F.coalesce("gaps", F.lit(0)) + F.when(tail > 0, 1).otherwise(0)).cast("long").alias("gaps"),
        F.greatest(F.coalesce("longest", F.lit(0)), tail).cast("long").alias("longest_gap"),
    )


def pull_day_sketches(history: DataFrame) -> DataFrame:
    """One summary per UTC pull day."""
    key = F.when(F.col("time").isNotNull(), F.concat("city", F.lit("\x00"), "time"))
    rows = history.select(clock.utc_date("date_updated").alias("pull_date"), "city", key.alias("key"), F.col("temperature_2m_max").cast("double").alias("high"))
    return rows.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_agg("city", F.lit(HLL_BITS)).alias("cities"),
        F.hll_sketch_agg("key", F.lit(HLL_BITS)).alias("keys"),
        F.expr(f"kll_sketch_agg_double(high, {KLL_SIZE})").alias("highs"),
    )


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every calendar month and year with a `pull_date`, in full."""
    spans = [F.struct(F.trunc("pull_date", unit).alias("a"), F.add_months(F.trunc("pull_date", unit), months).alias("b")) for unit, months in (("month", 1), ("year", 12))]
    spans = days.select("pull_date").distinct().select(F.explode(F.array(*spans)).alias("s")).distinct()
    return spans.select(F.col("s.a").alias("period_start"), F.date_sub("s.b", 1).alias("period_end"))


def range_sketches(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """For each period (period_start, period_end, both included) with rows: rows, cities, keys, and the median and 90th percentile of the maximum temperature."""
    days = periods.distinct().withColumn("pull_date", F.explode(F.sequence("period_start", "period_end")))
    merged = days.join(sketches, "pull_date").groupBy("period_start", "period_end").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        F.expr(f"kll_merge_agg_double(highs, {KLL_SIZE})").alias("highs"),
    )
    quantile = lambda q: F.expr(f"CASE WHEN kll_sketch_get_n_double(highs) > 0 THEN kll_sketch_get_quantile_double(highs, {q}D) END")
    return merged.select("period_start", "period_end", "row_count", "approx_cities", "approx_keys", quantile(0.5).alias("p50_max"), quantile(0.9).alias("p90_max"))
