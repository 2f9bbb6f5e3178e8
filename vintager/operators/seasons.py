"""Forecasts that are far from what their city usually has at that time of year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 15  # on either side that count as the same time of year


def _middle(numbers: Column) -> Column:
    """Twice the median of a list of whole numbers."""
    in_order, last = F.array_sort(numbers), F.size(numbers) - 1
    return F.element_at(in_order, (F.floor(last / 2) + 1).cast("int")) + F.element_at(in_order, (F.ceil(last / 2) + 1).cast("int"))


def seasonal_outliers(staged: DataFrame, limit: int = 4) -> DataFrame:
    """Current rows whose maximum temperature lies more than `limit` spreads from the median of its time of year.

    The time of year is 15 days on either side, in all years, and the year is a
    circle. The spread is the median distance from the median. All
    dates at one place of the year share a baseline, so it is built once per city and place,
    in whole hundredths of a degree.
    """
    rows = staged.select("city", "forecast_date", "temperature_2m_max_c").dropna()
    place = F.dayofyear(F.make_date(F.lit(2024), F.month("forecast_date"), F.dayofmonth("forecast_date")))  # as in a leap year
    rows = rows.withColumns({"place": place, "cents": (F.col("temperature_2m_max_c") * 100).cast("long")})
    near = F.explode(F.sequence(F.lit(-DAYS), F.lit(DAYS)))
    same = rows.groupBy("city", "place").agg(F.collect_list("cents").alias("cents")).withColumn("step", near)  # a row per year
    same = same.groupBy("city", F.pmod(F.col("place") - 1 + F.col("step"), F.lit(366)).alias("of")).agg(F.flatten(F.collect_list("cents")).alias("all"))
    same = same.withColumn("median", _middle(F.col("all")))
    same = same.withColumn("spread", _middle(F.transform("all", lambda x: F.abs(2 * x - F.col("median")))))
    same = same.select("city", (F.col("of") + 1).alias("place"), "median", "spread", F.size("all").cast("long").alias("baseline_days"))
    away = 2 * F.abs(2 * F.col("cents") - F.col("median"))  # in quarters of a hundredth, as the spread
    return rows.join(same, ["city", "place"]).where(away > F.lit(limit) * F.col("spread")).select(
        "city", "forecast_date", "temperature_2m_max_c", (F.col("median") / 200).alias("median_c"), (F.col("spread") / 400).alias("spread_c"), "baseline_days"
    )
