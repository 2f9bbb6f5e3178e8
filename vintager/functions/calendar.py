"""Calendar attributes of a day, and a generated calendar dimension.

The attributes are pure functions of the date, so joining a fact to the
calendar is written as computing them on the fact's own date column: the same
result as a join on the day, without a join or a calendar that must cover
every year in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions.columns import col_of

CALENDAR_COLUMNS = (
    "cdate",
    "cday_num",
    "cyear",
    "cmonth",
    "cmonth_name",
    "day_of_week",
    "day_of_week_name",
    "cquarter",
    "week_of_year",
    "is_weekend",
)


def calendar_attributes(d) -> dict[str, Column]:
    """The calendar columns of date `d` by name (except `cdate` itself).

    Day of week counts from Sunday = 0; month and day names are full English
    names; the week is the ISO week, stored beside the calendar year.
    """
    d = col_of(d)
    dow = F.dayofweek(d) - 1
    cols = {
        "cday_num": F.dayofmonth(d),
        "cyear": F.year(d),
        "cmonth": F.month(d),
        "cmonth_name": F.date_format(d, "MMMM"),
        "day_of_week": dow,
        "day_of_week_name": F.date_format(d, "EEEE"),
        "cquarter": F.quarter(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": dow.isin(0, 6),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def calendar_dimension(spark: SparkSession, start, stop) -> DataFrame:
    """One row per day from `start` up to, but excluding, `stop`; no rows if stop <= start.

    The days come from `spark.range`, so the dimension is generated in parallel
    rather than on the Spark driver.
    """
    start = dt.date.fromisoformat(str(start))
    stop = dt.date.fromisoformat(str(stop))
    days = max((stop - start).days, 0)
    base = spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("cdate")
    )
    return base.select("cdate", *calendar_attributes("cdate").values())


def calendar_over(spark: SparkSession, days: DataFrame, column: str = "forecast_date") -> DataFrame:
    """Calendar dimension covering the span of a date column of `days`, both ends included."""
    span = days.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if span is None or span["lo"] is None:
        return calendar_dimension(spark, "1970-01-01", "1970-01-01")
    return calendar_dimension(spark, span["lo"], span["hi"] + dt.timedelta(days=1))
