"""Reports over the mart: ordered listing, preview, calendar enrichment and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.functions.calendar import calendar_attributes

PREVIEW_ROWS = 20


def mart_report(mart: DataFrame) -> DataFrame:
    """The mart ordered by Pacific pull time and day (newest first, NULL last), then city (NULL last)."""
    return mart.orderBy(
        F.col("date_updated_pt").desc_nulls_last(),
        F.col("forecast_date").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
    )


def staging_preview(stg: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Any `rows` rows of the staging model."""
    return stg.limit(rows)


def last_days(calendar: DataFrame, n: int = 10) -> DataFrame:
    """The `n` latest days of a calendar, newest first (a top-k)."""
    return calendar.orderBy(F.col("cdate").desc()).limit(n)


def mart_calendar_join(mart: DataFrame) -> DataFrame:
    """Mart rows with the calendar attributes of their forecast day (NULL day, NULL attributes)."""
    attrs = calendar_attributes("forecast_date")
    return mart.select(
        "city",
        "forecast_date",
        "temperature_2m_max_c",
        "rain_sum_mm",
        attrs["cyear"],
        attrs["cmonth"],
        attrs["cmonth_name"],
        attrs["day_of_week"],
        attrs["day_of_week_name"],
        attrs["week_of_year"],
        attrs["is_weekend"],
    )


def monthly_city_summary(mart: DataFrame) -> DataFrame:
    """Per city and calendar month of the forecast day: days, mean max, lowest min, rain and rainy days."""
    rows = mart.where(F.col("city").isNotNull() & F.col("forecast_date").isNotNull())
    return rows.groupBy(
        "city", F.year("forecast_date").alias("cyear"), F.month("forecast_date").alias("cmonth")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("temperature_2m_max_c").cast("double")).alias("mean_max_c"),
        F.min("temperature_2m_min_c").alias("lowest_min_c"),
        F.sum("rain_sum_mm").alias("rain_mm"),
        F.count_if(F.col("rain_sum_mm") > 0).alias("rainy_days"),
    )


def condition_counts(mart: DataFrame) -> DataFrame:
    """Current forecast days per city and weather description."""
    return mart.groupBy("city", "weather_code_def").agg(F.count(F.lit(1)).alias("days"))


MART_REPORT_SQL = """
SELECT * FROM ({mart}) ORDER BY date_updated_pt DESC NULLS LAST, forecast_date DESC NULLS LAST, city ASC NULLS LAST
"""

MART_CALENDAR_JOIN_SQL = """
SELECT city, forecast_date, temperature_2m_max_c, rain_sum_mm,
  CAST(year(forecast_date) AS INT) AS cyear, CAST(month(forecast_date) AS INT) AS cmonth,
  monthname(forecast_date) AS cmonth_name, CAST(dayofweek(forecast_date) AS INT) AS day_of_week,
  dayname(forecast_date) AS day_of_week_name, CAST(weekofyear(forecast_date) AS INT) AS week_of_year,
  dayofweek(forecast_date) IN (0, 6) AS is_weekend
FROM ({mart})
"""

MONTHLY_CITY_SUMMARY_SQL = """
SELECT city, CAST(year(forecast_date) AS INT) AS cyear, CAST(month(forecast_date) AS INT) AS cmonth,
  count(*) AS days, avg(CAST(temperature_2m_max_c AS DOUBLE)) AS mean_max_c,
  min(temperature_2m_min_c) AS lowest_min_c, sum(rain_sum_mm) AS rain_mm,
  count(*) FILTER (WHERE rain_sum_mm > 0) AS rainy_days
FROM ({mart}) WHERE city IS NOT NULL AND forecast_date IS NOT NULL GROUP BY ALL
"""

CALENDAR_DIMENSION_SQL = """
SELECT CAST(d AS DATE) AS cdate, CAST(day(d) AS INT) AS cday_num, CAST(year(d) AS INT) AS cyear,
  CAST(month(d) AS INT) AS cmonth, monthname(d) AS cmonth_name, CAST(dayofweek(d) AS INT) AS day_of_week,
  dayname(d) AS day_of_week_name, CAST(quarter(d) AS INT) AS cquarter, CAST(weekofyear(d) AS INT) AS week_of_year,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(range(CAST(min(TRY_CAST("time" AS DATE)) AS TIMESTAMP),
                          CAST(max(TRY_CAST("time" AS DATE)) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
      FROM pull_history)
"""

CALENDAR_LAST_DAYS_SQL = f"SELECT * FROM ({CALENDAR_DIMENSION_SQL}) ORDER BY cdate DESC LIMIT 10"

CONDITION_COUNTS_SQL = "SELECT city, weather_code_def, count(*) AS days FROM ({mart}) GROUP BY ALL"
