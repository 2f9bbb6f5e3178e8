"""Staging model: the current forecast per city and day, in both unit systems and two zones.

The newest version is chosen on the 13 raw columns first and converted after,
so the one shuffle of the model carries raw floats and texts, not the 23
derived columns, and conversions run only on the surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintager.functions import clock, measures
from vintager.functions.columns import iso_date
from vintager.operators.versions import NEWEST_FIRST_SQL, newest_per_key

STAGING_KEY = ("city", "forecast_date")


def with_forecast_date(history: DataFrame) -> DataFrame:
    """Add `forecast_date`, the forecast day text read as an ISO date (NULL if not one)."""
    return history.withColumn("forecast_date", iso_date("time"))


def zone_columns(zone: str = clock.DEFAULT_ZONE) -> dict[str, Column]:
    """Pull time, sunrise and sunset as UTC wall clocks and as wall clocks in `zone`, by name."""
    pulled = clock.utc_wall_clock("date_updated")
    sunrise = clock.parse_utc_text("sunrise")
    sunset = clock.parse_utc_text("sunset")
    cols = {
        "date_updated_utc": pulled,
        "date_updated_pt": clock.utc_to_zone(pulled, zone),
        "sunrise_utc": sunrise,
        "sunrise_pt": clock.utc_to_zone(sunrise, zone),
        "sunset_utc": sunset,
        "sunset_pt": clock.utc_to_zone(sunset, zone),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def staging_columns(current: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """Project current raw rows (with `forecast_date`) onto the 22 published staging columns."""
    z = zone_columns(zone)
    m = measures.converted_measures()
    return current.select(
        z["date_updated_utc"],
        z["date_updated_pt"],
        "forecast_date",
        "city",
        "weather_code",
        m["uv_index_max"],
        m["temperature_2m_max_c"],
        m["temperature_2m_max_f"],
        m["temperature_2m_min_c"],
        m["temperature_2m_min_f"],
        m["temperature_2m_mean_c"],
        m["temperature_2m_mean_f"],
        z["sunrise_utc"],
        z["sunrise_pt"],
        z["sunset_utc"],
        z["sunset_pt"],
        m["daylight_duration_sec"],
        m["daylight_duration_hr"],
        m["wind_gusts_10m_max_kph"],
        m["wind_gusts_10m_max_mph"],
        m["rain_sum_mm"],
        m["rain_sum_in"],
    )


def current_raw(history: DataFrame) -> DataFrame:
    """Newest whole raw row per (city, forecast_date), with `forecast_date` and `row_num` = 1."""
    return newest_per_key(with_forecast_date(history), STAGING_KEY, rank_column="row_num")


def forecast_staging(history: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """The staging model: newest version per (city, forecast_date), converted; `row_num` is 1."""
    current = current_raw(history)
    return staging_columns(current, zone).withColumn("row_num", F.lit(1).cast("int"))


def unit_conversions(history: DataFrame) -> DataFrame:
    """Every raw row's measures as two-decimal metric and imperial values."""
    return history.select("date_updated", "time", "city", *measures.converted_measures().values())


def zone_conversions(history: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """Every raw row's pull time, sunrise and sunset as UTC and `zone` wall clocks."""
    return history.select("time", "city", *zone_columns(zone).values())


# Reference SQL of the conversions, in DuckDB, used by the tests.
ROUND2_SQL = "CAST(sign({x}) * floor(abs({x}) * 100 + 0.5e0) / 100e0 AS DECIMAL(10,2))"


def _r(x: str) -> str:
    return ROUND2_SQL.format(x=x)


MEASURES_SQL = ",\n  ".join(
    [
        f"{_r('CAST(uv_index_max AS DOUBLE)')} AS uv_index_max",
        f"{_r('CAST(temperature_2m_max AS DOUBLE)')} AS temperature_2m_max_c",
        f"{_r('CAST(temperature_2m_max AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_max_f",
        f"{_r('CAST(temperature_2m_min AS DOUBLE)')} AS temperature_2m_min_c",
        f"{_r('CAST(temperature_2m_min AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_min_f",
        f"{_r('CAST(temperature_2m_mean AS DOUBLE)')} AS temperature_2m_mean_c",
        f"{_r('CAST(temperature_2m_mean AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_mean_f",
        f"{_r('CAST(daylight_duration AS DOUBLE)')} AS daylight_duration_sec",
        f"{_r('CAST(daylight_duration AS DOUBLE) / 3600')} AS daylight_duration_hr",
        f"{_r('CAST(wind_gusts_10m_max AS DOUBLE)')} AS wind_gusts_10m_max_kph",
        f"{_r('CAST(wind_gusts_10m_max AS DOUBLE) / 1.609')} AS wind_gusts_10m_max_mph",
        f"{_r('CAST(rain_sum AS DOUBLE)')} AS rain_sum_mm",
        f"{_r('CAST(rain_sum AS DOUBLE) / 25.4')} AS rain_sum_in",
    ]
)

ZONES_SQL = """date_updated AT TIME ZONE 'UTC' AS date_updated_utc,
  date_updated AT TIME ZONE 'America/Los_Angeles' AS date_updated_pt,
  TRY_CAST(sunrise AS TIMESTAMP) AS sunrise_utc,
  (TRY_CAST(sunrise AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS sunrise_pt,
  TRY_CAST(sunset AS TIMESTAMP) AS sunset_utc,
  (TRY_CAST(sunset AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS sunset_pt"""

UNIT_CONVERSIONS_SQL = f"SELECT date_updated, \"time\", city,\n  {MEASURES_SQL}\nFROM pull_history"

ZONE_CONVERSIONS_SQL = f"SELECT \"time\", city,\n  {ZONES_SQL}\nFROM pull_history"

CURRENT_RAW_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, TRY_CAST("time" AS DATE) AS forecast_date,
         row_number() OVER (PARTITION BY city, TRY_CAST("time" AS DATE) ORDER BY {NEWEST_FIRST_SQL}) AS rn
  FROM pull_history) WHERE rn = 1
"""

FORECAST_STAGING_SQL = f"""
SELECT date_updated AT TIME ZONE 'UTC' AS date_updated_utc,
  date_updated AT TIME ZONE 'America/Los_Angeles' AS date_updated_pt,
  forecast_date, city, weather_code,
  {_r('CAST(uv_index_max AS DOUBLE)')} AS uv_index_max,
  {_r('CAST(temperature_2m_max AS DOUBLE)')} AS temperature_2m_max_c,
  {_r('CAST(temperature_2m_max AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_max_f,
  {_r('CAST(temperature_2m_min AS DOUBLE)')} AS temperature_2m_min_c,
  {_r('CAST(temperature_2m_min AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_min_f,
  {_r('CAST(temperature_2m_mean AS DOUBLE)')} AS temperature_2m_mean_c,
  {_r('CAST(temperature_2m_mean AS DOUBLE) * 9 / 5 + 32')} AS temperature_2m_mean_f,
  TRY_CAST(sunrise AS TIMESTAMP) AS sunrise_utc,
  (TRY_CAST(sunrise AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS sunrise_pt,
  TRY_CAST(sunset AS TIMESTAMP) AS sunset_utc,
  (TRY_CAST(sunset AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS sunset_pt,
  {_r('CAST(daylight_duration AS DOUBLE)')} AS daylight_duration_sec,
  {_r('CAST(daylight_duration AS DOUBLE) / 3600')} AS daylight_duration_hr,
  {_r('CAST(wind_gusts_10m_max AS DOUBLE)')} AS wind_gusts_10m_max_kph,
  {_r('CAST(wind_gusts_10m_max AS DOUBLE) / 1.609')} AS wind_gusts_10m_max_mph,
  {_r('CAST(rain_sum AS DOUBLE)')} AS rain_sum_mm,
  {_r('CAST(rain_sum AS DOUBLE) / 25.4')} AS rain_sum_in,
  CAST(1 AS INT) AS row_num
FROM ({CURRENT_RAW_SQL})
"""
