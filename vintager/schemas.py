"""Declared schemas of the stored tables. Inputs are read with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten daily measures of a forecast, in the order the forecast service sends them.
MEASURES = (
    "weather_code",
    "uv_index_max",
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "sunrise",
    "sunset",
    "daylight_duration",
    "wind_gusts_10m_max",
    "rain_sum",
)

# Arrays of the `daily` member of a response document: the day, then the measures.
DAILY_ARRAYS = ("time",) + MEASURES

HISTORY_COLUMNS = ("date_updated", "time", "city") + MEASURES

HISTORY = T.StructType(
    [
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("time", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("uv_index_max", T.FloatType()),
        T.StructField("temperature_2m_max", T.FloatType()),
        T.StructField("temperature_2m_min", T.FloatType()),
        T.StructField("temperature_2m_mean", T.FloatType()),
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("daylight_duration", T.FloatType()),
        T.StructField("wind_gusts_10m_max", T.FloatType()),
        T.StructField("rain_sum", T.FloatType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

WEATHER_CODES = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

FETCH_OUTCOMES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("requested_start", T.StringType()),
        T.StructField("requested_end", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("date_updated_utc", T.TimestampType()),
        T.StructField("date_updated_pt", T.TimestampType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("run_duration", T.FloatType()),
        T.StructField("min_date_ran", T.TimestampNTZType()),
        T.StructField("max_date_ran", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("run_message", T.StringType()),
    ]
)

SERVICE_REPLIES = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "pull_history": HISTORY,
    "locations": LOCATIONS,
    "weather_codes": WEATHER_CODES,
    "fetch_outcomes": FETCH_OUTCOMES,
    "run_log": RUN_LOG,
    "service_replies": SERVICE_REPLIES,
}

_DEC = T.DecimalType(10, 2)
_NTZ = T.TimestampNTZType()

# The forecast mart: one row per (city, forecast_date), both unit systems and
# both wall clocks, and the description of the weather code.
MART = T.StructType(
    [
        T.StructField("date_updated_utc", _NTZ),
        T.StructField("date_updated_pt", _NTZ),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("weather_code_def", T.StringType()),
        T.StructField("uv_index_max", _DEC),
        T.StructField("temperature_2m_max_c", _DEC),
        T.StructField("temperature_2m_max_f", _DEC),
        T.StructField("temperature_2m_min_c", _DEC),
        T.StructField("temperature_2m_min_f", _DEC),
        T.StructField("temperature_2m_mean_c", _DEC),
        T.StructField("temperature_2m_mean_f", _DEC),
        T.StructField("sunrise_utc", _NTZ),
        T.StructField("sunrise_pt", _NTZ),
        T.StructField("sunset_utc", _NTZ),
        T.StructField("sunset_pt", _NTZ),
        T.StructField("daylight_duration_sec", _DEC),
        T.StructField("daylight_duration_hr", _DEC),
        T.StructField("wind_gusts_10m_max_kph", _DEC),
        T.StructField("wind_gusts_10m_max_mph", _DEC),
        T.StructField("rain_sum_mm", _DEC),
        T.StructField("rain_sum_in", _DEC),
    ]
)
