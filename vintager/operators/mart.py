"""The weather-code lookup and the forecast mart.

The lookup is a seed of fixed size. It is validated (no NULL code, one
description per code) and reduced to one row per code in a single aggregate;
the same action returns its row count, and the lookup is broadcast only when
that count is under a bound. Past it the join falls back to a shuffle join, so
the mart never relies on an unchecked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.functions import clock
from vintager.operators import staging

MISSING_DESCRIPTION = "Missing Description"

# Largest lookup broadcast to every task; the seed holds a few dozen codes.
BROADCAST_MAX_ROWS = 100_000


class CodeLookupError(ValueError):
    """The code lookup has a NULL code or a code with two different descriptions."""


def validated_codes(codes: DataFrame) -> tuple[DataFrame, int]:
    """One row per code of the lookup, and the number of codes.

    Exact repeated rows collapse into one. A NULL code, or a code listed with
    two different descriptions, fails the load before anything is written.
    """
    per_code = codes.groupBy("code").agg(
        F.min("description").alias("description"),
        F.count_distinct("description").alias("n_desc"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("description").isNull().cast("int")).alias("has_null_desc"),
    )
    check = per_code.agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("code").isNull()).alias("null_codes"),
        F.count_if((F.col("n_desc") > 1) | ((F.col("n_desc") == 1) & (F.col("has_null_desc") == 1))).alias(
            "conflicting"
        ),
    ).first()
    if check["null_codes"]:
        raise CodeLookupError("weather code lookup has a NULL code")
    if check["conflicting"]:
        raise CodeLookupError(f"weather code lookup has {check['conflicting']} code(s) with conflicting descriptions")
    return per_code.select("code", "description"), int(check["codes"])


def seed_load(codes: DataFrame) -> DataFrame:
    """The lookup as a clean dimension: one row per code, texts unchanged."""
    clean, _ = validated_codes(codes)
    return clean


def sized_lookup(codes: DataFrame) -> DataFrame:
    """Validated lookup, marked for broadcast when its checked size allows it."""
    clean, n = validated_codes(codes)
    return F.broadcast(clean) if n <= BROADCAST_MAX_ROWS else clean


def describe_codes(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join `weather_code` to the lookup; unknown and NULL codes get the default label."""
    lk = lookup.select(F.col("code").alias("__code"), F.col("description").alias("__desc"))
    return (
        fact.join(lk, fact["weather_code"] == lk["__code"], "left")
        .withColumn("weather_code_def", F.coalesce(F.col("__desc"), F.lit(MISSING_DESCRIPTION)))
        .drop("__code", "__desc")
    )


MART_COLUMNS = (
    "date_updated_utc",
    "date_updated_pt",
    "forecast_date",
    "city",
    "weather_code",
    "weather_code_def",
    "uv_index_max",
    "temperature_2m_max_c",
    "temperature_2m_max_f",
    "temperature_2m_min_c",
    "temperature_2m_min_f",
    "temperature_2m_mean_c",
    "temperature_2m_mean_f",
    "sunrise_utc",
    "sunrise_pt",
    "sunset_utc",
    "sunset_pt",
    "daylight_duration_sec",
    "daylight_duration_hr",
    "wind_gusts_10m_max_kph",
    "wind_gusts_10m_max_mph",
    "rain_sum_mm",
    "rain_sum_in",
)


def forecast_mart(history: DataFrame, codes: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """The mart: staging without `row_num`, with the code's description after the code.

    One shuffle (the newest-version window) and one broadcast hash join.
    """
    stg = staging.forecast_staging(history, zone).drop("row_num")
    return describe_codes(stg, sized_lookup(codes)).select(*MART_COLUMNS)


def code_lookup(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Every code used in the history (NULL included) with its description and row count.

    The history is aggregated per code first (partial aggregation before the
    shuffle), so the join sees one row per code.
    """
    used = history.groupBy("weather_code").agg(F.count(F.lit(1)).alias("row_count"))
    return describe_codes(used, sized_lookup(codes)).select("weather_code", "weather_code_def", "row_count")


SEED_LOAD_SQL = "SELECT DISTINCT code, description FROM weather_codes"

CODES_SQL = "(SELECT DISTINCT code, description FROM weather_codes)"

FORECAST_MART_SQL = f"""
SELECT s.date_updated_utc, s.date_updated_pt, s.forecast_date, s.city, s.weather_code,
  coalesce(c.description, 'Missing Description') AS weather_code_def,
  s.* EXCLUDE (date_updated_utc, date_updated_pt, forecast_date, city, weather_code, row_num)
FROM ({staging.FORECAST_STAGING_SQL}) s LEFT JOIN {CODES_SQL} c ON s.weather_code = c.code
"""

CODE_LOOKUP_SQL = f"""
SELECT h.weather_code, coalesce(c.description, 'Missing Description') AS weather_code_def, h.row_count
FROM (SELECT weather_code, count(*) AS row_count FROM pull_history GROUP BY weather_code) h
LEFT JOIN {CODES_SQL} c ON h.weather_code = c.code
"""
