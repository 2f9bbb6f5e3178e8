"""Unit conversions of the daily measures, as Column expressions.

Raw measures are stored as 32-bit floats. Each conversion widens the float to
double first, converts from the unrounded value, and rounds to two decimals
with halves away from zero on the binary value. A plain decimal cast would
round the printed value instead, which gives 0.15 h for 522 s rather than 0.14.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintager.functions.columns import col_of

# Divisors of the imperial conversions: km per mile as used by the published
# forecasts (1.609, not the exact 1.609344), millimetres per inch, seconds per hour.
KM_PER_MILE = 1.609
MM_PER_INCH = 25.4
SECONDS_PER_HOUR = 3600.0

DECIMAL_2 = "decimal(10,2)"


def round2(x) -> Column:
    """Round a double to 2 decimals, halves away from zero, as DECIMAL(10,2)."""
    x = col_of(x).cast("double")
    return (F.signum(x) * F.floor(F.abs(x) * 100.0 + 0.5) / 100.0).cast(DECIMAL_2)


def widened(x) -> Column:
    return col_of(x).cast("double")


def celsius_to_fahrenheit(c) -> Column:
    return widened(c) * 9.0 / 5.0 + 32.0


def seconds_to_hours(s) -> Column:
    return widened(s) / SECONDS_PER_HOUR


def kph_to_mph(v) -> Column:
    return widened(v) / KM_PER_MILE


def mm_to_inches(r) -> Column:
    return widened(r) / MM_PER_INCH


def converted_measures() -> dict[str, Column]:
    """The 13 published measure columns by name, from the raw history's float columns."""
    cols = [
        round2(widened("uv_index_max")).alias("uv_index_max"),
        round2(widened("temperature_2m_max")).alias("temperature_2m_max_c"),
        round2(celsius_to_fahrenheit("temperature_2m_max")).alias("temperature_2m_max_f"),
        round2(widened("temperature_2m_min")).alias("temperature_2m_min_c"),
        round2(celsius_to_fahrenheit("temperature_2m_min")).alias("temperature_2m_min_f"),
        round2(widened("temperature_2m_mean")).alias("temperature_2m_mean_c"),
        round2(celsius_to_fahrenheit("temperature_2m_mean")).alias("temperature_2m_mean_f"),
        round2(widened("daylight_duration")).alias("daylight_duration_sec"),
        round2(seconds_to_hours("daylight_duration")).alias("daylight_duration_hr"),
        round2(widened("wind_gusts_10m_max")).alias("wind_gusts_10m_max_kph"),
        round2(kph_to_mph("wind_gusts_10m_max")).alias("wind_gusts_10m_max_mph"),
        round2(widened("rain_sum")).alias("rain_sum_mm"),
        round2(mm_to_inches("rain_sum")).alias("rain_sum_in"),
    ]
    names = [
        "uv_index_max",
        "temperature_2m_max_c",
        "temperature_2m_max_f",
        "temperature_2m_min_c",
        "temperature_2m_min_f",
        "temperature_2m_mean_c",
        "temperature_2m_mean_f",
        "daylight_duration_sec",
        "daylight_duration_hr",
        "wind_gusts_10m_max_kph",
        "wind_gusts_10m_max_mph",
        "rain_sum_mm",
        "rain_sum_in",
    ]
    return dict(zip(names, cols))
