"""Data checks. A check returns its offending rows; no rows means it passes.

Checks only warn: they never stop a build. Each is a single pass where it can
be (several rules become an array of rule names that is exploded), and the gap
checks build their 15-day grid with a generator per city rather than a join
against a calendar, so the grid grows only with the number of cities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintager.functions import clock
from vintager.functions.columns import iso_date, normalized_name
from vintager.operators.versions import pulled_until

GAP_DAYS = 7
SEVERITY = "warn"


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(str(as_of)).cast("date")


def _rules(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds (a NULL condition does not fire)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull()
    )


def not_null_failures(stg: DataFrame) -> DataFrame:
    """Staging rows lacking forecast day, city or mean temperature, one row per failed check."""
    failed = _rules(
        [
            ("forecast_date_not_null", F.col("forecast_date").isNull()),
            ("city_not_null", F.col("city").isNull()),
            ("temperature_2m_mean_c_not_null", F.col("temperature_2m_mean_c").isNull()),
        ]
    )
    return stg.select(
        F.explode(failed).alias("check_name"), "city", "forecast_date", "date_updated_utc"
    )


def _window_days(as_of) -> Column:
    d = _as_date(as_of)
    return F.sequence(F.date_sub(d, GAP_DAYS), F.date_add(d, GAP_DAYS))


def expected_grid(keys: DataFrame, as_of) -> DataFrame:
    """Every distinct city of `keys` (NULL included) crossed with the 15 days around `as_of`.

    `keys` is the mart, or anything with the mart's (city, forecast_date) keys.
    """
    cities = keys.select("city").distinct()
    return cities.select(F.explode(_window_days(as_of)).alias("cdate"), "city")


def _present(keys: DataFrame, as_of) -> DataFrame:
    d = _as_date(as_of)
    lo, hi = F.date_sub(d, GAP_DAYS), F.date_add(d, GAP_DAYS)
    return keys.where(F.col("forecast_date").between(lo, hi)).select("city", "forecast_date").distinct()


def _missing(grid: DataFrame, keys: DataFrame, as_of) -> DataFrame:
    present = _present(keys, as_of)
    cond = (grid["cdate"] == present["forecast_date"]) & (grid["city"] == present["city"])
    return grid.join(present, cond, "left_anti")


def forecast_gaps(keys: DataFrame, as_of) -> DataFrame:
    """(cdate, city) pairs of the grid with no mart row; plain equality, so the NULL city always gaps."""
    gaps = _missing(expected_grid(keys, as_of), keys, as_of)
    return gaps.select(
        "cdate",
        "city",
        F.lit(None).cast("date").alias("forecast_date"),
        F.lit(0).cast("bigint").alias("forecast_count"),
    )


def expected_city_gaps(keys: DataFrame, locations: DataFrame, as_of) -> DataFrame:
    """Gap check against the listed locations: a listed city never loaded shows all 15 days."""
    cities = locations.where(F.col("city").isNotNull()).select("city").distinct()
    grid = cities.select(F.explode(_window_days(as_of)).alias("cdate"), "city")
    return _missing(grid, keys, as_of).select("cdate", "city")


def date_window_rows(rows: DataFrame, as_of) -> DataFrame:
    """Rows whose forecast day lies within 7 days of `as_of`."""
    d = _as_date(as_of)
    return rows.where(F.col("forecast_date").between(F.date_sub(d, GAP_DAYS), F.date_add(d, GAP_DAYS)))


def date_window(mart: DataFrame, as_of) -> DataFrame:
    """Mart rows within 7 days of `as_of`, with their day offset."""
    inside = date_window_rows(mart, as_of)
    return inside.select("city", "forecast_date", F.datediff("forecast_date", _as_date(as_of)).alias("day_offset"))


def unaccepted_codes(mart: DataFrame, codes: DataFrame) -> DataFrame:
    """Non-NULL mart codes that the lookup does not list, with their mart row counts."""
    used = mart.where(F.col("weather_code").isNotNull()).groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return _not_listed(used, codes)


def _not_listed(per_code: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of a per-code table whose code the lookup does not list (the mart validated the lookup)."""
    known = codes.where(F.col("code").isNotNull()).select("code").distinct()
    return per_code.join(known, per_code["weather_code"] == known["code"], "left_anti")


CHECK_NAMES = (
    "forecast_date_not_null",
    "city_not_null",
    "temperature_2m_mean_c_not_null",
    "weather_code_def_not_null",
    "forecast_gaps",
    "unaccepted_codes",
)


def verdicts(counts: DataFrame) -> DataFrame:
    """(check_name, failures) rows to (check_name, failures, severity, status)."""
    return counts.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.lit(SEVERITY).alias("severity"),
        F.when(F.col("failures") > 0, "warn").otherwise("pass").alias("status"),
    )


def quality_summary(mart: DataFrame, codes: DataFrame, as_of, keys: DataFrame | None = None) -> DataFrame:
    """Verdict of every check of a build over the mart.

    One aggregate per weather code over the mart carries the four column
    checks and the accepted-values check: the column counts are its sums and
    the unaccepted codes its rows not in the lookup. Both read the same
    aggregate, so the mart is computed once. The gap check adds one count;
    `keys` may stand in for the mart there (anything with the mart's keys).
    """
    per_code = mart.groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("forecast_date").isNull()).alias("forecast_date_not_null"),
        F.count_if(F.col("city").isNull()).alias("city_not_null"),
        F.count_if(F.col("temperature_2m_mean_c").isNull()).alias("temperature_2m_mean_c_not_null"),
        F.count_if(F.col("weather_code_def").isNull()).alias("weather_code_def_not_null"),
    )
    sums = per_code.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in CHECK_NAMES[:4]])
    cols = sums.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in CHECK_NAMES[:4]])
        ).alias("c")
    ).select("c.*")
    gaps = forecast_gaps(keys if keys is not None else mart, as_of).agg(
        F.lit("forecast_gaps").alias("check_name"), F.count(F.lit(1)).alias("failures")
    )
    listed = per_code.where(F.col("weather_code").isNotNull())
    codes_bad = _not_listed(listed, codes).agg(
        F.lit("unaccepted_codes").alias("check_name"), F.count(F.lit(1)).alias("failures")
    )
    return verdicts(cols.unionByName(gaps).unionByName(codes_bad))


def measure_consistency_check(history: DataFrame) -> DataFrame:
    """Raw rows whose measures contradict each other or physical limits, one row per broken rule."""
    tmin, tmax, tmean = F.col("temperature_2m_min"), F.col("temperature_2m_max"), F.col("temperature_2m_mean")
    day = F.col("daylight_duration")
    broken = _rules(
        [
            ("min_above_max", tmin > tmax),
            ("mean_outside_range", tmin.isNotNull() & tmax.isNotNull() & ((tmean < tmin) | (tmean > tmax))),
            ("negative_rain", F.col("rain_sum") < 0),
            ("negative_gusts", F.col("wind_gusts_10m_max") < 0),
            ("negative_uv", F.col("uv_index_max") < 0),
            ("daylight_out_of_range", (day < 0) | (day > 86400)),
            ("sunset_before_sunrise", clock.parse_utc_text("sunset") < clock.parse_utc_text("sunrise")),
        ]
    )
    return history.select("date_updated", "time", "city", F.explode(broken).alias("rule"))


def city_key_variants(history: DataFrame) -> DataFrame:
    """Normalised names that two or more distinct city texts of the history share.

    Rows are first reduced to one per distinct text (partial aggregation), so
    the second grouping sees only the distinct names.
    """
    texts = history.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return (
        texts.groupBy(normalized_name("city").alias("normalized"))
        .agg(
            F.sort_array(F.collect_list("city")).alias("variants"),
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("texts"),
        )
        .where(F.col("texts") >= 2)
        .select("normalized", "variants", "row_count")
    )


def locations_validation(locations: DataFrame) -> DataFrame:
    """Listed locations that would fetch badly, one row per row and issue."""
    per_text = locations.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("__listed")
    )
    per_norm = (
        per_text.groupBy(normalized_name("city").alias("__norm"))
        .agg(F.count(F.lit(1)).alias("__texts"))
    )
    rows = locations.withColumn("__norm", normalized_name("city"))
    rows = rows.join(per_text, "city", "left").join(per_norm, "__norm", "left")
    lat, lon = F.col("lat"), F.col("lon")
    issues = _rules(
        [
            ("null_city", F.col("city").isNull()),
            ("null_coordinates", lat.isNull() | lon.isNull()),
            ("out_of_range", (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)),
            ("listed_twice", F.col("__listed") > 1),
            ("spelling_variant", F.col("__texts") > 1),
        ]
    )
    return rows.select("city", "lat", "lon", F.explode(issues).alias("issue"))


def freshness_check(history: DataFrame, as_of) -> DataFrame:
    """Per city: newest pull at or before `as_of`, its age in hours, and the furthest forecast day."""
    ts = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    seen = pulled_until(history, as_of).where(F.col("city").isNotNull())
    per_city = seen.groupBy("city").agg(
        F.max("date_updated").alias("last_pull"),
        F.max(iso_date("time")).alias("last_forecast_date"),
    )
    return per_city.select(
        "city",
        "last_pull",
        (clock.micros_between(F.col("last_pull"), ts) / 3.6e9).alias("age_hours"),
        "last_forecast_date",
    )


# Reference SQL, in DuckDB. `{staging}` and `{mart}` are replaced by subqueries;
# `{as_of}` by a DATE expression.
NOT_NULL_FAILURES_SQL = """
SELECT * FROM (
  SELECT 'forecast_date_not_null' AS check_name, city, forecast_date, date_updated_utc FROM ({staging}) WHERE forecast_date IS NULL
  UNION ALL
  SELECT 'city_not_null', city, forecast_date, date_updated_utc FROM ({staging}) WHERE city IS NULL
  UNION ALL
  SELECT 'temperature_2m_mean_c_not_null', city, forecast_date, date_updated_utc FROM ({staging}) WHERE temperature_2m_mean_c IS NULL)
"""

EXPECTED_GRID_SQL = """
SELECT CAST(d AS DATE) AS cdate, c.city
FROM (SELECT DISTINCT city FROM ({mart})) c,
     (SELECT unnest(range(CAST({as_of} AS TIMESTAMP) - INTERVAL 7 DAY, CAST({as_of} AS TIMESTAMP) + INTERVAL 8 DAY, INTERVAL 1 DAY)) AS d) days
"""

FORECAST_GAPS_SQL = """
SELECT g.cdate, g.city, CAST(NULL AS DATE) AS forecast_date, CAST(0 AS BIGINT) AS forecast_count
FROM ({grid}) g LEFT JOIN ({mart}) m ON g.cdate = m.forecast_date AND g.city = m.city
WHERE m.forecast_date IS NULL
"""

EXPECTED_CITY_GAPS_SQL = """
SELECT g.cdate, g.city FROM (
  SELECT CAST(d AS DATE) AS cdate, c.city
  FROM (SELECT DISTINCT city FROM locations WHERE city IS NOT NULL) c,
       (SELECT unnest(range(CAST({as_of} AS TIMESTAMP) - INTERVAL 7 DAY, CAST({as_of} AS TIMESTAMP) + INTERVAL 8 DAY, INTERVAL 1 DAY)) AS d) days) g
WHERE NOT EXISTS (SELECT 1 FROM ({mart}) m WHERE m.forecast_date = g.cdate AND m.city = g.city)
"""

DATE_WINDOW_SQL = """
SELECT city, forecast_date, CAST(forecast_date - {as_of} AS INT) AS day_offset
FROM ({mart}) WHERE forecast_date BETWEEN {as_of} - 7 AND {as_of} + 7
"""

UNACCEPTED_CODES_SQL = """
SELECT weather_code, count(*) AS row_count FROM ({mart})
WHERE weather_code IS NOT NULL AND weather_code NOT IN (SELECT code FROM weather_codes WHERE code IS NOT NULL)
GROUP BY weather_code
"""

MEASURE_CONSISTENCY_SQL = """
SELECT date_updated, "time", city, rule FROM (
  SELECT *, unnest([
    CASE WHEN temperature_2m_min > temperature_2m_max THEN 'min_above_max' END,
    CASE WHEN (temperature_2m_mean < temperature_2m_min OR temperature_2m_mean > temperature_2m_max)
      AND temperature_2m_min IS NOT NULL AND temperature_2m_max IS NOT NULL THEN 'mean_outside_range' END,
    CASE WHEN rain_sum < 0 THEN 'negative_rain' END,
    CASE WHEN wind_gusts_10m_max < 0 THEN 'negative_gusts' END,
    CASE WHEN uv_index_max < 0 THEN 'negative_uv' END,
    CASE WHEN daylight_duration < 0 OR daylight_duration > 86400 THEN 'daylight_out_of_range' END,
    CASE WHEN TRY_CAST(sunset AS TIMESTAMP) < TRY_CAST(sunrise AS TIMESTAMP) THEN 'sunset_before_sunrise' END
  ]) AS rule FROM pull_history) WHERE rule IS NOT NULL
"""

CITY_KEY_VARIANTS_SQL = """
SELECT normalized, list_sort(list(city)) AS variants, sum(n) AS row_count FROM (
  SELECT city, lower(regexp_replace(city, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS normalized, count(*) AS n
  FROM pull_history WHERE city IS NOT NULL GROUP BY city)
GROUP BY normalized HAVING count(*) >= 2
"""

LOCATIONS_VALIDATION_SQL = """
WITH l AS (SELECT *, lower(regexp_replace(city, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS norm FROM locations),
t AS (SELECT city, count(*) AS listed FROM locations WHERE city IS NOT NULL GROUP BY city),
n AS (SELECT norm, count(DISTINCT city) AS texts FROM l WHERE city IS NOT NULL GROUP BY norm)
SELECT city, lat, lon, issue FROM (
  SELECT l.city, l.lat, l.lon, unnest([
    CASE WHEN l.city IS NULL THEN 'null_city' END,
    CASE WHEN l.lat IS NULL OR l.lon IS NULL THEN 'null_coordinates' END,
    CASE WHEN l.lat < -90 OR l.lat > 90 OR l.lon < -180 OR l.lon > 180 THEN 'out_of_range' END,
    CASE WHEN t.listed > 1 THEN 'listed_twice' END,
    CASE WHEN n.texts > 1 THEN 'spelling_variant' END]) AS issue
  FROM l LEFT JOIN t ON l.city = t.city LEFT JOIN n ON l.norm = n.norm) WHERE issue IS NOT NULL
"""

FRESHNESS_SQL = """
SELECT city, max(date_updated) AS last_pull,
  (epoch_us({as_of}) - epoch_us(max(date_updated))) / 3.6e9 AS age_hours,
  max(TRY_CAST("time" AS DATE)) AS last_forecast_date
FROM pull_history WHERE date_updated <= {as_of} AND city IS NOT NULL GROUP BY city
"""
