"""Analytics over the raw, append-only history: repeats, revisions, lead times and volumes.

Most of these start by reducing the history to one row per distinct row (or
per key and stamp) with a hash aggregate, which combines map-side before the
shuffle, so repeated loads of a hot location cost no more than one copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions import clock
from vintager.functions.columns import iso_date

# Relative standard deviation asked of the distinct-count sketches; results stay
# well inside a 5% error at this setting.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY, a
# tenth of the 1% allowed, with a sketch small enough for one per location.
QUANTILE_ACCURACY = 1_000


def forecast_date() -> Column:
    return iso_date("time")


def lead_days() -> Column:
    """Forecast day minus the UTC date of the pull, in days."""
    return F.datediff(forecast_date(), clock.utc_date("date_updated"))


def pull_day() -> Column:
    return clock.utc_date("date_updated").alias("pull_day")


def distinct_rows(history: DataFrame) -> DataFrame:
    """Each distinct raw row once, with `copies`, the number of times it was loaded."""
    return history.groupBy(*schemas.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def history_compaction(history: DataFrame) -> DataFrame:
    """One row per distinct raw row (all 13 columns, NULL equal to NULL); every version stays."""
    return history.distinct()


def version_counts(history: DataFrame) -> DataFrame:
    """Revision profile per (city, forecast_date)."""
    h = history.select("city", "date_updated", forecast_date().alias("forecast_date"))
    h = h.withColumn("lead", F.datediff("forecast_date", clock.utc_date("date_updated")))
    return h.groupBy("city", "forecast_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("date_updated").alias("versions"),
        F.min("date_updated").alias("first_pull"),
        F.max("date_updated").alias("last_pull"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
    )


def versions(history: DataFrame) -> DataFrame:
    """One row per distinct (city, time, date_updated) with non-NULL city and forecast day.

    Differing rows sharing one version (a location listed twice in a run)
    count once: the one with the largest maximum temperature, which keeps the
    reduction a hash aggregate and its choice fixed.
    """
    keyed = history.where(F.col("city").isNotNull()).select(
        "city", "time", "date_updated", "temperature_2m_max", forecast_date().alias("forecast_date")
    )
    keyed = keyed.where(F.col("forecast_date").isNotNull())
    return keyed.groupBy("city", "time", "date_updated", "forecast_date").agg(
        F.max("temperature_2m_max").alias("temperature_2m_max")
    )


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Maximum temperature per version, and its change from the next older version of the key.

    The previous version is found within (key, UTC pull day) first; the first
    version of a day takes the last version of the key's previous day with
    versions, from a table with one row per (key, day). No task has to hold
    every version of a key pulled very often.
    """
    v = versions(history).withColumn("__day", clock.utc_date("date_updated"))
    x = F.col("temperature_2m_max").cast("double")
    key = ["city", "forecast_date"]
    in_day = Window.partitionBy(*key, "__day").orderBy("date_updated")
    v = v.select(
        *key,
        "__day",
        "date_updated",
        x.alias("temperature_2m_max"),
        F.lag(x).over(in_day).alias("__prev_in_day"),
        F.lag("date_updated").over(in_day).alias("__prev_stamp"),
    )
    last_of_day = versions(history).groupBy(*key, clock.utc_date("date_updated").alias("__day")).agg(
        F.max_by(F.col("temperature_2m_max").cast("double"), F.col("date_updated")).alias("__last")
    )
    days = Window.partitionBy(*key).orderBy("__day")
    carried = last_of_day.select(
        *[F.col(k).alias(f"__{k}") for k in key], F.col("__day").alias("__d"), F.lag("__last").over(days).alias("__carried")
    )
    cond = [v[k] == carried[f"__{k}"] for k in key] + [v["__day"] == carried["__d"]]
    joined = v.join(carried, cond)
    prev = F.when(F.col("__prev_stamp").isNull(), F.col("__carried")).otherwise(F.col("__prev_in_day"))
    return joined.select(
        *key,
        "date_updated",
        "temperature_2m_max",
        prev.alias("previous_max"),
        (F.col("temperature_2m_max") - prev).alias("change"),
    )


def revision_pairs(history: DataFrame) -> DataFrame:
    """(lead_days, x, y, city, forecast_date): each earlier version's maximum and the final version's, both non-NULL.

    The final version of each key is an aggregate (newest stamp and its
    value), joined back to the key's versions; a key pulled very often is a
    skewed join key that adaptive execution splits, rather than a window
    sorted in one task.
    """
    v = versions(history)
    key = ["city", "forecast_date"]
    finals = v.groupBy(*key).agg(
        F.max("date_updated").alias("__final_stamp"),
        F.max_by(F.col("temperature_2m_max").cast("double"), F.col("date_updated")).alias("y"),
    )
    pairs = v.join(finals, key).where(F.col("date_updated") < F.col("__final_stamp"))
    pairs = pairs.select(
        F.datediff("forecast_date", clock.utc_date("date_updated")).alias("lead_days"),
        F.col("temperature_2m_max").cast("double").alias("x"),
        "y",
        *key,
    )
    return pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def revision_error_by_lead(history: DataFrame) -> DataFrame:
    """Per lead time: how many earlier versions, and their mean and mean absolute error against the final one."""
    d = F.col("x") - F.col("y")
    return revision_pairs(history).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg(d).alias("mean_error"),
        F.avg(F.abs(d)).alias("mean_abs_error"),
    )


def lead_bias_fit(history: DataFrame) -> DataFrame:
    """Per lead time, the least-squares line from an early forecast's maximum to the final one's."""
    fit = revision_pairs(history).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("__lo"),
        F.max("x").alias("__hi"),
    )
    return fit.where(F.col("__lo") < F.col("__hi")).select("lead_days", "n", "slope", "intercept")


def forecast_ranges(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A likely range for the maximum temperature of every forecast day from `as_of` (an instant) on.

    The range spans the middle of what past forecasts of the same city and
    lead time were off by: from the smallest miss that a tenth of them don't
    exceed to the one that nine tenths don't. Equal misses are counted before
    they are put in order, so an often pulled city stays small.
    """
    known = history.where(F.col("date_updated") <= F.lit(as_of).cast("timestamp"))
    today = F.lit(as_of.astimezone(dt.timezone.utc).date())
    group = ["city", "lead_days"]
    misses = revision_pairs(known).where(F.col("forecast_date") < today)
    misses = misses.groupBy(*group, (F.col("y") - F.col("x")).alias("miss")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = misses.withColumns({"upto": F.sum("n").over(whole.orderBy("miss")), "all": F.sum("n").over(whole)})
    least = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("all") * tenths, F.col("miss")))
    past = ranked.groupBy(*group).agg(F.max("all").alias("past_misses"), least(1).alias("low"), least(9).alias("high"))
    newest = versions(known).where(F.col("forecast_date") >= today).groupBy("city", "forecast_date").agg(
        F.max("date_updated").alias("date_updated"),
        F.max_by(F.col("temperature_2m_max").cast("double"), "date_updated").alias("temperature_2m_max"),
    )
    lead = F.datediff("forecast_date", clock.utc_date("date_updated"))
    return newest.withColumn("lead_days", lead).join(past, group, "left").select(
        "city",
        "forecast_date",
        "lead_days",
        "temperature_2m_max",
        F.coalesce("past_misses", F.lit(0)).alias("past_misses"),
        (F.col("temperature_2m_max") + F.col("low")).alias("low"),
        (F.col("temperature_2m_max") + F.col("high")).alias("high"),
    )


def load_volume(history: DataFrame) -> DataFrame:
    """Per UTC pull day: rows, batches (distinct stamps), distinct cities and exact repeated rows."""
    per_row = distinct_rows(history).withColumn("pull_day", pull_day())
    return per_row.groupBy("pull_day").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("date_updated").alias("batches"),
        F.count_distinct("city").alias("cities"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def duplicate_loads(history: DataFrame) -> DataFrame:
    """Pull batches that hold exact repeated rows: rows, distinct rows and the most copies of one row."""
    per_batch = distinct_rows(history).groupBy("date_updated").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
    )
    return per_batch.where(F.col("rows") > F.col("distinct_rows"))


def backfilled_days(history: DataFrame) -> DataFrame:
    """Per city, the pulls made after their forecast day had passed."""
    late = history.where(
        F.col("city").isNotNull() & (forecast_date() < clock.utc_date("date_updated"))
    ).select("city", forecast_date().alias("d"))
    return late.groupBy("city").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("d").alias("first_late_day"),
        F.max("d").alias("last_late_day"),
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Missing forecast days per city between its first and last day, grouped into runs.

    The history is first reduced to the distinct (city, day) pairs, so the
    window over a city holds at most one row per day of the covered span.
    """
    days = (
        history.where(F.col("city").isNotNull())
        .select("city", forecast_date().alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("city").orderBy("d")
    runs = days.select("city", "d", F.lead("d").over(w).alias("next_d")).where(
        F.datediff("next_d", "d") > 1
    )
    runs = runs.select(
        "city",
        F.date_add("d", 1).alias("gap_start"),
        (F.datediff("next_d", "d") - 1).alias("gap_days"),
        F.date_sub("next_d", 1).alias("gap_end"),
    )
    return runs.select(
        "city",
        F.explode(F.sequence("gap_start", "gap_end")).alias("missing_date"),
        "gap_start",
        F.col("gap_days").cast("int").alias("gap_days"),
    )


def approx_distinct_keys(history: DataFrame) -> DataFrame:
    """Per UTC pull day, sketched counts of distinct cities and of distinct (city, day) pairs."""
    both = F.col("city").isNotNull() & F.col("time").isNotNull()
    pair = F.when(both, F.xxhash64("city", "time"))
    return history.groupBy(pull_day()).agg(
        F.approx_count_distinct("city", SKETCH_RSD).alias("approx_cities"),
        F.approx_count_distinct(pair, SKETCH_RSD).alias("approx_keys"),
    )


def approx_measure_quantiles(stg: DataFrame) -> DataFrame:
    """Per city, the sketched median and 90th percentile of the current daily maximum temperature."""
    rows = stg.where(F.col("city").isNotNull() & F.col("temperature_2m_max_c").isNotNull())
    x = F.col("temperature_2m_max_c").cast("double")
    q = F.percentile_approx(x, [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].alias("p50_max_c"), F.col("q")[1].alias("p90_max_c")
    )


def refresh_replay(history: DataFrame) -> DataFrame:
    """Replay the history batch by batch in stamp order: what each refresh inserted and replaced.

    A key is inserted by the first batch that holds it and replaced by every
    later one. So a batch inserts the keys whose first stamp is its own and replaces
    all others that it holds: two counts, not a loop over batches. The running count
    of current keys is a prefix sum over batches, taken in two levels so that
    no single task sees every batch: totals per UTC pull day are summed up
    over the days, and each day adds its own running sum within the day.
    """
    key_stamp = history.select("city", "time", "date_updated").distinct()
    first = history.groupBy("city", "time").agg(F.min("date_updated").alias("__first"))
    held = key_stamp.groupBy("date_updated").agg(F.count(F.lit(1)).alias("__held"))
    new = first.groupBy(F.col("__first").alias("date_updated")).agg(F.count(F.lit(1)).alias("__new"))
    inserted = F.coalesce("__new", F.lit(0))
    per_batch_keys = held.join(new, "date_updated", "left").select(
        "date_updated", inserted.alias("keys_inserted"), (F.col("__held") - inserted).alias("keys_replaced")
    )
    per_batch_rows = distinct_rows(history).groupBy("date_updated").agg(F.count(F.lit(1)).alias("rows"))
    out = per_batch_rows.join(per_batch_keys, "date_updated").withColumn("__day", clock.utc_date("date_updated"))
    per_day = out.groupBy("__day").agg(F.sum("keys_inserted").alias("__day_inserted"))
    days_before = per_day.select(
        "__day",
        (
            F.sum("__day_inserted").over(Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__before"),
    )
    within_day = Window.partitionBy("__day").orderBy("date_updated").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return out.join(days_before, "__day").select(
        "date_updated",
        "rows",
        "keys_inserted",
        "keys_replaced",
        (F.coalesce(F.col("__before"), F.lit(0)) + F.sum("keys_inserted").over(within_day)).alias("current_keys"),
    )


_ALL = ", ".join(f'"{c}"' for c in schemas.HISTORY_COLUMNS)

HISTORY_COMPACTION_SQL = "SELECT DISTINCT * FROM pull_history"

VERSION_COUNTS_SQL = """
SELECT city, TRY_CAST("time" AS DATE) AS forecast_date, count(*) AS row_count,
  count(DISTINCT date_updated) AS versions, min(date_updated) AS first_pull, max(date_updated) AS last_pull,
  CAST(min(TRY_CAST("time" AS DATE) - CAST(date_updated AT TIME ZONE 'UTC' AS DATE)) AS INT) AS min_lead,
  CAST(max(TRY_CAST("time" AS DATE) - CAST(date_updated AT TIME ZONE 'UTC' AS DATE)) AS INT) AS max_lead
FROM pull_history GROUP BY 1, 2
"""

VERSIONS_SQL = """
SELECT city, "time", date_updated, max(temperature_2m_max) AS temperature_2m_max,
  TRY_CAST("time" AS DATE) AS forecast_date
FROM pull_history WHERE city IS NOT NULL AND TRY_CAST("time" AS DATE) IS NOT NULL
GROUP BY city, "time", date_updated
"""

FORECAST_REVISIONS_SQL = f"""
SELECT city, forecast_date, date_updated, CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
  lag(CAST(temperature_2m_max AS DOUBLE)) OVER w AS previous_max,
  CAST(temperature_2m_max AS DOUBLE) - lag(CAST(temperature_2m_max AS DOUBLE)) OVER w AS change
FROM ({VERSIONS_SQL}) WINDOW w AS (PARTITION BY city, forecast_date ORDER BY date_updated)
"""

REVISION_PAIRS_SQL = f"""
SELECT lead_days, x, y, city, forecast_date FROM (
  SELECT city, forecast_date, CAST(forecast_date - CAST(date_updated AT TIME ZONE 'UTC' AS DATE) AS INT) AS lead_days,
    CAST(temperature_2m_max AS DOUBLE) AS x,
    first_value(CAST(temperature_2m_max AS DOUBLE)) OVER w AS y,
    row_number() OVER w AS rk
  FROM ({VERSIONS_SQL}) WINDOW w AS (PARTITION BY city, forecast_date ORDER BY date_updated DESC))
WHERE rk > 1 AND x IS NOT NULL AND y IS NOT NULL
"""

REVISION_ERROR_BY_LEAD_SQL = f"""
SELECT lead_days, count(*) AS versions, avg(x - y) AS mean_error, avg(abs(x - y)) AS mean_abs_error
FROM ({REVISION_PAIRS_SQL}) GROUP BY lead_days
"""

FORECAST_RANGES_SQL = f"""
WITH m AS (
  SELECT city, lead_days, y - x AS miss, count(*) OVER (PARTITION BY city, lead_days) AS n,
    row_number() OVER (PARTITION BY city, lead_days ORDER BY y - x) AS i
  FROM ({REVISION_PAIRS_SQL}) WHERE forecast_date < {{as_of}}),
p AS (SELECT city, lead_days, count(*) AS past_misses, min(miss) FILTER (10 * i >= n) AS low,
        min(miss) FILTER (10 * i >= 9 * n) AS high FROM m GROUP BY ALL),
v AS (SELECT city, forecast_date, CAST(temperature_2m_max AS DOUBLE) AS t,
        CAST(forecast_date - CAST(date_updated AT TIME ZONE 'UTC' AS DATE) AS INT) AS lead_days
      FROM ({VERSIONS_SQL}) WHERE forecast_date >= {{as_of}}
      QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY date_updated DESC) = 1)
SELECT v.city, v.forecast_date, v.lead_days, t AS temperature_2m_max, coalesce(past_misses, 0) AS past_misses,
  t + low AS low, t + high AS high
FROM v LEFT JOIN p ON v.city = p.city AND v.lead_days = p.lead_days
"""

LEAD_BIAS_FIT_SQL = f"""
SELECT lead_days, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM ({REVISION_PAIRS_SQL}) GROUP BY lead_days HAVING count(DISTINCT x) >= 2
"""

LOAD_VOLUME_SQL = """
WITH a AS (SELECT CAST(date_updated AT TIME ZONE 'UTC' AS DATE) AS pull_day, count(*) AS rows,
             count(DISTINCT date_updated) AS batches, count(DISTINCT city) AS cities
           FROM pull_history GROUP BY 1),
d AS (SELECT CAST(date_updated AT TIME ZONE 'UTC' AS DATE) AS pull_day, count(*) AS n
      FROM (SELECT DISTINCT * FROM pull_history) GROUP BY 1)
SELECT a.pull_day, a.rows, a.batches, a.cities, a.rows - d.n AS repeated_rows FROM a JOIN d USING (pull_day)
"""

DUPLICATE_LOADS_SQL = f"""
SELECT date_updated, sum(copies) AS rows, count(*) AS distinct_rows, max(copies) AS max_copies
FROM (SELECT {_ALL}, count(*) AS copies FROM pull_history GROUP BY ALL)
GROUP BY date_updated HAVING sum(copies) > count(*)
"""

BACKFILLED_DAYS_SQL = """
SELECT city, count(*) AS late_rows, min(TRY_CAST("time" AS DATE)) AS first_late_day,
  max(TRY_CAST("time" AS DATE)) AS last_late_day
FROM pull_history WHERE city IS NOT NULL
  AND TRY_CAST("time" AS DATE) < CAST(date_updated AT TIME ZONE 'UTC' AS DATE)
GROUP BY city
"""

HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT city, TRY_CAST("time" AS DATE) AS d FROM pull_history
           WHERE city IS NOT NULL AND TRY_CAST("time" AS DATE) IS NOT NULL),
r AS (SELECT city, d, lead(d) OVER (PARTITION BY city ORDER BY d) AS nd FROM d)
SELECT city, CAST(m AS DATE) AS missing_date, CAST(d + 1 AS DATE) AS gap_start, CAST(nd - d - 1 AS INT) AS gap_days
FROM (SELECT *, unnest(range(CAST(d + 1 AS TIMESTAMP), CAST(nd AS TIMESTAMP), INTERVAL 1 DAY)) AS m FROM r WHERE nd - d > 1)
"""

REFRESH_REPLAY_SQL = f"""
WITH ks AS (SELECT DISTINCT city, "time", date_updated FROM pull_history),
f AS (SELECT city, "time", min(date_updated) AS first_stamp FROM pull_history GROUP BY ALL),
b AS (SELECT ks.date_updated, count(*) FILTER (WHERE ks.date_updated = f.first_stamp) AS keys_inserted,
        count(*) FILTER (WHERE ks.date_updated <> f.first_stamp) AS keys_replaced
      FROM ks JOIN f ON ks.city IS NOT DISTINCT FROM f.city AND ks."time" IS NOT DISTINCT FROM f."time"
      GROUP BY ks.date_updated),
r AS (SELECT date_updated, count(*) AS rows FROM (SELECT DISTINCT * FROM pull_history) GROUP BY date_updated)
SELECT r.date_updated, r.rows, b.keys_inserted, b.keys_replaced,
  CAST(sum(b.keys_inserted) OVER (ORDER BY r.date_updated ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS current_keys
FROM r JOIN b USING (date_updated)
"""
