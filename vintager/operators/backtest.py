"""Would correcting forecasts have helped? Each month is scored with what was known before it began.

A line for a month is fitted to the forecasts known at its cut, its first day at
00:00 UTC. The final version of a day can change from cut to cut, when a day is pulled again
later. So each day's versions are paired with its final version once for every span of
cuts in which that one is the newest, and these pairs are summed per lead time and span.
Only the sums, a few rows per lead time and pair of months, are spread over the months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.functions import clock
from vintager.operators.history import REVISION_PAIRS_SQL, VERSIONS_SQL, revision_pairs, versions

KEY = ["city", "forecast_date"]


def _month(day) -> Column:
    return F.trunc(day, "month")


def _known_pairs(history: DataFrame) -> DataFrame:
    """(lead_days, x, y, from_cut, to_cut): a version, and the final one as known from one cut up to, not including, another."""
    pulled, value = clock.utc_date("date_updated"), F.col("temperature_2m_max").cast("double")
    # A version counts from the first cut after both its pull and its forecast day.
    known = versions(history).select(
        *KEY, "date_updated", value.alias("x"), F.datediff("forecast_date", pulled).alias("lead_days"),
        F.add_months(_month(F.greatest(pulled, F.col("forecast_date"))), 1).alias("known_from"),
    )
    by_cut = known.groupBy(*KEY, "known_from").agg(F.max(F.struct("date_updated", "x")).alias("newest"))
    cuts = Window.partitionBy(*KEY).orderBy("known_from")  # a row per month at most
    finals = by_cut.select(
        *KEY, F.col("known_from").alias("from_cut"), F.lead("known_from").over(cuts).alias("to_cut"), F.max("newest").over(cuts).alias("final")
    )
    pairs = known.join(finals, KEY).where("known_from <= from_cut AND date_updated < final.date_updated")
    return pairs.select("lead_days", "x", F.col("final.x").alias("y"), "from_cut", "to_cut").where("x IS NOT NULL AND y IS NOT NULL")


def monthly_lines(history: DataFrame) -> DataFrame:
    """(month, lead_days, training_pairs, slope, intercept): the correction that could be learnt before each forecast month."""
    x, y = F.col("x"), F.col("y")
    sums = _known_pairs(history).groupBy("lead_days", "from_cut", "to_cut").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.min(x).alias("low"), F.max(x).alias("high"),
    )
    last = versions(history).agg(F.max(_month("forecast_date")).alias("last"))  # one row
    until = F.coalesce(F.add_months("to_cut", -1), F.col("last"))
    spread = sums.join(F.broadcast(last)).where(F.col("from_cut") <= until)
    spread = spread.withColumn("month", F.explode(F.sequence("from_cut", until, F.expr("INTERVAL 1 MONTH"))))
    total = spread.groupBy("month", "lead_days").agg(
        *(F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")), F.min("low").alias("low"), F.max("high").alias("high")
    )
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"))
    lines = total.where("low < high").withColumn("slope", slope)
    return lines.select("month", "lead_days", F.col("n").alias("training_pairs"), "slope", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).alias("intercept"))


def forecast_backtest(history: DataFrame) -> DataFrame:
    """Per forecast month and lead time, the mean absolute error of early forecasts with and without the correction.

    Months and lead times without forecasts of their own, or without a line from before, have no row.
    """
    own = revision_pairs(history).withColumn("month", _month("forecast_date"))
    corrected = F.col("intercept") + F.col("slope") * F.col("x")
    return own.join(monthly_lines(history), ["month", "lead_days"]).groupBy("month", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.max("training_pairs").alias("training_pairs"),
        F.avg(F.abs(F.col("x") - F.col("y"))).alias("raw_error"),
        F.avg(F.abs(corrected - F.col("y"))).alias("corrected_error"),
    )


FORECAST_BACKTEST_SQL = f"""
WITH v AS ({VERSIONS_SQL}), months AS (SELECT DISTINCT date_trunc('month', forecast_date) AS month FROM v),
k AS (
  SELECT month, CAST(forecast_date - CAST(date_updated AT TIME ZONE 'UTC' AS DATE) AS INT) AS lead_days,
    CAST(temperature_2m_max AS DOUBLE) AS x, first_value(CAST(temperature_2m_max AS DOUBLE)) OVER w AS y, row_number() OVER w AS rk
  FROM months JOIN v ON forecast_date < month AND date_updated < CAST(month AS TIMESTAMP) AT TIME ZONE 'UTC'
  WINDOW w AS (PARTITION BY month, city, forecast_date ORDER BY date_updated DESC)),
l AS (
  SELECT month, lead_days, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM k
  WHERE rk > 1 AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL HAVING count(DISTINCT x) >= 2)
SELECT CAST(l.month AS DATE) AS month, l.lead_days, count(*) AS forecasts, max(l.n) AS training_pairs,
  avg(abs(x - y)) AS raw_error, avg(abs(intercept + slope * x - y)) AS corrected_error
FROM l JOIN ({REVISION_PAIRS_SQL}) p ON date_trunc('month', p.forecast_date) = l.month AND p.lead_days = l.lead_days
GROUP BY l.month, l.lead_days
"""
