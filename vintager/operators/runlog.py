"""The shared run log: views with wall clocks, latest runs, run health and failed-city counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions import clock
from vintager.operators.ingest import PARTIAL_PREFIX

RECENT_RUNS = 20


def run_log_view(log: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """Each log row with its end as UTC and `zone` wall clocks; the stored Pacific column is ignored."""
    utc = clock.utc_wall_clock("date_updated_utc")
    return log.select(
        "pipeline_name",
        utc.alias("date_updated_utc"),
        clock.utc_to_zone(utc, zone).alias("date_updated_pt"),
        "run_mode",
        "run_duration",
        "min_date_ran",
        "max_date_ran",
        F.col("row_count").cast("bigint").alias("row_count"),
        "run_status",
        "run_message",
    )


def recent_runs(log: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """The `n` latest runs by Pacific wall clock (a top-k: each task keeps its own `n` first)."""
    return run_log_view(log).orderBy(F.col("date_updated_pt").desc_nulls_last()).limit(n)


def run_health(log: DataFrame) -> DataFrame:
    """Runs per pipeline and UTC day: how many, their statuses, rows extracted and mean duration."""
    d = log.distinct()
    status = F.col("run_status")
    return d.groupBy("pipeline_name", clock.utc_date("date_updated_utc").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "Success").alias("successes"),
        F.count_if(status == "Warning").alias("warnings"),
        F.count_if(status == "Error").alias("errors"),
        F.sum(F.col("row_count").cast("bigint")).alias("total_rows"),
        F.avg(F.col("run_duration").cast("double")).alias("mean_duration"),
    )


def failed_city_counts(log: DataFrame) -> DataFrame:
    """Per pipeline and city, the partially failed runs whose message names that city."""
    d = log.distinct()
    partial = d.where(
        (F.col("run_status") == "Warning") & F.col("run_message").startswith(F.lit(PARTIAL_PREFIX))
    )
    rest = F.substring(F.col("run_message"), len(PARTIAL_PREFIX) + 1, 1 << 30)
    pieces = F.array_distinct(F.split(rest, ", ", -1))
    named = partial.select("pipeline_name", F.explode(pieces).alias("city"))
    return named.groupBy("pipeline_name", "city").agg(F.count(F.lit(1)).alias("runs"))


def log_rows(summary: DataFrame, pipeline_name: str, ended_at_utc, duration_seconds) -> DataFrame:
    """Run-log rows from run summaries: one per run, in the log's layout."""
    return summary.select(
        F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(ended_at_utc).cast("timestamp").alias("date_updated_utc"),
        F.lit(None).cast("timestamp").alias("date_updated_pt"),
        "run_mode",
        F.lit(duration_seconds).cast("float").alias("run_duration"),
        "min_date_ran",
        "max_date_ran",
        F.col("row_count").cast("bigint").alias("row_count"),
        "run_status",
        "run_message",
    ).to(schemas.RUN_LOG)


RUN_LOG_VIEW_SQL = """
SELECT pipeline_name, date_updated_utc AT TIME ZONE 'UTC' AS date_updated_utc,
  date_updated_utc AT TIME ZONE 'America/Los_Angeles' AS date_updated_pt, run_mode, run_duration,
  min_date_ran, max_date_ran, CAST(row_count AS BIGINT) AS row_count, run_status, run_message
FROM run_log
"""

RUN_HEALTH_SQL = """
SELECT pipeline_name, CAST(date_updated_utc AT TIME ZONE 'UTC' AS DATE) AS run_day, count(*) AS runs,
  count(*) FILTER (WHERE run_status = 'Success') AS successes,
  count(*) FILTER (WHERE run_status = 'Warning') AS warnings,
  count(*) FILTER (WHERE run_status = 'Error') AS errors,
  CAST(sum(row_count) AS BIGINT) AS total_rows, avg(CAST(run_duration AS DOUBLE)) AS mean_duration
FROM (SELECT DISTINCT * FROM run_log) GROUP BY 1, 2
"""

FAILED_CITY_COUNTS_SQL = """
SELECT pipeline_name, city, count(*) AS runs FROM (
  SELECT pipeline_name, unnest(list_distinct(string_split(substr(run_message, 33), ', '))) AS city
  FROM (SELECT DISTINCT * FROM run_log)
  WHERE run_status = 'Warning' AND starts_with(run_message, 'Partial success. Failed cities: '))
GROUP BY 1, 2
"""
