"""Reference SQL of the jobs in `vintager.plans.jobs`, in DuckDB, over views named after the tables.

Each text states what its job returns independently of the Spark plan; the
tests run both and compare. Parameters are the same data-derived values the
jobs use (see `vintager.plans.params`). Jobs whose result is not fixed (a
sketch, a preview of any rows, a top-k with ties) have no entry.
"""

from __future__ import annotations

from vintager.operators import history as hist
from vintager.operators import backtest, ingest, intervals, mart, nearest, quality, reports, runlog, spelling, staging, versions
from vintager.plans import params
from vintager.streaming import deadlines

STAGING = staging.FORECAST_STAGING_SQL
MART = mart.FORECAST_MART_SQL
AS_OF_DAY = params.NEWEST_PULL_DAY_SQL

MART_KEYS = 'SELECT DISTINCT city, TRY_CAST("time" AS DATE) AS forecast_date FROM pull_history'

EXPECTED_GRID = quality.EXPECTED_GRID_SQL.format(mart=MART_KEYS, as_of=AS_OF_DAY)
FORECAST_GAPS = quality.FORECAST_GAPS_SQL.format(grid=EXPECTED_GRID, mart=MART)
EXPECTED_CITY_GAPS = quality.EXPECTED_CITY_GAPS_SQL.format(mart=MART, as_of=AS_OF_DAY)

AS_OF_SNAPSHOT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, "time" ORDER BY {versions.NEWEST_FIRST_SQL}) AS rn
  FROM pull_history WHERE date_updated <= {params.LOOKBACK_SQL}) WHERE rn = 1
"""

SNAPSHOT_DIFF = f"""
WITH o AS (SELECT city, "time", max(date_updated) AS s FROM pull_history WHERE date_updated <= {params.LOOKBACK_SQL} GROUP BY ALL),
n AS (SELECT city, "time", max(date_updated) AS s FROM pull_history WHERE date_updated <= {params.NEWEST_PULL_SQL} GROUP BY ALL)
SELECT n.city, n."time", CASE WHEN o.s IS NULL THEN 'added' ELSE 'replaced' END AS change,
  o.s AS old_date_updated, n.s AS new_date_updated
FROM n LEFT JOIN o ON n.city IS NOT DISTINCT FROM o.city AND n."time" IS NOT DISTINCT FROM o."time"
WHERE o.s IS NULL OR o.s <> n.s
"""

QUALITY_SUMMARY = f"""
WITH m AS ({MART}),
c AS (
  SELECT 'forecast_date_not_null' AS check_name, count(*) FILTER (WHERE forecast_date IS NULL) AS failures FROM m
  UNION ALL SELECT 'city_not_null', count(*) FILTER (WHERE city IS NULL) FROM m
  UNION ALL SELECT 'temperature_2m_mean_c_not_null', count(*) FILTER (WHERE temperature_2m_mean_c IS NULL) FROM m
  UNION ALL SELECT 'weather_code_def_not_null', count(*) FILTER (WHERE weather_code_def IS NULL) FROM m
  UNION ALL SELECT 'forecast_gaps', count(*) FROM ({FORECAST_GAPS})
  UNION ALL SELECT 'unaccepted_codes', count(*) FROM ({quality.UNACCEPTED_CODES_SQL.format(mart=MART)}))
SELECT check_name, CAST(failures AS BIGINT) AS failures, 'warn' AS severity,
  CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM c
"""

REQUEST_PLAN = f"""
SELECT DISTINCT city, lat, lon, {AS_OF_DAY} AS start_date, CAST({AS_OF_DAY} + 7 AS DATE) AS end_date,
  'Auto' AS run_mode FROM locations
"""



def over_history(sql: str, history_sql: str) -> str:
    """`sql` with the raw history replaced by the rows of `history_sql`."""
    return sql.replace("FROM pull_history", f"FROM ({history_sql}) AS pull_history")


def batch_of(run_sql: str) -> str:
    """Reference SQL of the load batch of the run chosen by `run_sql`."""
    return ingest.EXTRACT_BATCH_SQL.replace(
        "SELECT DISTINCT * FROM fetch_outcomes", f"SELECT DISTINCT * FROM fetch_outcomes WHERE run_id = {run_sql}"
    )


OLDEST_VALID_RUN = (
    f"(SELECT run_id FROM ({ingest.RUN_SUMMARY_SQL}) WHERE min_date_ran IS NOT NULL AND max_date_ran IS NOT NULL "
    "AND min_date_ran <= max_date_ran ORDER BY date_updated, run_id LIMIT 1)"
)
NEWEST_LOADED_AUTO_RUN = (
    f"(SELECT run_id FROM ({ingest.RUN_SUMMARY_SQL}) WHERE run_mode = 'Auto' AND row_count > 0 "
    "ORDER BY date_updated DESC, run_id DESC LIMIT 1)"
)

HISTORY_APPEND = f"SELECT * FROM pull_history UNION ALL SELECT * FROM ({ingest.EXTRACT_BATCH_SQL})"
DAILY_REFRESH = over_history(
    MART, f"SELECT * FROM pull_history UNION ALL SELECT * FROM ({batch_of(NEWEST_LOADED_AUTO_RUN)})"
)
INCREMENTAL_REFRESH = over_history(
    MART, f"SELECT * FROM pull_history UNION ALL SELECT * FROM ({batch_of(NEWEST_LOADED_AUTO_RUN)})"
)
BACKFILL_RANGE = over_history(
    MART, f"SELECT * FROM pull_history UNION ALL SELECT * FROM ({batch_of(OLDEST_VALID_RUN)})"
)

RUN_LOG_RECORD = f"""
SELECT 'weather_forecast' AS pipeline_name, s.date_updated AS date_updated_utc,
  CAST(NULL AS TIMESTAMP) AS date_updated_pt, s.run_mode,
  CAST(round((epoch_us(t.last_) - epoch_us(t.first_)) / 1e6, 2) AS FLOAT) AS run_duration,
  s.min_date_ran, s.max_date_ran, s.row_count, s.run_status, s.run_message
FROM ({ingest.RUN_SUMMARY_SQL}) s
JOIN (SELECT run_id, min(fetched_at) AS first_, max(fetched_at) AS last_ FROM fetch_outcomes GROUP BY run_id) t USING (run_id)
"""

REFERENCE_SQL: dict[str, str] = {
    "calendar_dimension": reports.CALENDAR_DIMENSION_SQL,
    "calendar_last_days": reports.CALENDAR_LAST_DAYS_SQL,
    "streaming_latest": versions.LATEST_PER_KEY_SQL,
    "streaming_history_ingest": ingest.EXTRACT_BATCH_SQL,
    "streaming_run_status": ingest.RUN_SUMMARY_SQL,
    "streaming_load_volume": hist.LOAD_VOLUME_SQL,
    "history_append": HISTORY_APPEND,
    "daily_refresh": DAILY_REFRESH,
    "incremental_refresh": INCREMENTAL_REFRESH,
    "backfill_range": BACKFILL_RANGE,
    "locations_reload": "SELECT * FROM locations",
    "run_log_record": RUN_LOG_RECORD,
    "version_intervals": intervals.VERSION_INTERVALS_SQL,
    "forecast_seen_by_run": intervals.FORECAST_SEEN_BY_RUN_SQL,
    "gap_stand_ins": nearest.GAP_STAND_INS_SQL.format(gaps=EXPECTED_CITY_GAPS, mart=MART),
    "forecast_backtest": backtest.FORECAST_BACKTEST_SQL,
    "city_key_repair": spelling.CITY_KEY_REPAIR_SQL,
    "streaming_run_deadline": deadlines.STREAMING_RUN_DEADLINE_SQL,
    "forecast_mart": MART,
    "forecast_staging": STAGING,
    "latest_per_key": versions.LATEST_PER_KEY_SQL,
    "version_rank": versions.VERSION_RANK_SQL,
    "unit_conversions": staging.UNIT_CONVERSIONS_SQL,
    "zone_conversions": staging.ZONE_CONVERSIONS_SQL,
    "code_lookup": mart.CODE_LOOKUP_SQL,
    "seed_load": mart.SEED_LOAD_SQL,
    "mart_report": reports.MART_REPORT_SQL.format(mart=MART),
    "as_of_snapshot": AS_OF_SNAPSHOT,
    "mart_upsert": versions.LATEST_PER_KEY_SQL,
    "snapshot_diff": SNAPSHOT_DIFF,
    "not_null_failures": quality.NOT_NULL_FAILURES_SQL.format(staging=STAGING),
    "expected_grid": EXPECTED_GRID,
    "forecast_gaps": FORECAST_GAPS,
    "expected_city_gaps": EXPECTED_CITY_GAPS,
    "date_window": quality.DATE_WINDOW_SQL.format(mart=MART, as_of=AS_OF_DAY),
    "unaccepted_codes": quality.UNACCEPTED_CODES_SQL.format(mart=MART),
    "quality_summary": QUALITY_SUMMARY,
    "measure_consistency_check": quality.MEASURE_CONSISTENCY_SQL,
    "city_key_variants": quality.CITY_KEY_VARIANTS_SQL,
    "locations_validation": quality.LOCATIONS_VALIDATION_SQL,
    "freshness_check": quality.FRESHNESS_SQL.format(as_of=params.NEWEST_PULL_SQL),
    "mart_calendar_join": reports.MART_CALENDAR_JOIN_SQL.format(mart=MART),
    "monthly_city_summary": reports.MONTHLY_CITY_SUMMARY_SQL.format(mart=MART),
    "condition_counts": reports.CONDITION_COUNTS_SQL.format(mart=MART),
    "history_compaction": hist.HISTORY_COMPACTION_SQL,
    "version_counts": hist.VERSION_COUNTS_SQL,
    "forecast_revisions": hist.FORECAST_REVISIONS_SQL,
    "revision_error_by_lead": hist.REVISION_ERROR_BY_LEAD_SQL,
    "forecast_ranges": hist.FORECAST_RANGES_SQL.format(as_of=AS_OF_DAY),
    "lead_bias_fit": hist.LEAD_BIAS_FIT_SQL,
    "load_volume": hist.LOAD_VOLUME_SQL,
    "duplicate_loads": hist.DUPLICATE_LOADS_SQL,
    "backfilled_days": hist.BACKFILLED_DAYS_SQL,
    "history_gaps": hist.HISTORY_GAPS_SQL,
    "refresh_replay": hist.REFRESH_REPLAY_SQL,
    "payload_validation": ingest.PAYLOAD_VALIDATION_SQL,
    "quarantine_report": ingest.QUARANTINE_REPORT_SQL,
    "flatten_payloads": ingest.FLATTEN_PAYLOADS_SQL.replace("{source}", "fetch_outcomes"),
    "extract_batch": ingest.EXTRACT_BATCH_SQL,
    "failed_locations": ingest.FAILED_LOCATIONS_SQL,
    "run_summary": ingest.RUN_SUMMARY_SQL,
    "fetch_retry_stats": ingest.FETCH_RETRY_STATS_SQL,
    "request_plan": REQUEST_PLAN,
    "run_log_view": runlog.RUN_LOG_VIEW_SQL,
    "run_health": runlog.RUN_HEALTH_SQL,
    "failed_city_counts": runlog.FAILED_CITY_COUNTS_SQL,
}
