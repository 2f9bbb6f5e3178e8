"""Ready-to-run jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

`root` holds the Parquet tables pull_history, locations, weather_codes,
fetch_outcomes, run_log and service_replies. Jobs whose operator takes a parameter use one
derived from the data: "as of" means the newest pull in the history (its UTC
date for day-based checks), and the time-travel jobs look 30 days back from it.
Reference SQL for the same jobs, over views of the same names, is in
`vintager.plans.reference_sql`.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions import calendar
from vintager.operators import history as hist
from vintager.operators import backtest, ingest, intervals, mart, nearest, quality, reports, runlog, seasons, staging, summaries, versions
from vintager.plans import params, refresh
from vintager.sinks.warehouse import Warehouse
from vintager.sources import fetch, tables
from vintager.streaming import deadlines as deadline_stream
from vintager.streaming import latest as latest_stream
from vintager.streaming import outcomes as outcome_stream
from vintager.streaming import volume as volume_stream


def _history(spark, root):
    return tables.history(spark, root)


def _mart(spark, root) -> DataFrame:
    return mart.forecast_mart(_history(spark, root), tables.weather_codes(spark, root))


def _as_of_day(spark, root):
    return params.newest_pull_day(_history(spark, root))


def _history_keys(spark, root) -> DataFrame:
    """The (city, forecast_date) keys of the mart: one per distinct key of the history."""
    return staging.with_forecast_date(_history(spark, root)).select("city", "forecast_date")


# Current rows and conversions


def forecast_mart(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored mart and read it back."""
    return Warehouse.fresh(spark, "mart").replace_mart(_mart(spark, root))


def forecast_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging model, also published as the view `forecast_staging`."""
    staged = staging.forecast_staging(_history(spark, root))
    staged.createOrReplaceTempView("forecast_staging")
    return staged


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_per_key(_history(spark, root))


def version_rank(spark: SparkSession, root: str) -> DataFrame:
    return versions.version_rank(_history(spark, root))


def unit_conversions(spark: SparkSession, root: str) -> DataFrame:
    return staging.unit_conversions(_history(spark, root))


def zone_conversions(spark: SparkSession, root: str) -> DataFrame:
    return staging.zone_conversions(_history(spark, root))


def code_lookup(spark: SparkSession, root: str) -> DataFrame:
    return mart.code_lookup(_history(spark, root), tables.weather_codes(spark, root))


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the code seed into the lookup table (replacing any earlier load) and read it back."""
    wh = Warehouse.fresh(spark, "seed")
    codes = tables.weather_codes(spark, root)
    wh.load_codes(codes)
    return wh.load_codes(codes)


def mart_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.mart_report(_mart(spark, root))


def staging_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_preview(staging.forecast_staging(_history(spark, root)))


def as_of_snapshot(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return versions.as_of_snapshot(h, params.lookback_instant(h))


def mart_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the current-row table from pulls before the cutoff, then merge the rest in place."""
    h = _history(spark, root)
    cutoff = F.lit(params.lookback_instant(h)).cast("timestamp")
    wh = Warehouse.fresh(spark, "current-rows")
    wh.replace_current(versions.latest_per_key(h.where(F.col("date_updated") < cutoff)))
    return wh.upsert_current(h.where(F.col("date_updated") >= cutoff))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return versions.snapshot_diff(h, params.lookback_instant(h), params.newest_pull(h))


# Checks. Each stores what it finds as a failure table and returns it from there.


def _check(spark: SparkSession, name: str, failures: DataFrame) -> DataFrame:
    return Warehouse.fresh(spark, "checks").store_failures(name, failures)


def seasonal_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Current forecasts far from what their city usually has at that time of year."""
    return _check(spark, "seasonal_outliers", seasons.seasonal_outliers(staging.forecast_staging(_history(spark, root))))


def not_null_failures(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, "not_null_failures", quality.not_null_failures(staging.forecast_staging(_history(spark, root))))


def expected_grid(spark: SparkSession, root: str) -> DataFrame:
    return quality.expected_grid(_history_keys(spark, root), _as_of_day(spark, root))


def forecast_gaps(spark: SparkSession, root: str) -> DataFrame:
    mart.validated_codes(tables.weather_codes(spark, root))
    return _check(spark, "forecast_gaps", quality.forecast_gaps(_history_keys(spark, root), _as_of_day(spark, root)))


def expected_city_gaps(spark: SparkSession, root: str) -> DataFrame:
    mart.validated_codes(tables.weather_codes(spark, root))
    return quality.expected_city_gaps(
        _history_keys(spark, root), tables.locations(spark, root), _as_of_day(spark, root)
    )


def date_window(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_window(_mart(spark, root), _as_of_day(spark, root))


def unaccepted_codes(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, "unaccepted_codes", quality.unaccepted_codes(_mart(spark, root), tables.weather_codes(spark, root)))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = quality.quality_summary(
        _mart(spark, root), tables.weather_codes(spark, root), _as_of_day(spark, root), _history_keys(spark, root)
    )
    return _check(spark, "quality_summary", summary)


def measure_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.measure_consistency_check(_history(spark, root))


def city_key_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_key_variants(_history(spark, root))


def locations_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.locations_validation(tables.locations(spark, root))


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return quality.freshness_check(h, params.newest_pull(h))


# Reports over the mart


def mart_calendar_join(spark: SparkSession, root: str) -> DataFrame:
    return reports.mart_calendar_join(_mart(spark, root))


def monthly_city_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_city_summary(_mart(spark, root))


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_counts(_mart(spark, root))


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return hist.approx_measure_quantiles(staging.forecast_staging(_history(spark, root)))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension over every forecast day of the history, first to last."""
    return calendar.calendar_over(spark, staging.with_forecast_date(_history(spark, root)))


def calendar_last_days(spark: SparkSession, root: str) -> DataFrame:
    """The last ten days of that calendar, newest first."""
    return reports.last_days(calendar_dimension(spark, root))


# History analytics


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored history into a new version of its own; returns that version."""
    wh = _with_history(spark, root, "compaction")
    wh.compact_history()
    return wh.raw_history()


def history_compaction_swap(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored history likewise; returns the proof by pull date that no row is lost."""
    return _with_history(spark, root, "compaction-swap").compact_history()


def history_archive(spark: SparkSession, root: str) -> DataFrame:
    """Move superseded rows from before June 2026 to the archive; returns the live history."""
    wh = _with_history(spark, root, "archive")
    wh.archive_history(dt.datetime(2026, 6, 1))
    return wh.raw_history()


def version_counts(spark: SparkSession, root: str) -> DataFrame:
    return hist.version_counts(_history(spark, root))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    return hist.forecast_revisions(_history(spark, root))


def revision_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return hist.revision_error_by_lead(_history(spark, root))


def lead_bias_fit(spark: SparkSession, root: str) -> DataFrame:
    return hist.lead_bias_fit(_history(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each month's forecast errors with and without the correction learnt before it."""
    return backtest.forecast_backtest(_history(spark, root))


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return hist.forecast_ranges(h, params.newest_pull(h) or dt.datetime.now(dt.timezone.utc))


def load_volume(spark: SparkSession, root: str) -> DataFrame:
    return hist.load_volume(_history(spark, root))


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    return hist.duplicate_loads(_history(spark, root))


def backfilled_days(spark: SparkSession, root: str) -> DataFrame:
    return hist.backfilled_days(_history(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_gaps(_history(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return hist.approx_distinct_keys(_history(spark, root))


def refresh_replay(spark: SparkSession, root: str) -> DataFrame:
    return hist.refresh_replay(_history(spark, root))


def version_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Store from when to when each forecast held."""
    return Warehouse.fresh(spark, "intervals").derived("version_intervals", intervals.version_intervals(_history(spark, root)))


def forecast_seen_by_run(spark: SparkSession, root: str) -> DataFrame:
    """What each logged forecast load had to go on."""
    return intervals.forecast_seen_by_run(tables.run_log(spark, root), _history(spark, root), "forecast_load")


def day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Store which forecast days each city has, and read its gaps over the whole range from that record."""
    record = Warehouse.fresh(spark, "coverage").derived("day_coverage", summaries.covered_days(_history(spark, root)), "append")
    return summaries.coverage(record)


def range_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per pull day, and answer for every calendar month and year from these."""
    sketches = Warehouse.fresh(spark, "sketches").derived("pull_day_sketches", summaries.pull_day_sketches(_history(spark, root)), "append")
    return summaries.range_sketches(sketches, summaries.calendar_periods(sketches))


# Fetch outcomes and runs


def nearest_locations(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest other places of every listed place."""
    return nearest.nearest_locations(tables.locations(spark, root))


def gap_stand_ins(spark: SparkSession, root: str) -> DataFrame:
    """The nearest available forecast for every day that a listed location lacks around the newest pull."""
    around = quality.date_window_rows(staging.with_forecast_date(_history(spark, root)), _as_of_day(spark, root))
    current = mart.forecast_mart(around.drop("forecast_date"), tables.weather_codes(spark, root))
    return nearest.gap_stand_ins(expected_city_gaps(spark, root), current, tables.locations(spark, root))


def forecast_source(spark: SparkSession, root: str) -> DataFrame:
    """Every listed location's outcome for every range that was asked for, with recorded replies in place of the service."""
    replies = tables.service_replies(spark, root)
    ranges = [tuple(r) for r in replies.where("start_date <= end_date").select("start_date", "end_date").distinct().collect()]
    return fetch.outcomes_of_ranges(tables.locations(spark, root), ranges, functools.partial(fetch.recorded_outcomes, replies=replies))


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed outcome, quarantining the ones that cannot be loaded."""
    outcomes = tables.fetch_outcomes(spark, root)
    Warehouse.fresh(spark, "quarantine").quarantine(outcomes)
    return ingest.payload_validation(outcomes)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the landed outcomes that cannot be loaded, and report them by run and reason."""
    wh = Warehouse.fresh(spark, "quarantine")
    wh.quarantine(tables.fetch_outcomes(spark, root))
    return ingest.quarantine_report(wh.quarantined())


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_payloads(tables.fetch_outcomes(spark, root))


def extract_batch(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_batch(tables.fetch_outcomes(spark, root))


def failed_locations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.failed_locations(tables.fetch_outcomes(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.run_summary(tables.fetch_outcomes(spark, root))


def fetch_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fetch_retry_stats(tables.fetch_outcomes(spark, root))


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return ingest.request_plan(tables.locations(spark, root), ingest.AUTO, as_of=params.newest_pull_day(h))


def run_log_view(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_log_view(tables.run_log(spark, root))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return runlog.recent_runs(tables.run_log(spark, root))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_health(tables.run_log(spark, root))


def failed_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return runlog.failed_city_counts(tables.run_log(spark, root))


# Writing jobs. Each works in a fresh warehouse folder of the session's
# workspace, which reads the stored history in place, and returns what it reads
# back from there.


def _with_history(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    wh = Warehouse.fresh(spark, purpose)
    wh.adopt_history(tables.table_path(root, "pull_history"))
    return wh


def _loaded_warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    wh = _with_history(spark, root, purpose)
    wh.load_codes(tables.weather_codes(spark, root))
    return wh


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the batches of every landed run to the history."""
    wh = _with_history(spark, root, "history-append")
    wh.append_history(ingest.extract_batch(tables.fetch_outcomes(spark, root)))
    return wh.raw_history()


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the newest automatic run with rows, as of its pull day."""
    outcomes = tables.fetch_outcomes(spark, root)
    run_id = params.latest_loaded_run(ingest.run_summary(outcomes), ingest.AUTO)
    wh = _loaded_warehouse(spark, root, "daily-refresh")
    as_of = params.newest_pull_day(ingest.extract_batch(outcomes, [run_id]).unionByName(_history(spark, root)))
    return refresh.daily_refresh(wh, outcomes, run_id, as_of)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the newest automatic run with rows, rebuilding only the forecast months it touches.

    The warehouse is first built in full (current-row table and mart) from
    the stored history, as after earlier runs; the run is then loaded
    incrementally. The mart equals the one of `daily_refresh`.
    """
    outcomes = tables.fetch_outcomes(spark, root)
    run_id = params.latest_loaded_run(ingest.run_summary(outcomes), ingest.AUTO)
    wh = _loaded_warehouse(spark, root, "incremental-refresh")
    as_of = params.newest_pull_day(ingest.extract_batch(outcomes, [run_id]).unionByName(_history(spark, root)))
    refresh.build_complete(wh, as_of)
    return refresh.daily_refresh(wh, outcomes, run_id, as_of, incremental=True)


def backfill_range(spark: SparkSession, root: str) -> DataFrame:
    """A manual backfill of the oldest run's requested range with that run's outcomes."""
    outcomes = tables.fetch_outcomes(spark, root)
    run_id, start, end = params.oldest_valid_run(ingest.run_summary(outcomes))
    wh = _loaded_warehouse(spark, root, "backfill")
    return refresh.backfill_range(wh, outcomes, run_id, start, end)


def locations_to_mart(spark: SparkSession, root: str) -> DataFrame:
    """One whole run for the newest range that the recorded replies answer; returns the new mart."""
    replies = tables.service_replies(spark, root)
    start, end = params.answered_range(replies, newest=True)
    wh = _loaded_warehouse(spark, root, "locations-to-mart")
    recorded = functools.partial(fetch.recorded_outcomes, replies=replies)
    return refresh.fetch_and_refresh(wh, tables.locations(spark, root), start, end, recorded, run_id=1)


def gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill the gaps of the oldest range that the recorded replies answer; returns what was filled per city."""
    replies = tables.service_replies(spark, root)
    start, end = params.answered_range(replies, newest=False)
    wh = _loaded_warehouse(spark, root, "gap-backfill")
    recorded = functools.partial(fetch.recorded_outcomes, replies=replies)
    return refresh.backfill_gaps(wh, tables.locations(spark, root), start, end, recorded, run_id=1)


def load_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Withdraw everything pulled in the first half of August 2026; returns what that changed."""
    wh = _loaded_warehouse(spark, root, "rollback")
    return refresh.roll_back_load(wh, dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 15), _as_of_day(spark, root))


def city_key_repair(spark: SparkSession, root: str) -> DataFrame:
    """Unite the spellings of every place in the history and the listed locations; returns the current rows."""
    wh = _loaded_warehouse(spark, root, "city-keys")
    wh.replace_locations(tables.locations(spark, root))
    return refresh.repair_city_keys(wh, _as_of_day(spark, root))


def locations_reload(spark: SparkSession, root: str) -> DataFrame:
    """Replace the locations dimension (loaded once before) with the stored locations."""
    wh = Warehouse.fresh(spark, "locations-reload")
    source = tables.locations(spark, root)
    wh.replace_locations(source.limit(1))
    return wh.replace_locations(source)


def run_log_record(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per landed run, appended to a run log."""
    wh = Warehouse.fresh(spark, "run-log")
    return refresh.record_runs(wh, tables.fetch_outcomes(spark, root))


# Streams, each run over the stored table from a fresh checkpoint until
# everything available is processed.


def streaming_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_stream.streaming_latest(spark, root)


def streaming_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    return outcome_stream.streaming_history_ingest(spark, root)


def streaming_run_status(spark: SparkSession, root: str) -> DataFrame:
    return outcome_stream.streaming_run_status(spark, root)


def streaming_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return volume_stream.streaming_load_volume(spark, root)


def streaming_run_deadline(spark: SparkSession, root: str) -> DataFrame:
    return deadline_stream.streaming_run_deadline(spark, root)
