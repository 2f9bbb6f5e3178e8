"""The refresh pipeline: load a fetch run's batch, rebuild the models, check them and log the run.

`daily_refresh` loads an automatic run; `backfill_range` loads a manual run
for a past range, validated before anything is written. Both append the run's
batch to the raw history (never deduplicating; the newest-version rule absorbs
repeats), replace the mart from the whole history, run every check against
the stored mart, store each check's failures, and append one run-log row,
also when a step fails.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager import schemas
from vintager.operators import ingest, mart as mart_ops, quality, runlog, spelling, staging, versions
from vintager.plans import params
from vintager.sinks.warehouse import COMPLETE, OUTCOMES, Warehouse
from vintager.sources.fetch import land_outcomes

PIPELINE_NAME = "weather_forecast"


@dataclass
class BuildResult:
    mart: DataFrame
    summary: DataFrame


def build(wh: Warehouse, as_of) -> BuildResult:
    """Rebuild the mart from the whole history, then run and store every check.

    The checks read the stored mart, which holds exactly the staging rows and
    the checked columns, so the newest-version window runs once per build.
    """
    codes = wh.codes()
    wh.publish_staging()
    mart = wh.replace_mart(mart_ops.forecast_mart(wh.raw_history(), codes))
    return BuildResult(mart=mart, summary=run_checks(wh, mart, codes, as_of))


def build_complete(wh: Warehouse, as_of) -> BuildResult:
    """Rebuild the current-row table and the mart from the whole history."""
    wh.replace_current(versions.latest_per_key(wh.raw_history()))
    result = build(wh, as_of)
    wh.mark_current(COMPLETE)
    return result


def build_incremental(wh: Warehouse, batch: DataFrame, as_of) -> BuildResult:
    """Bring the mart up to date with one appended batch, touching only the months it covers.

    The batch is merged into the current-row table (newest raw row per
    (city, time), partitioned by forecast month), and only the touched
    months of the mart are rebuilt from those current rows; every other month
    is left as it is. The result equals a full rebuild, provided that the
    tables were complete before the batch was appended.
    """
    codes = wh.codes()
    wh.publish_staging()
    months = wh.months_of(batch)
    wh.upsert_current(batch)
    current = staging.current_raw(wh.current_rows_in(months))
    rows = mart_ops.describe_codes(
        staging.staging_columns(current), mart_ops.sized_lookup(codes)
    ).select(*mart_ops.MART_COLUMNS)
    mart = wh.replace_mart_months(rows)
    wh.mark_current(COMPLETE)
    return BuildResult(mart=mart, summary=run_checks(wh, mart, codes, as_of))


def run_checks(wh: Warehouse, mart: DataFrame, codes: DataFrame, as_of) -> DataFrame:
    """Run every check against the stored mart, store each one's failures, and store the verdicts."""
    not_null = wh.store_failures("not_null_failures", quality.not_null_failures(mart))
    for name in ("forecast_date_not_null", "city_not_null", "temperature_2m_mean_c_not_null"):
        wh.store_failures(name, not_null.where(F.col("check_name") == name))
    wh.store_failures("weather_code_def_not_null", mart.where(F.col("weather_code_def").isNull()))
    gaps = wh.store_failures("forecast_gaps", quality.forecast_gaps(mart, as_of))
    codes_bad = wh.store_failures("unaccepted_codes", quality.unaccepted_codes(mart, codes))
    counts = (
        not_null.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
        .unionByName(mart.agg(F.lit("weather_code_def_not_null").alias("check_name"),
                              F.count_if(F.col("weather_code_def").isNull()).alias("failures")))
        .unionByName(gaps.agg(F.lit("forecast_gaps").alias("check_name"), F.count(F.lit(1)).alias("failures")))
        .unionByName(codes_bad.agg(F.lit("unaccepted_codes").alias("check_name"), F.count(F.lit(1)).alias("failures")))
    )
    every = wh.spark.createDataFrame([(n,) for n in quality.CHECK_NAMES], "check_name string")
    summary = quality.verdicts(
        every.join(counts, "check_name", "left").select("check_name", F.coalesce("failures", F.lit(0)).alias("failures"))
    )
    return wh.store_failures("quality_summary", summary)


def _run(
    wh: Warehouse,
    outcomes: DataFrame,
    run_id: int,
    as_of,
    pipeline_name: str,
    mode: str,
    requested: tuple[dt.date, dt.date] | None,
    incremental: bool = False,
) -> DataFrame:
    started = time.monotonic()
    run = outcomes.where(F.col("run_id") == F.lit(int(run_id)))
    summary = ingest.run_summary(run)
    if requested is not None:
        summary = summary.withColumn("min_date_ran", F.lit(requested[0]).cast("timestamp_ntz")).withColumn(
            "max_date_ran", F.lit(requested[1]).cast("timestamp_ntz")
        )
    summary = summary.withColumn("run_mode", F.lit(mode))
    failure: Exception | None = None
    try:
        batch = ingest.extract_batch(run)
        complete = incremental and wh.current_is_complete()  # before this run appends
        appended = wh.append_history(batch)
        if incremental and not complete:
            build_complete(wh, as_of)
        elif incremental and appended:
            build_incremental(wh, _appended(wh, _stamps(run)), as_of)
        elif incremental:
            run_checks(wh, wh.mart(), wh.codes(), as_of)
        else:
            build(wh, as_of)
    except Exception as e:
        failure = e
    finally:
        ended = dt.datetime.now(dt.timezone.utc)
        duration = round(time.monotonic() - started, 2)
        if failure is not None:
            summary = summary.withColumn("run_status", F.lit(ingest.ERROR)).withColumn(
                "run_message", F.lit(f"{type(failure).__name__}: {failure}")
            )
        log = runlog.log_rows(summary, pipeline_name, ended, duration)
        if summary.isEmpty():
            log = runlog.log_rows(_empty_run(wh, mode, requested), pipeline_name, ended, duration)
        wh.append_run_log(log)
        wh.publish_run_log_view()
    if failure is not None:
        raise failure
    return wh.mart()


def _empty_run(wh: Warehouse, mode: str, requested, rows: int = 0, status: str = ingest.ERROR, message: str | None = ingest.ALL_FAILED_MESSAGE) -> DataFrame:
    """The audit fields of a run without outcomes; by default of one whose every fetch failed."""
    lo, hi = requested if requested is not None else (None, None)
    return wh.spark.createDataFrame(
        [(mode, lo, hi, rows, status, message)],
        "run_mode string, min_date_ran date, max_date_ran date, row_count bigint, run_status string, run_message string",
    ).select(
        "run_mode",
        F.col("min_date_ran").cast("timestamp_ntz").alias("min_date_ran"),
        F.col("max_date_ran").cast("timestamp_ntz").alias("max_date_ran"),
        "row_count",
        "run_status",
        "run_message",
    )


def _appended(wh: Warehouse, stamps: list) -> DataFrame:
    """The history rows carrying the given batch stamps, read from their pull-date folders only."""
    h = wh.history()
    rows = None
    for stamp in stamps:
        one = versions.pulled_until(versions.pulled_since(h, stamp), stamp)
        rows = one if rows is None else rows.unionByName(one)
    return rows.select(*schemas.HISTORY_COLUMNS) if rows is not None else wh.raw_history().where("false")


def _stamps(run: DataFrame) -> list:
    """The batch stamp of a run (one value), for selecting its appended rows."""
    micros = ingest.run_stamps(run).select(F.unix_micros("date_updated").alias("m")).collect()
    return [params.instant(r["m"]) for r in micros]


def daily_refresh(
    wh: Warehouse,
    outcomes: DataFrame,
    run_id: int,
    as_of,
    pipeline_name: str = PIPELINE_NAME,
    incremental: bool = False,
) -> DataFrame:
    """Load an automatic run, rebuild, check and log; returns the new mart.

    With `incremental`, only the forecast months the run touches are rebuilt
    (see `build_incremental`); the mart is the same either way.
    """
    return _run(wh, outcomes, run_id, as_of, pipeline_name, ingest.AUTO, None, incremental)


def backfill_range(
    wh: Warehouse, outcomes: DataFrame, run_id: int, start, end, as_of=None, pipeline_name: str = PIPELINE_NAME
) -> DataFrame:
    """Load a manual run for a past range; the range is validated before anything is written.

    Its rows carry the run's own stamp, so they supersede older versions of
    the days they cover and leave every other key as it was.
    """
    first, last = ingest.requested_range(ingest.MANUAL, start=start, end=end)
    return _run(wh, outcomes, run_id, as_of if as_of is not None else last, pipeline_name, ingest.MANUAL, (first, last))


def fetch_and_refresh(
    wh: Warehouse,
    locations: DataFrame,
    start,
    end,
    fetch: Callable[[DataFrame, int], DataFrame],
    run_id: int,
    mode: str = ingest.AUTO,
    pipeline_name: str = PIPELINE_NAME,
) -> DataFrame:
    """One whole run, from locations to the new mart.

    Requests the range for every location, lands the outcomes once,
    quarantines what cannot be loaded, and then loads, rebuilds, checks and logs
    as the other runs do. `fetch` takes (requests, run_id) and returns outcomes, as
    `sources.fetch.fetch_forecasts` does. `run_id` must be new to the warehouse.
    """
    first, last = ingest.requested_range(ingest.MANUAL, start=start, end=end)
    requests = ingest.request_plan(locations, ingest.MANUAL, start=first, end=last).withColumn("run_mode", F.lit(mode))
    landed = land_outcomes(fetch(requests, run_id), wh.path(*OUTCOMES)).where(F.col("run_id") == int(run_id))
    wh.quarantine(landed)
    return _run(wh, landed, run_id, first, pipeline_name, mode, (first, last))


def backfill_gaps(
    wh: Warehouse, locations: DataFrame, start, end, fetch: Callable[[DataFrame, int], DataFrame], run_id: int
) -> DataFrame:
    """Fetch the range again for every location that lacks one of its days, and load what comes.

    Returns a row per such city: missing_days before, filled_days, open_days
    that stay missing, and whether a document came. Without gaps nothing runs.
    """
    first, last = ingest.requested_range(ingest.MANUAL, start=start, end=end)
    key = ["city", "forecast_date"]

    def loaded() -> DataFrame:
        days = staging.with_forecast_date(wh.raw_history()).where(F.col("forecast_date").between(first, last))
        return days.select(*key).distinct()

    named = locations.where(F.col("city").isNotNull())
    expected = named.select("city").distinct().withColumn("forecast_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    missing = wh.store_failures("missing_days", expected.join(loaded(), key, "left_anti"))
    if not missing.isEmpty():
        fetch_and_refresh(wh, named.join(missing, "city", "left_semi"), first, last, fetch, run_id, ingest.MANUAL)
        outcomes = wh.spark.read.schema(schemas.FETCH_OUTCOMES).parquet(wh.path(*OUTCOMES))
    else:
        outcomes = wh.spark.createDataFrame([], schemas.FETCH_OUTCOMES)
    good = ingest.payload_validation(outcomes.where(F.col("run_id") == int(run_id))).where(F.col("outcome") == ingest.OK)
    filled = missing.join(loaded().withColumn("filled", F.lit(True)), key, "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("missing_days"), F.count("filled").alias("filled_days")
    )
    came = good.select("city").distinct().withColumn("came", F.lit(True))
    return filled.join(came, "city", "left").select(
        "city",
        "missing_days",
        "filled_days",
        (F.col("missing_days") - F.col("filled_days")).alias("open_days"),
        F.coalesce("came", F.lit(False)).alias("fetched"),
    )


def record_runs(wh: Warehouse, outcomes: DataFrame, pipeline_name: str = PIPELINE_NAME) -> DataFrame:
    """Append one audit row per fetch run of `outcomes` to the run log; returns the rows that the log gained.

    A run ends with its latest fetch and takes the time from its first fetch to that one.
    """
    summary = ingest.run_summary(outcomes)
    span = ingest.distinct_outcomes(outcomes).groupBy("run_id").agg(
        F.min("fetched_at").alias("__first"), F.max("fetched_at").alias("__last")
    )
    s = summary.join(span, "run_id")
    seconds = (F.unix_micros("__last") - F.unix_micros("__first")) / 1e6
    rows = s.select(
        F.lit(pipeline_name).alias("pipeline_name"),
        F.col("__last").alias("date_updated_utc"),
        F.lit(None).cast("timestamp").alias("date_updated_pt"),
        "run_mode",
        F.bround(seconds, 2).cast("float").alias("run_duration"),
        "min_date_ran",
        "max_date_ran",
        "row_count",
        "run_status",
        "run_message",
    )
    return wh.append_run_log(rows)


def roll_back_load(wh: Warehouse, start: dt.datetime, end: dt.datetime, as_of, pipeline_name: str = PIPELINE_NAME) -> DataFrame:
    """Withdraw every row pulled from `start` up to, not including, `end`, rebuild and check the mart, and log the run.

    Returns a row per (city, time) that had such a row: how many, its latest
    stamp before and after, and whether an older forecast is back (`restored`), nothing is
    left (`gone`) or the current one stays (`kept`). Withdrawn rows are kept aside.
    """
    started, failure, count = time.monotonic(), None, 0
    first, last = (F.lit(t.replace(tzinfo=t.tzinfo or dt.timezone.utc)) for t in (start, end))
    stamp = F.col(versions.STAMP)
    inside = (stamp >= first) & (stamp < last)
    try:
        keys = wh.raw_history().groupBy(*versions.RAW_KEY).agg(
            F.count_if(inside).alias("withdrawn_rows"), F.max(stamp).alias("old_date_updated"), F.max(F.when(~inside, stamp)).alias("new_date_updated")
        )
        new, old = F.col("new_date_updated"), F.col("old_date_updated")
        change = F.when(new.isNull(), "gone").when(new < old, "restored").otherwise("kept")
        changed = keys.where("withdrawn_rows > 0").select(*versions.RAW_KEY, change.alias("change"), "withdrawn_rows", "old_date_updated", "new_date_updated")
        changed = wh.derived("rolled_back_keys", changed)
        count = changed.agg(F.coalesce(F.sum("withdrawn_rows"), F.lit(0))).first()[0]
        wh.withdraw_history(start, end)
        build(wh, as_of)
        return changed
    except Exception as e:
        failure = f"{type(e).__name__}: {e}"
        raise
    finally:
        status = ingest.SUCCESS if failure is None else ingest.ERROR
        summary = _empty_run(wh, ingest.MANUAL, (start.date(), end.date()), count, status, failure)
        wh.append_run_log(runlog.log_rows(summary, pipeline_name, dt.datetime.now(dt.timezone.utc), round(time.monotonic() - started, 2)))


def repair_city_keys(wh: Warehouse, as_of) -> DataFrame:
    """Give all rows and listings of a place one spelling, then rebuild and check the mart.

    Returns the current rows, each with the city text it had before. A run that stops midway
    is completed by the next one, which finds the same spellings; after that nothing changes.
    """
    names = wh.derived("respellings", spelling.respellings(wh.whole_history(), wh.locations()))
    rows = wh.respell_history(names)
    listed = wh.derived("respelled_locations", spelling.respelled(wh.locations(), names).drop("old_city"))
    wh.replace_locations(listed)
    build(wh, as_of)
    return spelling.current_respelled(rows)
