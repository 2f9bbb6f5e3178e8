"""Physical plans: what the optimizer must do for these jobs to hold at scale."""

from __future__ import annotations

import datetime as dt
import json

from vintager.operators import history as hist
from vintager.operators import ingest, intervals, quality, staging, versions
from vintager.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_check_has_no_window_and_no_cross_join(spark, sf001):
    keys = staging.with_forecast_date(tables.history(spark, sf001)).select("city", "forecast_date")
    plan = _plan(quality.forecast_gaps(keys, dt.date(2026, 8, 31)))
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Generate" in plan


def test_time_travel_filter_reaches_the_scan(spark, sf001):
    h = tables.history(spark, sf001)
    plan = _plan(versions.as_of_snapshot(h, dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)))
    assert "PushedFilters: [IsNotNull(date_updated), LessThanOrEqual(date_updated" in plan


def test_history_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(hist.load_volume(tables.history(spark, sf001)))
    assert "partial_count" in plan


def test_two_column_report_reads_two_columns(spark, sf001):
    plan = _plan(hist.backfilled_days(tables.history(spark, sf001)))
    assert "ReadSchema: struct<date_updated:timestamp,time:string,city:string>" in plan


def test_time_travel_prunes_pull_date_folders(spark, sf0001):
    from vintager.sinks.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "test-prune")
    wh.append_history(tables.history(spark, sf0001))
    plan = _plan(versions.as_of_snapshot(wh.history(), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)))
    assert "PartitionFilters: [isnotnull(pull_date" in plan and "(pull_date" in plan
    full = versions.as_of_snapshot(tables.history(spark, sf0001), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    pruned = versions.as_of_snapshot(wh.raw_history(), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def test_each_document_is_parsed_once(spark, sf001):
    """The whole document, its daily part and each of the 11 arrays: 13 parses, whatever is asked of the outcome."""
    outcomes = tables.fetch_outcomes(spark, sf001)
    for rows in (ingest.flatten_payloads(outcomes), ingest.quarantine(outcomes), ingest.payload_validation(outcomes)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 13


def test_whole_rows_are_shuffled_once(spark, sf001):
    h = tables.history(spark, sf001)
    assert _plan(intervals.version_intervals(h)).count("Exchange hashpartitioning") == 1
    assert "coalesce(city" not in _plan(versions.version_rank(h))
    assert "coalesce(city" not in _plan(hist.refresh_replay(h))


def test_documents_are_dealt_out_before_they_are_parsed(spark, sf001):
    outcomes = tables.fetch_outcomes(spark, sf001)
    for df in (ingest.payload_validation(outcomes), ingest.quarantine(outcomes), ingest.flatten_payloads(outcomes)):
        plan = _plan(df)
        assert 0 <= plan.find("from_json") < plan.find("REPARTITION_BY_COL"), plan


def test_a_sound_document_is_parsed_once(spark):
    arrays = {n: ["2026-01-01"] if t == "string" else [1.5] for n, t in ingest.ARRAY_TYPES.items()}
    sound = json.dumps({"daily": arrays})
    odd = json.dumps({"daily": arrays | {"rain_sum": ["wet"]}})  # made up: a measure that is no number
    repeated = sound[:-2] + ', "time": 5}}'  # made up: the last one counts
    found = spark.createDataFrame([(1, sound), (2, odd), (3, repeated), (4, sound + "]")], "n int, payload string")
    assert [r["__whole"] is not None for r in ingest._read_at_once(found).orderBy("n").collect()] == [True, False, False, False]
    got = ingest.classified(found).orderBy("n").collect()
    assert [r["outcome"] for r in got] == ["ok", "ok", "ragged", "unparseable"]
    assert [r["__days"]["rain_sum"] for r in got[:2]] == [[1.5], [None]]
