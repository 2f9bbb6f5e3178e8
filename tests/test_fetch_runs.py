"""Whole runs from locations to the mart, and gap repair, with recorded replies for the service."""

from __future__ import annotations

import datetime as dt
import functools
import json

from vintager import schemas
from vintager.plans import jobs, refresh
from vintager.sinks.warehouse import Warehouse
from vintager.sources import fetch

START, END = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
UTC = dt.timezone.utc


def document(high: float) -> str:
    """A made-up forecast document of two days."""
    daily = {name: [1, 1] for name in schemas.DAILY_ARRAYS}
    texts = {"time": ["2026-03-01", "2026-03-02"], "sunrise": ["2026-03-01T13:00"] * 2, "sunset": ["2026-03-02T01:00"] * 2}
    return json.dumps({"daily": daily | texts | {"temperature_2m_max": [high, high]}})


def replies(spark, *rows):
    """Made-up replies: (lat, minute it ended, status, body)."""
    full = [(lat, 0.0, START, END, dt.datetime(2026, 3, 1, 12, minute, tzinfo=UTC), status, body) for lat, minute, status, body in rows]
    return functools.partial(fetch.recorded_outcomes, replies=spark.createDataFrame(full, schemas.SERVICE_REPLIES))


def loaded(spark, *cities) -> Warehouse:
    """A warehouse whose history has the first day only, for these cities."""
    wh = Warehouse.fresh(spark, "fetch-runs")
    stamp = dt.datetime(2026, 2, 28, tzinfo=UTC)
    measures = {"weather_code": 1, "temperature_2m_max": 5.0}
    rows = [{"date_updated": stamp, "time": "2026-03-01", "city": c, **measures} for c in cities]
    wh.append_history(spark.createDataFrame([tuple(r.get(c) for c in schemas.HISTORY_COLUMNS) for r in rows], schemas.HISTORY))
    wh.load_codes(spark.createDataFrame([(1, "Clear")], schemas.WEATHER_CODES))
    return wh


def places(spark, **lats):
    return spark.createDataFrame([(city, lat, 0.0) for city, lat in lats.items()], schemas.LOCATIONS)


def highs(mart) -> dict:
    return {(r["city"], r["forecast_date"].day): float(r["temperature_2m_max_c"]) for r in mart.collect()}


def test_one_failing_location_does_not_stop_the_run(spark):
    wh = loaded(spark, "A", "B")
    service = replies(
        spark, (1.0, 1, 503, None), (1.0, 2, 200, document(20)), (1.0, 3, 200, document(99)),
        (2.0, 1, None, None), (2.0, 2, 500, "{}"), (2.0, 3, 500, "{}"), (2.0, 4, 200, document(99)),
    )
    mart = refresh.fetch_and_refresh(wh, places(spark, A=1.0, B=2.0), START, END, service, run_id=7)
    assert highs(mart) == {("A", 1): 20.0, ("A", 2): 20.0, ("B", 1): 5.0}
    log = wh.run_log().first()
    assert (log["run_status"], log["row_count"]) == ("Warning", 2) and log["run_message"].endswith(": B")
    assert [(r["city"], r["attempts"], r["http_status"]) for r in wh.quarantined().collect()] == [("B", 3, 500)]
    stamps = wh.raw_history().selectExpr("max(unix_seconds(date_updated))").first()[0]
    assert stamps == dt.datetime(2026, 3, 1, 12, 3, tzinfo=UTC).timestamp()  # the last reply taken in the run


def test_a_run_where_all_fail_keeps_the_old_mart(spark):
    wh = loaded(spark, "A")
    mart = refresh.fetch_and_refresh(wh, places(spark, A=1.0), START, END, replies(spark, (1.0, 1, 500, None)), run_id=7)
    assert highs(mart) == {("A", 1): 5.0}
    assert wh.run_log().first()["run_status"] == "Error"


def test_gaps_are_filled_where_a_document_comes(spark):
    wh = loaded(spark, "A", "B")
    service = replies(spark, (1.0, 1, 200, document(20)), (2.0, 1, 500, None))
    found = refresh.backfill_gaps(wh, places(spark, A=1.0, B=2.0, C=2.0), START, END, service, run_id=7)
    assert {tuple(r) for r in found.collect()} == {("A", 1, 1, 0, True), ("B", 1, 0, 1, False), ("C", 2, 0, 2, False)}
    again = refresh.backfill_gaps(wh, places(spark, A=1.0, B=2.0, C=2.0), START, END, service, run_id=8)
    assert {r["city"] for r in again.collect()} == {"B", "C"}


def test_stored_tables_run_from_locations_to_mart(spark, sf0001):
    before, after = jobs.forecast_mart(spark, sf0001), jobs.locations_to_mart(spark, sf0001)
    key = ["city", "forecast_date"]
    assert before.select(*key).exceptAll(after.select(*key)).isEmpty()
    assert after.count() > before.count()
