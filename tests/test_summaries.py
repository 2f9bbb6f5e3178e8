"""Stored summaries, intervals, neighbours and seasonal outliers against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import functools
import math
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vintager import schemas
from vintager.operators import backtest, intervals, nearest, seasons, staging, summaries, versions
from vintager.plans import refresh
from vintager.sinks.warehouse import Warehouse
from vintager.sources import fetch, tables

UTC = dt.timezone.utc


def pulls(spark, *found):
    """Made-up pulls: (day of January 2026, city, forecast day, maximum)."""
    full = [{"date_updated": dt.datetime(2026, 1, d, 6, tzinfo=UTC), "city": c, "time": t, "temperature_2m_max": x} for d, c, t, x in found]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.HISTORY_COLUMNS) for r in full], schemas.HISTORY)


def test_equal_neighbours_make_one_interval(spark):
    nan = float("nan")
    rows = pulls(
        spark, (1, "a", "d", 1.0), (1, "a", "d", 1.0), (2, "a", "d", 1.0), (3, "a", "d", 2.0), (4, "a", "d", 1.0),
        (1, None, None, nan), (2, None, None, nan), (3, None, None, None), (1, "b", "d", 0.0), (2, "b", "d", -0.0),
    )
    day = lambda t: t and t.day
    got = {(r["city"], day(r["valid_from"]), day(r["valid_to"]), r["versions"]) for r in intervals.version_intervals(rows).collect()}
    assert got == {("a", 1, 3, 2), ("a", 3, 4, 1), ("a", 4, None, 1), (None, 1, 3, 2), (None, 3, None, 1), ("b", 1, None, 2)}


def test_intervals_tell_what_was_known(spark, odd):
    history = tables.history(spark, odd)
    held, columns = intervals.version_intervals(history), [c for c in schemas.HISTORY_COLUMNS if c != "date_updated"]
    for at in (dt.datetime(2025, 8, 1, tzinfo=UTC), dt.datetime(2026, 8, 1, tzinfo=UTC)):
        got, want = intervals.known_at(held, at).select(columns), versions.as_of_snapshot(history, at).select(columns)
        assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def by_city(history) -> dict:
    days = defaultdict(set)
    for r in history.select("city", "time").collect():
        if r["city"] is not None and re.fullmatch(r"\d{4}-\d\d-\d\d", r["time"] or ""):
            days[r["city"]].add(dt.date.fromisoformat(r["time"]))
    return days


@pytest.mark.parametrize("span", [None, (dt.date(2025, 12, 20), dt.date(2026, 2, 3)), (dt.date(1969, 12, 1), dt.date(1970, 1, 9))])
def test_gaps_from_the_coverage_record(spark, odd, span):
    history = tables.history(spark, odd).unionByName(pulls(spark, (1, "old", "1969-12-30", 1.0), (1, "old", "1970-01-02", 1.0)))
    days = by_city(history)
    start, end = span or (min(min(d) for d in days.values()), max(max(d) for d in days.values()))
    wh = Warehouse.fresh(spark, "coverage")
    for part in (history.where("hash(time) % 2 = 0"), history.where("hash(time) % 2 <> 0"), history):  # the last one brings nothing new
        record = wh.derived("day_coverage", summaries.covered_days(part), "append")
    wanted = set()
    for city, known in days.items():
        text = "".join("x" if start + dt.timedelta(n) in known else "." for n in range((end - start).days + 1))
        runs = re.findall(r"\.+", text)
        wanted.add((city, text.count("x"), text.count("."), len(runs), max(map(len, runs), default=0)))
    assert {tuple(r) for r in summaries.coverage(record, *(span or ())).collect()} == wanted


def test_sketches_of_any_period_are_close(spark, sf001):
    history = tables.history(spark, sf001)
    wh = Warehouse.fresh(spark, "sketches")
    for part in (history.where("hash(city) % 2 = 0"), history.where("NOT coalesce(hash(city) % 2 = 0, false)")):
        record = wh.derived("pull_day_sketches", summaries.pull_day_sketches(part), "append")
    rows = [(r["d"], r["city"], r["time"], r["x"]) for r in history.selectExpr("cast(from_utc_timestamp(to_utc_timestamp(date_updated, current_timezone()), 'UTC') as date) d", "city", "time", "temperature_2m_max x").collect()]
    spans = [(dt.date(2025, 6, 5), dt.date(2025, 6, 5)), (dt.date(2025, 3, 1), dt.date(2026, 8, 31)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    got = {(r["period_start"], r["period_end"]): r for r in summaries.range_sketches(record, spark.createDataFrame(spans, "period_start date, period_end date")).collect()}
    assert set(got) == set(spans[:2])
    for span, r in got.items():
        inside = [x for x in rows if span[0] <= x[0] <= span[1]]
        assert r["row_count"] == len(inside)
        assert abs(r["approx_cities"] / len({x[1] for x in inside} - {None}) - 1) < 0.05
        assert abs(r["approx_keys"] / len({x[1:3] for x in inside if None not in x[1:3]}) - 1) < 0.05
        highs = sorted(x[3] for x in inside if x[3] is not None)
        for q, value in ((0.5, r["p50_max"]), (0.9, r["p90_max"])):
            rank, slack = math.ceil(q * len(highs)), 0.01 * len(highs) + 1e-9
            places = [i for i, x in enumerate(highs, 1) if x == value]
            assert places and places[0] - slack <= rank <= places[-1] + slack


def test_neighbours_at_the_date_line_and_the_poles(spark, sf001):
    points = [(r["lat"], r["lon"], r["city"]) for r in tables.locations(spark, sf001).collect()]
    points += [(0.0, 179.99, "e"), (0.0, -179.99, "w"), (0.0, 179.0, None), (89.99, 10.0, "n"), (89.99, -170.0, "m"), (-90.0, 0.0, "s"), (91.0, 0.0, "no"), (0.0, 179.99, "d")]
    points += [(50 + i / 1000, 7 + i % 7 / 1000, f"c{i}") for i in range(60)]  # a crowd
    listed = defaultdict(set)
    for lat, lon, city in points:
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            listed[lat, lon].add(city)

    def km(a, b):
        (p, q), (r, s) = ((math.radians(x) for x in y) for y in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)

    wanted = {}
    for a in listed:
        for rank, (d, *b) in enumerate(sorted((km(a, b), *b) for b in listed if b != a)[:3], 1):
            wanted[(*a, rank)] = (*b, min(listed[tuple(b)] - {None}, default=None), d)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in nearest.nearest_locations(spark.createDataFrame(points, "lat double, lon double, city string")).collect()}
    assert set(got) == set(wanted)
    assert all(abs(got[k][3] - wanted[k][3]) < 0.0015 for k in wanted) and sum(got[k] == wanted[k] for k in wanted) > 0.95 * len(wanted)
    assert got[0.0, 179.99, 1][2] == "w" and got[89.99, 10.0, 1][2] == "m"
    assert nearest.nearest_locations(spark.createDataFrame([(1.0, 1.0, "x")], "lat double, lon double, city string")).count() == 0


def test_seasonal_outliers_across_new_year(spark, odd):
    made_up = pulls(spark, *((1, "x", f"2025-12-{d}", 5.0 + d % 2) for d in range(20, 32)), (1, "x", "2026-01-03", 12.0), (1, "x", "2024-02-29", 1.0))
    staged = staging.forecast_staging(tables.history(spark, odd).unionByName(made_up))
    rows = [tuple(r) for r in staged.select("city", "forecast_date", "temperature_2m_max_c").collect()]
    rows = [r for r in rows if None not in r]
    place = lambda d: d.replace(year=2024).timetuple().tm_yday
    wanted = set()
    for city, day, high in rows:
        near = [h for c, d, h in rows if c == city and min((place(d) - place(day)) % 366, (place(day) - place(d)) % 366) <= 15]
        middle = statistics.median(near)
        spread = statistics.median(abs(h - middle) for h in near)
        if abs(high - middle) > 4 * spread:
            wanted.add((city, day, high, float(middle), float(spread), len(near)))
    assert {tuple(r) for r in seasons.seasonal_outliers(staged).collect()} == wanted
    assert ("x", dt.date(2026, 1, 3)) in {x[:2] for x in wanted}


def test_a_rolled_back_load_brings_old_forecasts_back(spark):
    wh = Warehouse.fresh(spark, "rollback")
    wh.append_history(pulls(spark, (1, "a", "2026-01-05", 1.0), (3, "a", "2026-01-05", 2.0), (3, "a", "2026-01-05", 2.0), (3, "b", "2026-01-05", 3.0), (3, "c", "2026-01-05", 4.0), (5, "c", "2026-01-05", 5.0)))
    wh.load_codes(spark.createDataFrame([(1, "Clear")], schemas.WEATHER_CODES))
    undo = functools.partial(refresh.roll_back_load, wh, dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 5), dt.date(2026, 1, 5))
    assert {tuple(r)[0:4:1] for r in undo().collect()} == {("a", "2026-01-05", "restored", 2), ("b", "2026-01-05", "gone", 1), ("c", "2026-01-05", "kept", 1)}
    assert {(r["city"], float(r["temperature_2m_max_c"])) for r in wh.mart().collect()} == {("a", 1.0), ("c", 5.0)}
    assert undo().isEmpty()
    assert sorted((r["run_status"], r["row_count"]) for r in wh.run_log().collect()) == [("Success", 0), ("Success", 4)]


def test_every_location_and_range_has_one_outcome(spark, sf001):
    replies = tables.service_replies(spark, sf001)
    places = spark.createDataFrame([("A", 1.0, 2.0), ("A", 1.0, 2.0), (None, None, None)], schemas.LOCATIONS)
    ranges = [(dt.date(2026, 1, 1), dt.date(2026, 1, 2)), (dt.date(2026, 2, 1), dt.date(2026, 2, 1))]
    rows = fetch.outcomes_of_ranges(places, ranges, functools.partial(fetch.recorded_outcomes, replies=replies)).collect()
    assert len(rows) == 4 and all(r["attempts"] == 0 and r["error"] and r["payload"] is None for r in rows)


def test_runs_see_only_earlier_pulls(spark):
    history = pulls(spark, (1, "a", "2026-01-05", 1.0), (3, "a", "2026-01-05", 9.0), (2, "b", "2026-01-05", 3.0), (1, "b", "2026-01-06", None), (4, "b", "2026-01-07", 1.0))
    end, day = dt.datetime(2026, 1, 2, 6, tzinfo=UTC), dt.datetime(2026, 1, 5)
    log = spark.createDataFrame([("p", end, day, dt.datetime(2026, 1, 7))] * 2 + [("q", end, day, day), ("p", end, None, day)], "pipeline_name string, date_updated_utc timestamp, min_date_ran timestamp_ntz, max_date_ran timestamp_ntz")
    rows = intervals.forecast_seen_by_run(log, history, "p").select("forecast_date", "cities", F.dayofmonth("newest_pull"), "mean_max").collect()
    assert {tuple(r) for r in rows} == {(dt.date(2026, 1, 5), 2, 2, 2.0), (dt.date(2026, 1, 6), 1, 1, None)}


def test_odd_maxima_leave_later_runs_alone(spark):
    # Made-up maxima that no sum could give back, each replaced the day after.
    odd = [1.0, float("nan"), float("inf"), 1e30, None, 2.0]
    history = pulls(spark, *((d, "a", "2026-01-09", x) for d, x in enumerate(odd, 1)), (1, "b", "2026-01-09", 4.0), (4, "c", "2026-01-09", 6.0))
    ends, day = [dt.datetime(2026, 1, d, 7, tzinfo=UTC) for d in range(1, 7)], dt.datetime(2026, 1, 9)
    log = spark.createDataFrame([("p", end, day, day) for end in ends], "pipeline_name string, date_updated_utc timestamp, min_date_ran timestamp_ntz, max_date_ran timestamp_ntz")
    seen = intervals.forecast_seen_by_run(log, history, "p")
    assert "Join" not in seen._jdf.queryExecution().optimizedPlan().toString()  # runs don't meet the cities one by one
    rows = seen.orderBy("date_updated_utc").select("cities", F.dayofmonth("oldest_pull"), F.dayofmonth("newest_pull"), "mean_max").collect()
    assert [tuple(r)[:3] for r in rows] == [(2, 1, 1), (2, 1, 2), (2, 1, 3), (3, 1, 4), (3, 1, 5), (3, 1, 6)]
    means = [r["mean_max"] for r in rows]
    assert means[0] == 2.5 and math.isnan(means[1]) and means[2] == math.inf and means[3] > 1e29 and means[4:] == [5.0, 4.0]


def test_a_month_is_corrected_by_what_was_known_before_it(spark):
    # Made-up forecasts: January's are 2 degrees too low, and a later pull in February says 10 degrees.
    rows = pulls(
        spark, (1, "a", "2026-01-03", 8.0), (3, "a", "2026-01-03", 10.0), (2, "a", "2026-01-04", 4.0), (4, "a", "2026-01-04", 6.0),
        (31, "a", "2026-02-02", 5.0), (31, "b", "2026-02-02", 7.0),
    )
    later = rows.limit(0)
    for city, day, high in (("a", "2026-02-02", 8.0), ("b", "2026-02-02", 9.0), ("a", "2026-01-03", 20.0)):
        row = pulls(spark, (1, city, day, high)).withColumn("date_updated", F.lit(dt.datetime(2026, 2, 2, 6, tzinfo=UTC)))
        later = later.unionByName(row)
    found = backtest.forecast_backtest(rows.unionByName(later).unionByName(rows)).collect()
    assert [tuple(r)[:4] for r in found] == [(dt.date(2026, 2, 1), 2, 2, 2)]
    assert found[0]["raw_error"] == 2.5 and abs(found[0]["corrected_error"] - 0.5) < 1e-9


def test_the_nearest_forecast_stands_in(spark):
    # Made-up places on the equator, a degree of longitude apart.
    at = {"a": 0.0, "b": 1.0, "c": -1.0, "d": 4.0, "A ": 0.0}
    places = spark.createDataFrame([(c, 0.0, x) for c, x in at.items()] * 2 + [("far", 0.0, 90.0), ("far", 0.0, 179.5), ("e", 0.0, -179.5), ("nowhere", None, 1.0)], schemas.LOCATIONS)
    day = lambda n: dt.date(2026, 1, n)
    mart = [("b", 1), ("c", 1), ("unlisted", 1), ("d", 2), ("far", 2), ("A ", 3), ("b", 3), ("nowhere", 4)]
    mart = spark.createDataFrame([(c, day(n), f"{c}{n}", None, None, None) for c, n in mart], "city string, forecast_date date, weather_code_def string, temperature_2m_max_c decimal(10,2), temperature_2m_min_c decimal(10,2), rain_sum_mm decimal(10,2)")
    gaps = [(day(n), "a") for n in (1, 2, 3, 4)] + [(day(2), "e"), (day(1), "nowhere")]
    found = nearest.gap_stand_ins(spark.createDataFrame(gaps, "cdate date, city string"), mart, places).collect()
    got = {(r["cdate"].day, r["city"]): (r["near_city"], r["weather_code_def"]) for r in found}
    none = (None, None)
    assert len(found) == len(gaps)
    assert got == {(1, "a"): ("b", "b1"), (2, "a"): ("d", "d2"), (3, "a"): ("A ", "A 3"), (4, "a"): none, (2, "e"): ("far", "far2"), (1, "nowhere"): none}
