"""Data checks on small rows built here, with the edge cases of the 15-day window."""

from __future__ import annotations

import datetime as dt

from vintager import schemas
from vintager.operators import quality

AS_OF = dt.date(2026, 8, 15)


def _keys(spark, rows):
    return spark.createDataFrame(rows, "city string, forecast_date date")


def test_gaps_only_inside_the_window(spark):
    days = [AS_OF + dt.timedelta(days=d) for d in range(-9, 10) if d not in (-8, -7, 7, 8)]
    keys = _keys(spark, [("A", d) for d in days])
    gaps = sorted((r.cdate - AS_OF).days for r in quality.forecast_gaps(keys, AS_OF).collect())
    assert gaps == [-7, 7]


def test_null_city_always_gaps_and_unloaded_cities_need_a_list(spark):
    keys = _keys(spark, [(None, AS_OF), ("A", AS_OF)])
    gaps = quality.forecast_gaps(keys, AS_OF).collect()
    assert sum(r.city is None for r in gaps) == 15
    assert sum(r.city == "A" for r in gaps) == 14
    assert all(r.forecast_date is None and r.forecast_count == 0 for r in gaps)
    listed = spark.createDataFrame([("A", 1.0, 2.0), ("Never Loaded", 3.0, 4.0), (None, 0.0, 0.0)], schemas.LOCATIONS)
    expected = quality.expected_city_gaps(keys, listed, AS_OF).collect()
    assert sum(r.city == "Never Loaded" for r in expected) == 15
    assert sum(r.city == "A" for r in expected) == 14
    assert not any(r.city is None for r in expected)


def test_grid_has_fifteen_days_per_city(spark):
    keys = _keys(spark, [("A", AS_OF), ("B", None), (None, None)])
    grid = quality.expected_grid(keys, AS_OF).collect()
    assert len(grid) == 45
    assert {(r.cdate - AS_OF).days for r in grid} == set(range(-7, 8))


def test_date_window_offsets(spark):
    mart = _keys(spark, [("A", AS_OF + dt.timedelta(days=d)) for d in (-8, -7, 0, 7, 8)] + [("A", None)])
    got = sorted(r.day_offset for r in quality.date_window(mart, AS_OF).collect())
    assert got == [-7, 0, 7]


def test_consistency_rules_skip_null_operands(spark):
    t = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = [
        (t, "2026-08-01", "A", 1, -1.0, 10.0, 20.0, 30.0, "2026-08-01T14:00", "2026-08-01T13:00", 90000.0, -2.0, -3.0),
        (t, "2026-08-01", "B", 1, None, None, 5.0, None, None, "2026-08-01T13:00", None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = sorted((r.city, r.rule) for r in quality.measure_consistency_check(df).collect())
    assert got == [
        ("A", "daylight_out_of_range"),
        ("A", "mean_outside_range"),
        ("A", "min_above_max"),
        ("A", "negative_gusts"),
        ("A", "negative_rain"),
        ("A", "negative_uv"),
        ("A", "sunset_before_sunrise"),
    ]


def test_location_issues(spark):
    rows = [
        ("Ashford Park", 40.0, -1.0),
        ("Ashford Park", 40.0, -1.0),
        ("ashford park ", 40.0, -1.0),
        (None, 1.0, 1.0),
        ("Nowhere", None, 5.0),
        ("Far Out", 95.0, 200.0),
    ]
    got = sorted(
        (r.city or "", r.issue)
        for r in quality.locations_validation(spark.createDataFrame(rows, schemas.LOCATIONS)).collect()
    )
    assert got == [
        ("", "null_city"),
        ("Ashford Park", "listed_twice"),
        ("Ashford Park", "listed_twice"),
        ("Ashford Park", "spelling_variant"),
        ("Ashford Park", "spelling_variant"),
        ("Far Out", "out_of_range"),
        ("Nowhere", "null_coordinates"),
        ("ashford park ", "spelling_variant"),
    ]
