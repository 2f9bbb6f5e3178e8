"""Newest-version selection, conversions, staging and mart against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_matches, spark_rows
from vintager import schemas
from vintager.functions import clock, measures
from vintager.operators import mart, staging, versions
from vintager.sources import tables


def test_golden_conversions(spark):
    df = spark.createDataFrame(
        [(21.3, 100.0, 25.4, 43200.0), (0.0, 0.0, 0.1, 522.0), (-40.0, None, None, None)],
        "c float, kph float, mm float, s float",
    )
    out = df.select(
        measures.round2(measures.celsius_to_fahrenheit("c")).alias("f"),
        measures.round2(measures.kph_to_mph("kph")).alias("mph"),
        measures.round2(measures.mm_to_inches("mm")).alias("inch"),
        measures.round2(measures.seconds_to_hours("s")).alias("hr"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (Decimal("70.34"), Decimal("62.15"), Decimal("1.00"), Decimal("12.00")),
        (Decimal("32.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.14")),
        (Decimal("-40.00"), None, None, None),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_golden_zones_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = [
            ("2024-01-16T01:05", "2024-01-15 17:05:00"),
            ("2024-03-10T09:59", "2024-03-10 01:59:00"),
            ("2024-03-10T10:00", "2024-03-10 03:00:00"),
            ("2024-11-03T08:30", "2024-11-03 01:30:00"),
            ("2024-11-03T09:30", "2024-11-03 01:30:00"),
        ]
        df = spark.createDataFrame([(c[0],) for c in cases], "t string")
        instant = F.concat(F.col("t"), F.lit(":00Z")).cast("timestamp")
        got = df.select(
            clock.utc_to_zone(clock.parse_utc_text("t")).cast("string").alias("a"),
            clock.zone_wall_clock(instant).cast("string").alias("b"),
        ).collect()
        assert [r.a for r in got] == [c[1] for c in cases]
        assert [r.b for r in got] == [c[1] for c in cases]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def _row(stamp, time, city, mean=10.0, code=1):
    day = time or "2025-03-01"
    return (stamp, time, city, code, 1.0, 20.0, 5.0, mean, f"{day}T14:00", f"{day}T23:00", 40000.0, 10.0, 0.0)


def test_forecast_day_must_be_a_whole_iso_date(spark):
    texts = ["2026-08-31", "2026", "2026-08", "20260101", "2026-02-30", "2026-08-31x", "", None]
    days = staging.with_forecast_date(spark.createDataFrame([(t,) for t in texts], "time string"))
    assert [r["forecast_date"] for r in days.collect()] == [dt.date(2026, 8, 31)] + [None] * 7


def test_newest_row_is_kept_whole(spark):
    t0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(days=1)
    h = _history(
        spark,
        [
            _row(t0, "2025-03-02", "A", mean=7.0),
            _row(t1, "2025-03-02", "A", mean=None),
            _row(t1, "2025-03-02", "A", mean=None),
            _row(t0, "2025-03-02", None, mean=1.0),
            _row(t1, None, "A", mean=2.0),
        ],
    )
    out = {(r.city, r.time): r for r in versions.latest_per_key(h).collect()}
    assert len(out) == 3
    assert out[("A", "2025-03-02")].temperature_2m_mean is None
    stg = staging.forecast_staging(h).collect()
    assert len(stg) == 3 and all(r.row_num == 1 for r in stg)


def test_version_rank_is_dense_per_key(spark, odd):
    h = tables.history(spark, odd)
    vr = versions.version_rank(h)
    bad = (
        vr.groupBy("city", "time")
        .agg(F.count("*").alias("n"), F.max("version_num").alias("mx"), F.count_distinct("version_num").alias("d"))
        .where("n <> mx OR n <> d")
    )
    assert bad.count() == 0
    assert vr.count() == h.count()


def test_latest_per_key_on_odd_rows(spark, odd):
    h = tables.history(spark, odd)
    latest = versions.latest_per_key(h)
    keys = h.select("city", "time").distinct().count()
    assert latest.count() == keys
    newest = h.groupBy("city", "time").agg(F.max("date_updated").alias("m"))
    joined = latest.join(
        newest, latest.city.eqNullSafe(newest.city) & latest.time.eqNullSafe(newest.time)
    ).where(F.col("date_updated") != F.col("m"))
    assert joined.count() == 0
    # Every kept row is a whole row of the input.
    assert latest.exceptAll(h).count() == 0
    # Idempotent, and blind to order and exact repeats.
    assert versions.latest_per_key(latest).exceptAll(latest).count() == 0
    doubled = versions.latest_per_key(h.unionByName(h).orderBy(F.rand(7)))
    assert doubled.count() == keys


def test_staging_matches_sql(spark, sf001):
    h = tables.history(spark, sf001)
    assert_matches(staging.forecast_staging(h), sf001, staging.FORECAST_STAGING_SQL)


def test_mart_matches_sql(spark, sf001):
    h = tables.history(spark, sf001)
    codes = tables.weather_codes(spark, sf001)
    n = assert_matches(mart.forecast_mart(h, codes), sf001, mart.FORECAST_MART_SQL)
    assert n == staging.forecast_staging(h).count()


def test_conversions_match_sql(spark, sf001):
    h = tables.history(spark, sf001)
    assert_matches(staging.unit_conversions(h), sf001, staging.UNIT_CONVERSIONS_SQL)
    assert_matches(staging.zone_conversions(h), sf001, staging.ZONE_CONVERSIONS_SQL)


def test_code_lookup_and_seed(spark, sf001, odd):
    h = tables.history(spark, sf001)
    codes = tables.weather_codes(spark, sf001)
    assert_matches(mart.code_lookup(h, codes), sf001, mart.CODE_LOOKUP_SQL)
    assert_matches(mart.seed_load(codes), sf001, mart.SEED_LOAD_SQL)


def test_seed_rejects_conflicts_and_null_codes(spark):
    bad = spark.createDataFrame([(1, "Sunny"), (1, "Clear")], schemas.WEATHER_CODES)
    with pytest.raises(mart.CodeLookupError):
        mart.seed_load(bad)
    nulls = spark.createDataFrame([(None, "Sunny")], schemas.WEATHER_CODES)
    with pytest.raises(mart.CodeLookupError):
        mart.seed_load(nulls)
    dup = spark.createDataFrame([(1, "Sunny, warm"), (1, "Sunny, warm")], schemas.WEATHER_CODES)
    assert [tuple(r) for r in mart.seed_load(dup).collect()] == [(1, "Sunny, warm")]


def test_mart_plan_has_one_shuffle_and_a_broadcast(spark, sf001):
    h = tables.history(spark, sf001)
    codes = tables.weather_codes(spark, sf001)
    plan = mart.forecast_mart(h, codes)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    assert spark_rows(mart.forecast_mart(h, codes).limit(1))


def test_calendar_golden_days(spark):
    from vintager.functions.calendar import calendar_dimension

    cal = calendar_dimension(spark, "2024-01-01", "2027-01-01")
    assert cal.count() == 1096
    assert cal.where("is_weekend").count() == 312
    got = {
        str(r.cdate): (r.day_of_week, r.day_of_week_name, r.week_of_year, r.cyear, r.is_weekend)
        for r in cal.where(F.col("cdate").isin("2024-02-29", "2024-12-29", "2024-12-30", "2026-12-31")).collect()
    }
    assert got == {
        "2024-02-29": (4, "Thursday", 9, 2024, False),
        "2024-12-29": (0, "Sunday", 52, 2024, True),
        "2024-12-30": (1, "Monday", 1, 2024, False),
        "2026-12-31": (4, "Thursday", 53, 2026, False),
    }
    assert calendar_dimension(spark, "2024-01-02", "2024-01-01").count() == 0


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Europe/London", "Australia/Sydney"])
def test_zone_shift_equals_convert_timezone_for_every_hour(spark, zone):
    hours = spark.range(0, 3 * 366 * 24).select(
        F.timestamp_add("HOUR", F.col("id"), F.expr("TIMESTAMP_NTZ'2024-01-01 00:17:00'")).alias("u")
    )
    reference = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("u"))
    assert hours.where(clock.utc_to_zone("u", zone) != reference).count() == 0
