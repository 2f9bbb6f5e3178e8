"""Queries whose result is not fixed: checked against exact, brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vintager.operators import history as hist
from vintager.operators import runlog, staging
from vintager.plans import jobs
from vintager.sources import tables


def test_staging_preview_rows_are_staging_rows(spark, sf001):
    preview = jobs.staging_preview(spark, sf001)
    rows = preview.collect()
    assert len(rows) == 20
    assert len({(r.city, r.forecast_date) for r in rows}) == 20
    assert preview.exceptAll(staging.forecast_staging(tables.history(spark, sf001))).count() == 0


def test_recent_runs_are_the_latest(spark, odd):
    view = runlog.run_log_view(tables.run_log(spark, odd))
    top = runlog.recent_runs(tables.run_log(spark, odd))
    n = view.count()
    assert top.count() == min(20, n)
    cut = top.agg(F.min("date_updated_pt")).first()[0]
    assert view.where(F.col("date_updated_pt") > cut).count() <= 20
    assert top.exceptAll(view).count() == 0


def test_sketched_distinct_counts_are_within_five_percent(spark, sf001):
    h = tables.history(spark, sf001)
    approx = hist.approx_distinct_keys(h)
    exact = h.groupBy(hist.pull_day()).agg(
        F.count_distinct("city").alias("c"),
        F.count_distinct(F.when(F.col("city").isNotNull() & F.col("time").isNotNull(), F.struct("city", "time"))).alias("k"),
    )
    joined = approx.join(exact, "pull_day", "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.approx_cities - r.c) <= 0.05 * r.c
        assert abs(r.approx_keys - r.k) <= 0.05 * r.k


def test_sketched_quantiles_are_within_the_rank_tolerance(spark, sf001):
    stg = staging.forecast_staging(tables.history(spark, sf001))
    got = {r.city: r for r in hist.approx_measure_quantiles(stg).collect()}
    values = (
        stg.where(F.col("city").isNotNull() & F.col("temperature_2m_max_c").isNotNull())
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(F.col("temperature_2m_max_c").cast("double"))).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for r in values:
        v, n = r.v, len(r.v)
        g = got[r.city]
        assert g.n == n
        for q, value in ((0.5, g.p50_max_c), (0.9, g.p90_max_c)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks, "the estimate is a value of the set"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_lead_bias_fit_matches_a_direct_least_squares(spark, sf001):
    h = tables.history(spark, sf001)
    pairs = hist.revision_pairs(h).collect()
    fit = {r.lead_days: r for r in hist.lead_bias_fit(h).collect()}
    by_lead: dict[int, list[tuple[float, float]]] = {}
    for p in pairs:
        by_lead.setdefault(p.lead_days, []).append((p.x, p.y))
    for lead, xy in by_lead.items():
        xs = [x for x, _ in xy]
        if len(set(xs)) < 2:
            assert lead not in fit
            continue
        n = len(xy)
        mx = sum(xs) / n
        my = sum(y for _, y in xy) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        sxy = sum((x - mx) * (y - my) for x, y in xy)
        slope = sxy / sxx
        assert fit[lead].n == n
        assert math.isclose(fit[lead].slope, slope, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(fit[lead].intercept, my - slope * mx, rel_tol=1e-9, abs_tol=1e-9)


def test_hot_key_version_numbers_match_a_whole_key_window(spark, sf001):
    from pyspark.sql import Window

    from vintager.operators import versions

    h = tables.history(spark, sf001)
    # Made up for the test: a third of the rows moved onto one key.
    hot = h.withColumn(
        "city", F.when(F.xxhash64("date_updated", "city", "time") % 3 == 0, F.lit("Hot Key")).otherwise(F.col("city"))
    ).withColumn("time", F.when(F.col("city") == "Hot Key", F.lit("2026-01-01")).otherwise(F.col("time")))
    got = versions.version_rank(hot)
    w = Window.partitionBy("city", "time").orderBy(*versions.newest_first())
    want = hot.withColumn("version_num", F.row_number().over(w))
    # Rows equal in every column may swap numbers; compare (row, number) multisets per key.
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    revisions = hist.forecast_revisions(hot).where(F.col("city") == "Hot Key")
    n = revisions.count()
    assert n > 100 and revisions.where(F.col("previous_max").isNull()).count() == 1
