"""Every job with reference SQL returns the rows that SQL returns, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_matches
from vintager.operators.mart import CodeLookupError
from vintager.plans import jobs
from vintager.plans.reference_sql import REFERENCE_SQL

ORDERED = {"mart_report", "calendar_last_days"}

# Jobs that read the code lookup; the odd lookup lists one code with two
# descriptions, which they must reject.
READS_LOOKUP = {
    "code_lookup",
    "seed_load",
    "forecast_gaps",
    "expected_city_gaps",
    "forecast_mart",
    "unaccepted_codes",
    "mart_report",
    "date_window",
    "quality_summary",
    "mart_calendar_join",
    "monthly_city_summary",
    "condition_counts",
    "daily_refresh",
    "incremental_refresh",
    "backfill_range",
    "city_key_repair",
    "gap_stand_ins",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    n = assert_matches(df, sf001, REFERENCE_SQL[name], ordered=name in ORDERED)
    assert n >= 0


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - READS_LOOKUP))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, odd, REFERENCE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(READS_LOOKUP & set(REFERENCE_SQL)))
def test_conflicting_lookup_is_rejected(spark, odd, name):
    with pytest.raises(CodeLookupError):
        getattr(jobs, name)(spark, odd).collect()
