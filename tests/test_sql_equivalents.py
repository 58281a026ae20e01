"""Each job with an equivalent SQL statement returns exactly what the SQL
returns, on the regular and on the odd test tables."""

from __future__ import annotations

import pytest

from salesdeck import jobs
from salesdeck.plans import accounts, coverage, dashboard, metrics, quality, sampling
from tests.conftest import assert_same_rows

CASES = {
    "daily_sales": metrics.DAILY_SALES_SQL,
    "monthly_sales": metrics.MONTHLY_SALES_SQL,
    "hourly_sales": metrics.HOURLY_SALES_SQL,
    "new_vs_returning": metrics.NEW_VS_RETURNING_SQL,
    "store_daily_sales": metrics.STORE_DAILY_SALES_SQL,
    "sales_by_day_part": metrics.SALES_BY_DAY_PART_SQL,
    "weekend_sales": metrics.WEEKEND_SALES_SQL,
    "customer_sales_summary": metrics.CUSTOMER_SALES_SUMMARY_SQL,
    "sales_before_signup": metrics.SALES_BEFORE_SIGNUP_SQL,
    "store_day_coverage": coverage.STORE_DAY_COVERAGE_SQL,
    "stores_without_sales": coverage.STORES_WITHOUT_SALES_SQL,
    "inactive_customers": coverage.INACTIVE_CUSTOMERS_SQL,
    "calendar_gaps": coverage.CALENDAR_GAPS_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "domain_violations": quality.DOMAIN_VIOLATIONS_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "text_length_violations": quality.TEXT_LENGTH_VIOLATIONS_SQL,
    "hour_range_violations": quality.HOUR_RANGE_VIOLATIONS_SQL,
    "amount_consistency": quality.AMOUNT_CONSISTENCY_SQL,
    "max_keys": quality.MAX_KEYS_SQL,
    "keyed_sample": sampling.KEYED_SAMPLE_SQL,
    "stratified_sample_by_day_part": sampling.STRATIFIED_SAMPLE_BY_DAY_PART_SQL,
    "recompute_sales_amounts": sampling.RECOMPUTE_SALES_AMOUNTS_SQL,
    "validate_signups": accounts.VALIDATE_SIGNUPS_SQL,
    "display_labels": accounts.DISPLAY_LABELS_SQL,
    "monthly_series": dashboard.MONTHLY_SERIES_SQL,
    "hourly_series": dashboard.HOURLY_SERIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder), CASES[name], folder)
