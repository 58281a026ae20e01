"""Physical plan shapes: pruned and filtered scans, no cartesian or nested
loop joins in the metrics, top-k without a global sort, and one fact scan
for the dashboard bundle."""

from __future__ import annotations

import pytest

from salesdeck import jobs
from salesdeck.plans import dashboard, sampling
from salesdeck.sources.sinks import materialize
from salesdeck.sources.tables import read_star, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


METRICS = ["daily_sales", "monthly_sales", "sales_by_category", "sales_by_region", "top_products",
           "payment_sales", "hourly_sales", "new_vs_returning", "monthly_category_sales",
           "region_payment_sales", "customer_sales_summary", "sales_before_signup"]


@pytest.mark.parametrize("name", METRICS)
def test_metrics_have_no_cartesian_or_nested_loop(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.hourly_sales(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("payment_method" not in line and "customer_id" not in line for line in scan)


def test_hour_filter_reaches_the_scan(spark, sf001):
    df = jobs.hour_range_violations(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [Or(LessThan(hour_of_day,0),GreaterThan(hour_of_day,23))]" in text


def test_top_products_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_products(spark, sf001))


def test_dashboard_reads_the_fact_once(spark, sf001):
    star = read_star(spark, sf001)
    partials = materialize(dashboard.partial_sums_table(star.fact_sales), "test-partials")
    text = plan(dashboard.refresh_dashboard(star, partials))
    assert "sales_id" not in text  # the fact is only read by the partial sums, written before


def test_sample_filter_runs_before_the_shuffle(spark, sf001):
    df = sampling.keyed_sample(read_table(spark, sf001, "fact_sales"), 0.01)
    text = df._jdf.queryExecution().sparkPlan().toString()
    lines = text.splitlines()
    filter_at = max(i for i, line in enumerate(lines) if "Filter" in line and "md5" in line)
    exchange_at = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert all(i < filter_at for i in exchange_at)


@pytest.mark.parametrize("name", ["monthly_sales", "sales_by_category", "sales_by_region", "top_products"])
def test_small_dimensions_are_broadcast(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
