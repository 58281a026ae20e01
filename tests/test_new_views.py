"""Cohorts, period comparison, load reconciliation and the SQL views."""

from salesdeck import jobs
from tests.conftest import assert_same_rows, duck

COHORTS = """
SELECT strftime(c.sign_up_date, '%Y-%m') AS cohort_month, strftime(s.date_key, '%Y-%m') AS sale_month,
       CAST(SUM(s.net_amount) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, date_key, customer_id, net_amount FROM fact_sales) s
JOIN (SELECT DISTINCT customer_id, sign_up_date FROM dim_customer) c USING (customer_id)
WHERE s.date_key IN (SELECT date_key FROM dim_date) AND c.sign_up_date <= s.date_key
GROUP BY ALL
"""


def test_cohorts_match_the_sql_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(jobs.customer_cohort_sales(spark, folder), COHORTS, folder)


def test_period_comparison_adds_up(spark, sf001):
    rows = jobs.compare_sales_periods(spark, sf001).collect()
    total = duck(sf001).execute("""
        SELECT SUM(net_amount) FILTER (WHERE date_key >= DATE '2026-10-01'), SUM(net_amount) FILTER (WHERE date_key <= DATE '2025-12-31')
        FROM (SELECT DISTINCT sales_id, date_key, net_amount FROM fact_sales
              WHERE date_key BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' OR date_key BETWEEN DATE '2025-10-01' AND DATE '2025-12-31')
        """).fetchone()
    paid = [r for r in rows if r.breakdown == "payment_method"]
    assert (sum(r.net_sales for r in paid), sum(r.earlier_net_sales for r in paid)) == total
    assert {r.breakdown for r in rows} == {"category", "product_name", "region", "payment_method"}
    for r in rows:
        change = None if not r.earlier_net_sales else 100 * float(r.net_sales - r.earlier_net_sales) / float(r.earlier_net_sales)
        assert r.change_pct == change or abs(r.change_pct - change) < 1e-9


def test_every_received_row_is_accounted_for(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.reconcile_load(spark, folder).collect()
        assert all(r.received_rows == r.copy_rows + r.accepted_rows + r.rejected_rows for r in rows)
        assert sum(r.received_rows for r in rows) == spark.read.parquet(f"{folder}/fact_sales.parquet").count()
        loaded = jobs.load_warehouse(spark, folder)
        assert sum(r.accepted_rows for r in rows) == loaded.count()
        assert sum(r.accepted_net for r in rows) == loaded.agg({"net_amount": "sum"}).first()[0]


def test_views_read_like_the_dashboard(spark, sf001):
    views = {tuple(r) for r in jobs.sales_views(spark, sf001).collect()}
    assert {tuple(r) for r in jobs.refresh_dashboard(spark, sf001).collect()} == {r for r in views if r[0] != "daily_sales"}
    assert spark.sql("SELECT count(*) FROM monthly_sales").first()[0] == 24
