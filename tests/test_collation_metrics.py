"""Metrics that group text with the collation, checked against a Python
brute force on the test tables, plus small hand-made cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from salesdeck import jobs
from salesdeck.plans import metrics
from tests.brute import collation_groups, load, sales_once

D = decimal.Decimal


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sales_by_category(spark, folder):
    s = sales_once(folder).merge(load(folder, "dim_product"), on="product_id")
    rows = list(zip(s["category"].where(s["category"].notna(), None), s["net_amount"]))
    assert _rows(jobs.sales_by_category(spark, folder)) == collation_groups(rows, 0, [1])


def test_sales_by_region(spark, folder):
    s = sales_once(folder).merge(load(folder, "dim_store"), on="store_id")
    rows = list(zip(s["region"], s["net_amount"]))
    assert _rows(jobs.sales_by_region(spark, folder)) == collation_groups(rows, 0, [1])


def test_payment_sales(spark, folder):
    s = sales_once(folder)
    rows = list(zip(s["payment_method"].where(s["payment_method"].notna(), None), s["net_amount"]))
    assert _rows(jobs.payment_sales(spark, folder)) == collation_groups(rows, 0, [1])


def test_top_products(spark, folder):
    s = sales_once(folder).merge(load(folder, "dim_product"), on="product_id")
    rows = list(zip(s["product_name"], s["quantity"].astype(object), s["net_amount"]))
    groups = collation_groups(rows, 0, [1, 2])
    ranked = sorted(groups, key=lambda g: (g[2] is None, -(g[2] or 0), g[0]))[:10]
    got = [tuple(r) for r in jobs.top_products(spark, folder).collect()]
    assert sorted(got, key=lambda g: (g[2] is None, -(g[2] or 0), g[0])) == \
        [(n, int(q), v) for n, q, v in ranked]


def test_monthly_category_sales(spark, folder):
    s = sales_once(folder).merge(load(folder, "dim_date"), on="date_key").merge(
        load(folder, "dim_product"), on="product_id")
    ym = [f"{y}-{m:02d}" for y, m in zip(s["y"], s["m"])]
    rows = list(zip(ym, s["category"].where(s["category"].notna(), None), s["net_amount"]))
    assert _rows(jobs.monthly_category_sales(spark, folder)) == collation_groups(rows, 1, [2], [0])


def test_region_payment_sales(spark, folder):
    s = sales_once(folder).merge(load(folder, "dim_store"), on="store_id")
    got = _rows(jobs.region_payment_sales(spark, folder))
    from salesdeck.functions.text import fold_text
    groups: dict = {}
    for region, pay, net in zip(s["region"], s["payment_method"].where(s["payment_method"].notna(), None),
                                s["net_amount"]):
        k = (fold_text(region), fold_text(pay) if pay is not None else None)
        g = groups.setdefault(k, [[], [], []])
        g[0].append(region)
        g[1].append(pay)
        g[2].append(net)
    from tests.brute import dsum
    want = {(min(g[0]), min([p for p in g[1] if p is not None], default=None), dsum(g[2]))
            for g in groups.values()}
    assert got == want


# ---------------------------------------------------------------- hand-made

FACT = ("sales_id bigint, date_key date, product_id bigint, store_id bigint, customer_id bigint, "
        "quantity int, net_amount decimal(12,2), payment_method string, hour_of_day int")


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_same_name_products_merge_and_ties_break_by_name(spark):
    day = dt.date(2025, 1, 1)
    products = spark.createDataFrame(
        [(i, name, "Bakery") for i, name in
         [(1, "Bun"), (2, "Bun"), (3, "bun "), *[(10 + k, f"P{k:02d}") for k in range(11)]]],
        "product_id bigint, product_name string, category string")
    rows = [(1, day, 1, 1, 1, 1, D("5.00"), "Cash", 9), (2, day, 2, 1, 1, 1, D("7.00"), "Cash", 9),
            (3, day, 3, 1, 1, 1, D("1.00"), "Cash", 9)]
    rows += [(100 + k, day, 10 + k, 1, 1, 1, D("3.00"), "Cash", 9) for k in range(11)]
    top = metrics.top_products(_fact(spark, rows), products).collect()
    assert top[0] == ("Bun", 2, D("12.00"))
    names = [r.product_name for r in top]
    assert len(top) == 10 and names[1:] == [f"P{k:02d}" for k in range(9)]


def test_collation_groups_show_smallest_spelling(spark):
    day = dt.date(2025, 1, 1)
    rows = [(1, day, 1, 1, 1, 1, D("1.00"), "cash", 9), (2, day, 1, 1, 1, 1, D("2.00"), "Cash", 9),
            (3, day, 1, 1, 1, 1, D("4.00"), " Cash", 9), (4, day, 1, 1, 1, 1, D("8.00"), None, 9),
            (4, day, 1, 1, 1, 1, D("8.00"), None, 9)]
    got = {tuple(r) for r in metrics.payment_sales(_fact(spark, rows)).collect()}
    assert got == {("Cash", D("3.00")), (" Cash", D("4.00")), (None, D("8.00"))}


def test_new_returning_and_neither(spark):
    customers = spark.createDataFrame([(1, dt.date(2025, 1, 2)), (1, dt.date(2025, 1, 2)),
                                       (2, None)], "customer_id bigint, sign_up_date date")
    cal = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 5)], "date_key date")
    rows = [(1, dt.date(2025, 1, 2), 1, 1, 1, 1, D("10.00"), "Cash", 9),
            (2, dt.date(2025, 1, 3), 1, 1, 1, 1, D("10.00"), "Cash", 9),
            (3, dt.date(2025, 1, 1), 1, 1, 1, 1, D("10.00"), "Cash", 9),
            (4, dt.date(2025, 1, 4), 1, 1, 2, 1, D("10.00"), "Cash", 9),
            (5, dt.date(2025, 1, 4), 1, 1, 1, 1, None, "Cash", 9)]
    got = {tuple(r) for r in metrics.new_vs_returning(_fact(spark, rows), customers, cal).collect()}
    assert got == {(dt.date(2025, 1, 2), D("10.00"), D("0.00")),
                   (dt.date(2025, 1, 3), D("0.00"), D("10.00")),
                   (dt.date(2025, 1, 1), D("0.00"), D("0.00")),
                   (dt.date(2025, 1, 4), D("0.00"), D("0.00"))}


def test_exact_decimal_sums(spark):
    rows = [(k, dt.date(2025, 1, 1), 1, 1, 1, 1, D("0.10"), "Cash", 9) for k in range(10)]
    got = metrics.daily_sales(_fact(spark, rows)).collect()
    assert got[0].net_sales == D("1.00") and str(got[0].net_sales) == "1.00"


def test_metrics_over_a_copy_free_fact_skip_the_copy_removal(spark, sf001):
    from salesdeck.sources.tables import read_star

    star = read_star(spark, sf001)
    clean = star.fact_sales.dropDuplicates(["sales_id"])
    pairs = [
        (metrics.daily_sales(star.fact_sales), metrics.daily_sales(clean, copies_removed=True)),
        (metrics.top_products(star.fact_sales, star.dim_product),
         metrics.top_products(clean, star.dim_product, copies_removed=True)),
        (metrics.new_vs_returning(star.fact_sales, star.dim_customer, star.dim_date),
         metrics.new_vs_returning(clean, star.dim_customer, star.dim_date, copies_removed=True)),
    ]
    for raw, fast in pairs:
        assert _rows(raw) == _rows(fast)
    plan = metrics.daily_sales(star.fact_sales.select("*"), copies_removed=True)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1  # only the aggregation's own shuffle
