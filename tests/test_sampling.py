"""Samples are reproducible and nested; estimates stay within their stated
error; the heavy-hitter sketch bounds its error."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.operators.numbering import number_in_order
from salesdeck.operators.shaping import with_share
from salesdeck.plans import metrics, sampling
from salesdeck.sources.tables import read_table


def test_keyed_sample_grows_with_p(spark, sf001):
    fact = read_table(spark, sf001, "fact_sales")
    small = {r[0] for r in sampling.keyed_sample(fact, 0.01).select("sales_id").collect()}
    large = {r[0] for r in sampling.keyed_sample(fact, 0.05).select("sales_id").collect()}
    assert small <= large and len(small) > 0
    ids = [r[0] for r in sampling.keyed_sample(fact, 0.05).select("sales_id").collect()]
    assert len(ids) == len(set(ids))


def test_approx_top_products_within_bounds(spark, sf001):
    every_name = metrics.top_products(read_table(spark, sf001, "fact_sales"),
                                      read_table(spark, sf001, "dim_product"), n=10**6)
    exact = {r.product_name: float(r.net_sales) for r in every_name.collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.product_name: r.est_net_sales for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 10
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * abs(exact[name])
        assert exact[name] >= 0.98 * tenth
    for name, value in exact.items():
        if value >= 1.02 * tenth:
            assert name in got


def test_approx_hourly_share_within_bounds(spark, sf01):
    folder = sf01
    exact = {r.hour_of_day: r.pct for r in with_share(jobs.hourly_sales(spark, folder), "net_sales").collect()}
    got = {r.hour_of_day: r.est_pct for r in jobs.approx_hourly_share(spark, folder).collect()}
    assert abs(sum(got.values()) - 100) <= 1
    for hour, pct in got.items():
        if exact[hour] >= 1:
            assert abs(pct - exact[hour]) <= 0.5


def test_sampled_category_estimate_within_bounds(spark, sf01):
    folder = sf01
    exact = {r.category: float(r.net_sales) for r in jobs.sales_by_category(spark, folder).collect()}
    est = {r.category: r.est_net_sales for r in jobs.sampled_category_estimate(spark, folder).collect()}
    assert set(est) <= set(exact)
    big = [c for c, v in exact.items() if v >= 0.02 * sum(exact.values())]
    for c in big:
        assert abs(est[c] - exact[c]) <= 0.10 * exact[c]


def test_top_products_of_a_large_catalogue(spark):
    # made-up sales of 12,000 products; the last ten sell most
    fact = spark.range(36_000).selectExpr(
        "id as sales_id", "id % 12000 as product_id", "1 as quantity",
        "cast(if(id % 12000 >= 11990, 1000 + id % 12000, 1) as decimal(12,2)) as net_amount")
    products = spark.range(12_000).selectExpr("id as product_id", "concat('product ', id) as product_name")
    got = {r.product_name: r.est_net_sales for r in sampling.approx_top_products(fact, products).collect()}
    assert got == {f"product {i}": 3.0 * (1000 + i) for i in range(11_990, 12_000)}


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    numbered = number_in_order(df, ["k"], 101, "n").collect()
    assert sorted(r.n for r in numbered) == list(range(101, 5101))
    assert all(r.n == r.k + 101 for r in numbered)


def test_recompute_amounts_example(spark):
    D = decimal.Decimal
    fact = spark.createDataFrame(
        [(1, 7, 2, D("90.00"), D("3.00"), D("87.00")), (2, 7, 3, D("135.00"), None, D("135.00")),
         (3, 8, 1, D("1.00"), None, D("1.00"))],
        "sales_id bigint, product_id bigint, quantity int, gross_amount decimal(12,2), "
        "discount_amount decimal(12,2), net_amount decimal(12,2)")
    products = spark.createDataFrame([(7, D("45.00")), (8, None)], "product_id bigint, unit_price decimal(10,2)")
    got = {r.sales_id: (r.recomputed_gross, r.recomputed_net) for r in
           sampling.recompute_sales_amounts(fact, products).collect()}
    assert got == {1: (D("90.00"), D("87.00")), 2: (D("135.00"), D("135.00")), 3: (None, None)}
