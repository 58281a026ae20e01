"""Invariants across jobs, and hand-made bad rows that the checks must catch."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from salesdeck.plans import loading, metrics, quality
from salesdeck.sources.tables import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE, FACT_SALES, Star, read_star

D = decimal.Decimal
LOAD_TS = dt.datetime(2030, 1, 1)


def _total(df, col="net_sales"):
    return df.agg(F.sum(col)).first()[0]


def test_metric_totals_agree_on_a_clean_load(spark, sf001):
    star = read_star(spark, sf001)
    clean = loading.load_warehouse(star, LOAD_TS)
    # every sale of a clean load names a known date, product, store and customer
    fact_total = clean.agg(F.sum("net_amount")).first()[0]
    results = [
        metrics.daily_sales(clean, copies_removed=True),
        metrics.monthly_sales(clean, star.dim_date, copies_removed=True),
        metrics.sales_by_category(clean, star.dim_product, copies_removed=True),
        metrics.sales_by_region(clean, star.dim_store, copies_removed=True),
        metrics.payment_sales(clean, copies_removed=True),
        metrics.hourly_sales(clean, copies_removed=True),
    ]
    for df in results:
        assert _total(df) == fact_total
    nvr = metrics.new_vs_returning(clean, star.dim_customer, star.dim_date, copies_removed=True)
    daily = {r.date_key: r.net_sales for r in metrics.daily_sales(clean, copies_removed=True).collect()}
    for r in nvr.collect():
        assert r.new_customer_sales + r.returning_sales <= daily[r.date_key]


def _tiny_star(spark):
    # made-up rows for the test
    day = dt.date(2025, 3, 5)
    dates = spark.createDataFrame([(day, 2025, 3, 5, "Mar", 3, "Wed", 10)], DIM_DATE)
    products = spark.createDataFrame([(1, "Bun", "Bakery", "B", D("10.00"))], DIM_PRODUCT)
    stores = spark.createDataFrame([(1, "Store 1", "North", "City")], DIM_STORE)
    customers = spark.createDataFrame([(1, "Ann", "F", day)], DIM_CUSTOMER)
    ts = dt.datetime(2025, 3, 5, 10)
    good = (1, day, 1, 1, 1, 1, D("10.00"), D("0.00"), D("10.00"), "Cash", 9, ts)
    rows = [
        good, good,                                                          # a replayed copy
        (2, day, 1, 99, 1, 1, D("10.00"), D("0.00"), D("10.00"), "Cash", 9, ts),       # unknown store
        (3, day, 1, 1, 1, 1, D("10.00"), D("0.00"), D("10.00"), "Cash", 24, ts),       # hour 24
        (4, day, 1, 1, 1, 1, D("10.00"), D("0.00"), D("10.00"), "Cheque", 9, ts),      # not in domain
        (5, day, 1, 1, 1, 1, D("10.00"), None, D("10.00"), " cash", 9, None),          # blank counts
        (6, day, 1, 1, 1, 1, D("10.00"), None, D("10.00"), "CASH", 9, None),           # case ignored
        (7, day, 1, 1, 1, 1, D("10.00"), D("1.00"), D("10.00"), "Cash", 9, ts),        # net != gross-disc
        (8, day, 1, 1, 1, 1, D("10.00"), D("0.00"), D("10.00"), "Cash", 9, ts),
        (8, day, 1, 1, 1, 1, D("12.00"), D("0.00"), D("12.00"), "Cash", 9, ts),        # duplicate key
    ]
    fact = spark.createDataFrame(rows, FACT_SALES)
    return Star(fact, dates, products, stores, customers)


def test_bad_rows_are_caught(spark):
    star = _tiny_star(spark)
    reasons = {r.sales_id: list(r.reasons) for r in loading.quarantine_bad_sales(star, LOAD_TS).collect()}
    assert reasons == {2: ["unknown_store"], 3: ["hour_out_of_range"], 4: ["payment_not_in_domain"],
                       5: ["payment_not_in_domain"]}
    accepted = {r.sales_id: r for r in loading.load_warehouse(star, LOAD_TS).collect()}
    assert accepted[6].payment_method == "Cash" and accepted[6].created_at == LOAD_TS
    assert accepted[6].discount_amount == D("0.00")
    tables = {"fact_sales": star.fact_sales, "dim_date": star.dim_date, "dim_product": star.dim_product,
              "dim_store": star.dim_store, "dim_customer": star.dim_customer,
              "users": spark.createDataFrame([], "id bigint, email string, display_name string, "
                                                 "last_login timestamp_ntz, created_at timestamp_ntz")}
    dups = {(r.key_value, r.occurrences, r.distinct_rows) for r in quality.duplicate_keys(tables).collect()}
    assert dups == {("1", 2, 1), ("8", 2, 2)}
    orphans = {r.fk: (r.orphan_rows, r.orphan_keys) for r in quality.orphan_references(star.fact_sales, tables).collect()}
    assert orphans == {"date_key": (0, 0), "product_id": (0, 0), "store_id": (1, 1), "customer_id": (0, 0)}
    assert [r.sales_id for r in quality.hour_range_violations(star.fact_sales).collect()] == [3]
    assert {r.sales_id for r in quality.amount_consistency(star.fact_sales).collect()} == {7}
    report = {(r.check_name, r.column_name): r.violations for r in quality.quality_report(tables).collect()}
    assert report[("domain", "payment_method")] == 3  # Cheque, " cash", "CASH"
    assert report[("unique", "sales_id")] == 2
    assert report[("foreign_key", "store_id")] == 1
    assert report[("hour_range", "hour_of_day")] == 1
    assert report[("net_amount", "net_amount")] == 1
