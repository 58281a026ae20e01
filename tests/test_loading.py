"""Fact and dimension loads: rules, defaults, quarantine, idempotent appends."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.functions.text import fold_text
from salesdeck.plans import loading
from salesdeck.sources.tables import PAYMENT_METHODS, read_star, read_table
from tests.brute import load, sales_once

LOAD_TS = dt.datetime(2030, 1, 1)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _expected_reasons(folder):
    s = sales_once(folder)
    dates = set(load(folder, "dim_date")["date_key"])
    products = set(load(folder, "dim_product")["product_id"])
    stores = set(load(folder, "dim_store")["store_id"])
    customers = set(load(folder, "dim_customer")["customer_id"])
    domain = {fold_text(p): p for p in PAYMENT_METHODS}
    out = {}
    for r in s.itertuples(index=False):
        reasons = []
        if r.date_key not in dates:
            reasons.append("date_not_in_calendar")
        if r.product_id not in products:
            reasons.append("unknown_product")
        if r.store_id not in stores:
            reasons.append("unknown_store")
        if r.customer_id not in customers:
            reasons.append("unknown_customer")
        if not 0 <= r.hour_of_day <= 23:
            reasons.append("hour_out_of_range")
        if r.payment_method is None or fold_text(r.payment_method) not in domain:
            reasons.append("payment_not_in_domain")
        if r.gross_amount is None or r.net_amount is None:
            reasons.append("missing_amount")
        out[r.sales_id] = reasons
    return out


def test_quarantine_lists_every_broken_rule(spark, folder):
    star = read_star(spark, folder)
    got = {r.sales_id: list(r.reasons) for r in loading.quarantine_bad_sales(star, LOAD_TS).collect()}
    want = {k: v for k, v in _expected_reasons(folder).items() if v}
    assert got == want


def test_load_applies_defaults_and_domain_spelling(spark, folder):
    star = read_star(spark, folder)
    accepted = loading.load_warehouse(star, LOAD_TS)
    expected = {k for k, v in _expected_reasons(folder).items() if not v}
    rows = accepted.collect()
    assert {r.sales_id for r in rows} == expected and len(rows) == len(expected)
    raw = sales_once(folder).set_index("sales_id")
    for r in rows:
        src = raw.loc[r.sales_id]
        assert r.payment_method in PAYMENT_METHODS
        assert r.discount_amount == (src.discount_amount if src.discount_amount is not None
                                     else decimal.Decimal("0.00"))
        if src.created_at is None or str(src.created_at) == "NaT":
            assert r.created_at == LOAD_TS
    assert accepted.columns == loading.FACT_COLUMNS


def test_sales_are_not_dealt_out_by_payment_method(spark, sf001):
    held = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:  # as in a stream's micro-batch, whose plan is fixed before sizes are known
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = loading.check_sales(read_star(spark, sf001), LOAD_TS)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin [customer_id" in plan and "SortMergeJoin [payment_method" not in plan


def test_load_job_writes_fact_and_quarantine(spark, sf001):
    fact = jobs.load_warehouse(spark, sf001)
    quarantine = jobs.quarantine_bad_sales(spark, sf001)
    ids = {r[0] for r in fact.select("sales_id").collect()}
    bad = {r[0] for r in quarantine.select("sales_id").collect()}
    assert not ids & bad
    assert ids | bad == set(sales_once(sf001)["sales_id"])


def _table(df):
    return sorted(tuple(r) for r in df.select(*loading.FACT_COLUMNS).collect())


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 15),
                                    dt.datetime(2000, 1, 1)])
def test_append_equals_one_full_load_and_reruns_change_nothing(spark, sf001, cutoff):
    star = read_star(spark, sf001)
    existing, batch = loading.split_by_cutoff(star.fact_sales, cutoff)
    out = tempfile.mkdtemp(prefix="append-")
    table, quarantine = f"{out}/fact", f"{out}/quarantine"
    from dataclasses import replace
    jobs.append_batch(replace(star, fact_sales=existing), LOAD_TS, table, quarantine, "initial")
    jobs.append_batch(replace(star, fact_sales=batch), LOAD_TS, table, quarantine, "b1")
    first = _table(jobs.read_loaded_fact(spark, table))
    assert first == _table(loading.load_warehouse(star, LOAD_TS))
    jobs.append_batch(replace(star, fact_sales=batch), LOAD_TS, table, quarantine, "b1")
    assert _table(jobs.read_loaded_fact(spark, table)) == first


def test_an_append_opens_only_the_months_it_has_sales_of(spark, sf001):
    star = read_star(spark, sf001)
    out = tempfile.mkdtemp(prefix="append-")
    march = F.date_format("date_key", "yyyy-MM") == "2026-03"
    from dataclasses import replace
    jobs.append_batch(star, LOAD_TS, f"{out}/fact", f"{out}/quarantine", "initial")
    batch = loading.check_sales(replace(star, fact_sales=star.fact_sales.where(march)), LOAD_TS).withColumn("ym", F.lit("2026-03"))
    others = jobs.sales_of_other_batches(batch, f"{out}/fact", "march")
    assert others.count() == loading.load_warehouse(star, LOAD_TS).where(march).count()
    filters = others._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "ym" in filters and "2026-03" in filters


def test_customer_load_rules(spark, folder):
    raw = load(folder, "dim_customer").drop_duplicates()
    got = {tuple(r) for r in jobs.load_customers(spark, folder).collect()}
    want = set()
    for r in raw.itertuples(index=False):
        if r.customer_name is None or r.gender is None or r.sign_up_date is None:
            continue
        if len(r.customer_name) > 100 or r.gender.upper() not in ("M", "F"):
            continue
        want.add((r.customer_id, r.customer_name, r.gender.upper(), r.sign_up_date))
    assert got == want


def test_product_and_store_load_rules(spark, folder):
    products = load(folder, "dim_product")
    ok = products[products[["product_name", "category", "brand", "unit_price"]].notna().all(axis=1)]
    ok = ok[(ok.product_name.str.len() <= 100) & (ok.category.str.len() <= 50) & (ok.brand.str.len() <= 50)]
    assert {r[0] for r in jobs.load_products(spark, folder).collect()} == set(ok.product_id)
    stores = load(folder, "dim_store")
    ok = stores[(stores.store_name.str.len() <= 100) & (stores.region.str.len() <= 50)
                & (stores.city.str.len() <= 60)]
    assert {r[0] for r in jobs.load_stores(spark, folder).collect()} == set(ok.store_id)


def test_build_calendar_job_spans_sale_dates(spark, sf001):
    cal = jobs.build_calendar(spark, sf001)
    fact = read_table(spark, sf001, "fact_sales")
    lo, hi = fact.agg(F.min("date_key"), F.max("date_key")).first()
    assert cal.count() == (hi - lo).days + 1
    assert cal.agg(F.countDistinct("date_key")).first()[0] == cal.count()


def test_rebuild_warehouse_keeps_references_whole(spark, sf001):
    summary = {r.table_name: r.rows for r in jobs.rebuild_warehouse(spark, sf001).collect()}
    assert summary["dim_date"] == 730
    distinct_sales = sales_once(sf001).shape[0]
    assert summary["fact_sales"] + summary["fact_sales_quarantine"] == distinct_sales


def test_dimension_rule_names(spark):
    # made-up customers and stores for the test
    day = dt.date(2025, 1, 1)
    customers = spark.createDataFrame(
        [(1, "Ann", "f", day), (1, "Ann", "f", day), (2, None, "M", day), (3, "B" * 101, "U", day),
         (4, "", "m", None), (5, "ก" * 100, "F", day)],
        "customer_id bigint, customer_name string, gender string, sign_up_date date")
    checked = loading.check_customers(customers)
    got = {r.customer_id: list(r.reasons) for r in loading.rejected(checked, "customer_id").collect()}
    assert got == {2: ["customer_name_null"], 3: ["customer_name_too_long", "gender_not_in_domain"],
                   4: ["sign_up_date_null"]}
    kept = {r.customer_id: r.gender for r in loading.accepted(checked).collect()}
    assert kept == {1: "F", 5: "F"}
    stores = spark.createDataFrame([(1, "S", "North", "C" * 61), (2, "S", "East ", "City")],
                                   "store_id bigint, store_name string, region string, city string")
    checked = loading.check_stores(stores)
    assert {r.store_id: list(r.reasons) for r in loading.rejected(checked, "store_id").collect()} == {
        1: ["city_too_long"]}
    assert [tuple(r) for r in loading.accepted(checked).collect()] == [(2, "S", "East ", "City")]


def test_writers_never_replace_an_existing_path(spark):
    from pyspark.errors import AnalysisException

    from salesdeck.sources.sinks import write_table

    path = tempfile.mkdtemp(prefix="existing-")  # already exists
    with pytest.raises(AnalysisException):
        write_table(spark.range(3), path)


def test_reconciliation_keeps_sales_without_store_or_date(spark):
    from salesdeck.plans.loading import reconcile
    fact = spark.sql("""SELECT * FROM VALUES (1L, 1L, DATE'2024-01-02', 5.00), (2L, NULL, DATE'2024-01-02', 6.00), (3L, 1L, NULL, 7.00)
                        AS t(sales_id, store_id, date_key, net_amount)""")
    rows = reconcile(fact, fact.where("sales_id = 1"), fact.where("sales_id > 1")).collect()
    assert {(r["store_id"], r["ym"], r["accepted_rows"], r["rejected_rows"]) for r in rows} == {
        (1, "2024-01", 1, 0), (None, "2024-01", 0, 1), (1, None, 0, 1)}
