"""The dashboard's sales metrics and the views that combine them.

Every metric counts each ``sales_id`` once (raw copies are removed first) and
sums money exactly as ``decimal(22,2)``.  Plans aggregate before they join:
sales are first summed per dimension key (product, store, day, customer-day),
which collapses hot keys in the map-side partial aggregate, and only the
aggregated rows meet the dimension.  That is exact because dimension keys are
unique (customer copies are removed before the join).

Each metric is split into a *partial* step (per dimension key, from
copy-free sales) and a *finish* step (join, regroup, label), so a bundle of
metrics can share one scan and one copy removal (see ``plans.dashboard``).
Functions taking ``fact`` remove copies themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.dates import is_weekend, month_key
from salesdeck.functions.money import MONEY_SUM, money_sum
from salesdeck.operators.collation import regroup_by_collation
from salesdeck.operators.dedupe import without_copies

# Hour bands of the trading day, inclusive; every other hour is 'rest'.
DAY_PARTS = [("morning", 7, 10), ("noon", 11, 13), ("afternoon", 14, 17), ("evening", 18, 21)]


def day_part(hour: Column) -> Column:
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("rest"))


def _net(col: str = "net_amount") -> Column:
    return money_sum(col).alias("net_sales")


def _resum(col: str = "net_sales") -> Column:
    return F.sum(col).cast(MONEY_SUM).alias(col)


def sales_columns(fact: DataFrame, *columns: str, copies_removed: bool = False) -> DataFrame:
    """``sales_id`` and ``columns`` of the sales, one row per sales_id.

    Raw extracts repeat some sales as copies, which are removed here (a
    shuffle of the projected columns).  The loaded warehouse fact already
    holds one row per sales_id; pass ``copies_removed=True`` for it and the
    shuffle is skipped."""
    if copies_removed:
        return fact.select("sales_id", *[c for c in columns if c != "sales_id"])
    return without_copies(fact, "sales_id", *columns)


def customers_once(dim_customer: DataFrame) -> DataFrame:
    """One row per customer_id with its sign_up_date (export copies removed)."""
    return without_copies(dim_customer, "customer_id", "sign_up_date")


# ---------------------------------------------------------------- partial steps

def partial_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: net_sales, qty and sales_rows over copy-free sales."""
    return sales.groupBy(*keys).agg(
        _net(),
        F.sum("quantity").cast("bigint").alias("qty"),
        F.count(F.lit(1)).alias("sales_rows"),
    )


# ---------------------------------------------------------------- finish steps

def finish_monthly(by_day: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = dim_date.select("date_key", "y", "m")
    months = by_day.join(cal, "date_key").groupBy("y", "m").agg(_resum())
    return months.select(month_key(F.col("y"), F.col("m")).alias("ym"), "net_sales")


def finish_category(by_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    prod = dim_product.select("product_id", "category")
    pre = by_product.join(prod, "product_id").groupBy("category").agg(_resum())
    return regroup_by_collation(pre, ["category"], ["net_sales"])


def finish_region(by_store: DataFrame, dim_store: DataFrame) -> DataFrame:
    stores = dim_store.select("store_id", "region")
    pre = by_store.join(stores, "store_id").groupBy("region").agg(_resum())
    return regroup_by_collation(pre, ["region"], ["net_sales"])


def finish_top_products(by_product: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    prod = dim_product.select("product_id", "product_name")
    pre = (by_product.join(prod, "product_id").groupBy("product_name")
           .agg(F.sum("qty").cast("bigint").alias("qty_sold"), _resum()))
    names = regroup_by_collation(pre, ["product_name"], ["qty_sold", "net_sales"])
    return names.orderBy(F.col("net_sales").desc_nulls_last(), F.col("product_name").asc()).limit(n)


def finish_payment(by_payment: DataFrame) -> DataFrame:
    return regroup_by_collation(by_payment.select("payment_method", "net_sales"),
                                ["payment_method"], ["net_sales"])


def finish_hourly(by_hour: DataFrame) -> DataFrame:
    return by_hour.select("hour_of_day", "net_sales")


def finish_new_vs_returning(by_customer_day: DataFrame, dim_customer: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """``by_customer_day``: net_sales per (date_key, customer_id)."""
    cal = dim_date.select("date_key")
    matched = (by_customer_day.join(cal, "date_key", "left_semi")
               .join(customers_once(dim_customer), "customer_id"))
    su, d, net = F.col("sign_up_date"), F.col("date_key"), F.col("net_sales")
    zero = F.lit(0).cast(MONEY_SUM)
    return matched.groupBy("date_key").agg(
        F.coalesce(F.sum(F.when(su == d, net)), zero).cast(MONEY_SUM).alias("new_customer_sales"),
        F.coalesce(F.sum(F.when(su < d, net)), zero).cast(MONEY_SUM).alias("returning_sales"),
    )


# ---------------------------------------------------------------- metrics

def daily_sales(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales and quantity per sale date over all recorded sales (no joins)."""
    sales = sales_columns(fact, "date_key", "net_amount", "quantity", copies_removed=copies_removed)
    return sales.groupBy("date_key").agg(_net(), F.sum("quantity").cast("bigint").alias("qty"))


def monthly_sales(fact: DataFrame, dim_date: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales per calendar month ``YYYY-MM`` over sales dated in the calendar."""
    sales = sales_columns(fact, "date_key", "net_amount", copies_removed=copies_removed)
    return finish_monthly(sales.groupBy("date_key").agg(_net()), dim_date)


def sales_by_category(fact: DataFrame, dim_product: DataFrame,
                      copies_removed: bool = False) -> DataFrame:
    """Net sales per product category (collation groups) over catalogued products."""
    sales = sales_columns(fact, "product_id", "net_amount", copies_removed=copies_removed)
    return finish_category(sales.groupBy("product_id").agg(_net()), dim_product)


def sales_by_region(fact: DataFrame, dim_store: DataFrame,
                    copies_removed: bool = False) -> DataFrame:
    """Net sales per store region (collation groups) over known stores."""
    sales = sales_columns(fact, "store_id", "net_amount", copies_removed=copies_removed)
    return finish_region(sales.groupBy("store_id").agg(_net()), dim_store)


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10,
                 copies_removed: bool = False) -> DataFrame:
    """The ``n`` product names (collation groups; same name over several ids is
    one product) with the largest net sales, nulls last, ties by name."""
    sales = sales_columns(fact, "product_id", "quantity", "net_amount",
                          copies_removed=copies_removed)
    by_product = sales.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("qty"), _net())
    return finish_top_products(by_product, dim_product, n)


def payment_sales(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales per payment method as recorded (collation groups, no domain filter)."""
    sales = sales_columns(fact, "payment_method", "net_amount", copies_removed=copies_removed)
    return finish_payment(sales.groupBy("payment_method").agg(_net()))


def hourly_sales(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales per stored hour of day, out-of-range hours included."""
    sales = sales_columns(fact, "hour_of_day", "net_amount", copies_removed=copies_removed)
    return sales.groupBy("hour_of_day").agg(_net())


def new_vs_returning(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                     copies_removed: bool = False) -> DataFrame:
    """Per day: sales to customers on their sign-up day and to customers who
    signed up earlier.  A sale before sign-up (or without a sign-up date)
    counts in neither sum, yet its day appears."""
    sales = sales_columns(fact, "date_key", "customer_id", "net_amount",
                          copies_removed=copies_removed)
    by_cd = sales.groupBy("date_key", "customer_id").agg(_net())
    return finish_new_vs_returning(by_cd, dim_customer, dim_date)


def customer_cohort_sales(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net sales per sign-up month and sale month, over the sales that
    ``new_vs_returning`` counts: not before sign-up, dated in the calendar."""
    by_cd = sales_columns(fact, "date_key", "customer_id", "net_amount").groupBy(
        "date_key", "customer_id").agg(_net())
    matched = by_cd.join(dim_date.select("date_key"), "date_key", "left_semi").join(
        customers_once(dim_customer), "customer_id").where("sign_up_date <= date_key")
    month = lambda c: F.date_format(c, "yyyy-MM")
    return matched.groupBy(month("sign_up_date").alias("cohort_month"), month("date_key").alias("sale_month")).agg(_resum())


def compare_sales_periods(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                          current: tuple[str, str] = ("2026-10-01", "2026-12-31"),
                          earlier: tuple[str, str] = ("2025-10-01", "2025-12-31")) -> DataFrame:
    """Net sales of two date ranges (ends included) for every category,
    product name, region and payment method with a sale in either, and the
    change in percent (null where the earlier range sold nothing)."""
    within = lambda span: F.col("date_key").between(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"))
    sales = sales_columns(fact.where(within(current) | within(earlier)), "date_key", "product_id", "store_id",
                          "payment_method", "net_amount")
    amount = lambda span: F.sum(F.when(within(span), F.col("net_amount")).otherwise(0)).cast(MONEY_SUM)
    again = lambda c: F.sum(c).cast(MONEY_SUM).alias(c)
    parts = []
    for key, dim, label in [("product_id", dim_product, "category"), ("product_id", dim_product, "product_name"),
                            ("store_id", dim_store, "region"), ("payment_method", None, "payment_method")]:
        sums = sales.groupBy(key).agg(F.coalesce(amount(current), F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
                                      F.coalesce(amount(earlier), F.lit(0)).cast(MONEY_SUM).alias("earlier_net_sales"))
        if dim is not None:
            sums = sums.join(dim.select(key, label), key).groupBy(label).agg(again("net_sales"), again("earlier_net_sales"))
        groups = regroup_by_collation(sums, [label], ["net_sales", "earlier_net_sales"])
        parts.append(groups.select(F.lit(label).alias("breakdown"), F.col(label).alias("label"),
                                   "net_sales", "earlier_net_sales"))
    both = reduce(DataFrame.unionByName, parts)
    before = F.col("earlier_net_sales").cast("double")
    change = 100 * (F.col("net_sales") - F.col("earlier_net_sales")).cast("double") / before
    return both.withColumn("change_pct", F.when(before != 0, change))


# ---------------------------------------------------------------- combined views

def store_daily_sales(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales, quantity and sale count per (date_key, store_id), no joins."""
    sales = sales_columns(fact, "date_key", "store_id", "net_amount", "quantity",
                          copies_removed=copies_removed)
    return partial_by(sales, "date_key", "store_id").select(
        "date_key", "store_id", "net_sales", "qty", "sales_rows")


def monthly_category_sales(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                           copies_removed: bool = False) -> DataFrame:
    """Net sales per (month, category) over sales in the calendar of catalogued products."""
    sales = sales_columns(fact, "date_key", "product_id", "net_amount",
                          copies_removed=copies_removed)
    by_dp = sales.groupBy("date_key", "product_id").agg(_net())
    cal = dim_date.select("date_key", "y", "m")
    prod = dim_product.select("product_id", "category")
    pre = (by_dp.join(cal, "date_key").join(prod, "product_id")
           .groupBy(month_key(F.col("y"), F.col("m")).alias("ym"), "category").agg(_resum()))
    return regroup_by_collation(pre, ["category"], ["net_sales"], keys=["ym"]).select(
        "ym", "category", "net_sales")


def region_payment_sales(fact: DataFrame, dim_store: DataFrame,
                         copies_removed: bool = False) -> DataFrame:
    """Net sales per (region, payment method), both as collation groups, known stores only."""
    sales = sales_columns(fact, "store_id", "payment_method", "net_amount",
                          copies_removed=copies_removed)
    by_sp = sales.groupBy("store_id", "payment_method").agg(_net())
    stores = dim_store.select("store_id", "region")
    pre = by_sp.join(stores, "store_id").groupBy("region", "payment_method").agg(_resum())
    return regroup_by_collation(pre, ["region", "payment_method"], ["net_sales"])


def sales_by_day_part(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Net sales and sale count per hour band of the stored hour."""
    sales = sales_columns(fact, "hour_of_day", "net_amount", copies_removed=copies_removed)
    by_hour = sales.groupBy("hour_of_day").agg(_net(), F.count(F.lit(1)).alias("sales_rows"))
    return (by_hour.groupBy(day_part(F.col("hour_of_day")).alias("day_part"))
            .agg(F.sum("sales_rows").cast("bigint").alias("sales_rows"), _resum()))


def weekend_sales(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Weekend against weekday: net sales, sale count and trading days."""
    sales = sales_columns(fact, "date_key", "net_amount", copies_removed=copies_removed)
    by_day = sales.groupBy("date_key").agg(_net(), F.count(F.lit(1)).alias("sales_rows"))
    return by_day.groupBy(is_weekend(F.col("date_key")).alias("is_weekend")).agg(
        F.sum("sales_rows").cast("bigint").alias("sales_rows"),
        F.count(F.lit(1)).alias("days"),
        _resum(),
    )


def customer_sales_summary(fact: DataFrame, dim_customer: DataFrame,
                           copies_removed: bool = False) -> DataFrame:
    """Per known customer with sales: first and last purchase day, purchase
    days, net sales and whether any sale predates the sign-up date."""
    sales = sales_columns(fact, "customer_id", "date_key", "net_amount",
                          copies_removed=copies_removed)
    by_cd = sales.groupBy("customer_id", "date_key").agg(_net())
    matched = by_cd.join(customers_once(dim_customer), "customer_id")
    return matched.groupBy("customer_id").agg(
        F.min("date_key").alias("first_purchase"),
        F.max("date_key").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
        _resum(),
        F.coalesce(F.bool_or(F.col("date_key") < F.col("sign_up_date")), F.lit(False))
        .alias("bought_before_signup"),
    )


def sales_before_signup(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                        copies_removed: bool = False) -> DataFrame:
    """Per day: sales to known customers dated before their sign-up date."""
    sales = sales_columns(fact, "date_key", "customer_id", "net_amount",
                          copies_removed=copies_removed)
    by_cd = sales.groupBy("date_key", "customer_id").agg(
        _net(), F.count(F.lit(1)).alias("sales_rows"))
    cal = dim_date.select("date_key")
    early = (by_cd.join(cal, "date_key", "left_semi")
             .join(customers_once(dim_customer), "customer_id")
             .where(F.col("sign_up_date") > F.col("date_key")))
    return early.groupBy("date_key").agg(
        F.sum("sales_rows").cast("bigint").alias("sales_rows"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
    )


# ---------------------------------------------------------------- equivalent SQL
# What the metrics without collation grouping return, stated in ANSI SQL over
# the raw tables (used by the tests to check the Spark plans with DuckDB).

DAILY_SALES_SQL = """
SELECT date_key, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales,
       CAST(SUM(quantity) AS BIGINT) AS qty
FROM (SELECT DISTINCT sales_id, date_key, net_amount, quantity FROM fact_sales) s
GROUP BY date_key
"""

MONTHLY_SALES_SQL = """
SELECT CAST(d.y AS VARCHAR) || '-' || LPAD(CAST(d.m AS VARCHAR), 2, '0') AS ym,
       CAST(SUM(s.net_amount) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, date_key, net_amount FROM fact_sales) s
JOIN dim_date d ON d.date_key = s.date_key
GROUP BY d.y, d.m
"""

HOURLY_SALES_SQL = """
SELECT hour_of_day, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, hour_of_day, net_amount FROM fact_sales) s
GROUP BY hour_of_day
"""

NEW_VS_RETURNING_SQL = """
SELECT s.date_key,
       CAST(COALESCE(SUM(CASE WHEN c.sign_up_date = s.date_key THEN s.net_amount END), 0)
            AS DECIMAL(22,2)) AS new_customer_sales,
       CAST(COALESCE(SUM(CASE WHEN c.sign_up_date < s.date_key THEN s.net_amount END), 0)
            AS DECIMAL(22,2)) AS returning_sales
FROM (SELECT DISTINCT sales_id, date_key, customer_id, net_amount FROM fact_sales) s
JOIN (SELECT DISTINCT customer_id, sign_up_date FROM dim_customer) c ON c.customer_id = s.customer_id
WHERE s.date_key IN (SELECT date_key FROM dim_date)
GROUP BY s.date_key
"""

STORE_DAILY_SALES_SQL = """
SELECT date_key, store_id, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales,
       CAST(SUM(quantity) AS BIGINT) AS qty, COUNT(*) AS sales_rows
FROM (SELECT DISTINCT sales_id, date_key, store_id, net_amount, quantity FROM fact_sales) s
GROUP BY date_key, store_id
"""

SALES_BY_DAY_PART_SQL = """
SELECT CASE WHEN hour_of_day BETWEEN 7 AND 10 THEN 'morning'
            WHEN hour_of_day BETWEEN 11 AND 13 THEN 'noon'
            WHEN hour_of_day BETWEEN 14 AND 17 THEN 'afternoon'
            WHEN hour_of_day BETWEEN 18 AND 21 THEN 'evening'
            ELSE 'rest' END AS day_part,
       COUNT(*) AS sales_rows, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, hour_of_day, net_amount FROM fact_sales) s
GROUP BY 1
"""

WEEKEND_SALES_SQL = """
SELECT isodow(date_key) IN (6, 7) AS is_weekend, COUNT(*) AS sales_rows,
       COUNT(DISTINCT date_key) AS days, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, date_key, net_amount FROM fact_sales) s
GROUP BY 1
"""

CUSTOMER_SALES_SUMMARY_SQL = """
SELECT s.customer_id, MIN(s.date_key) AS first_purchase, MAX(s.date_key) AS last_purchase,
       COUNT(DISTINCT s.date_key) AS purchase_days,
       CAST(SUM(s.net_amount) AS DECIMAL(22,2)) AS net_sales,
       COALESCE(BOOL_OR(s.date_key < c.sign_up_date), FALSE) AS bought_before_signup
FROM (SELECT DISTINCT sales_id, customer_id, date_key, net_amount FROM fact_sales) s
JOIN (SELECT DISTINCT customer_id, sign_up_date FROM dim_customer) c ON c.customer_id = s.customer_id
GROUP BY s.customer_id
"""

SALES_BEFORE_SIGNUP_SQL = """
SELECT s.date_key, COUNT(*) AS sales_rows,
       CAST(COALESCE(SUM(s.net_amount), 0) AS DECIMAL(22,2)) AS net_sales
FROM (SELECT DISTINCT sales_id, date_key, customer_id, net_amount FROM fact_sales) s
JOIN (SELECT DISTINCT customer_id, sign_up_date FROM dim_customer) c ON c.customer_id = s.customer_id
WHERE s.date_key IN (SELECT date_key FROM dim_date) AND c.sign_up_date > s.date_key
GROUP BY s.date_key
"""
