"""A monthly summary of the loaded sales that answers every dashboard metric.

It has a row per month, breakdown and label.  Months are independent of each other,
so a reloaded month is summarised alone and takes the place of its old rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.money import MONEY_SUM
from salesdeck.operators.collation import regroup_by_collation
from salesdeck.plans.metrics import customers_once
from salesdeck.sources.tables import Star

SUMMARY_COLUMNS = "ym string, breakdown string, label string, net_sales decimal(22,2), qty bigint"

#: What the sales of a month are summed by first; a customer's day gives the days too.
_GROUPS = [["product_id"], ["store_id"], ["payment_method"], ["hour_of_day"], ["date_key", "customer_id"]]
_KEYS = [key for keys in _GROUPS for key in keys]


def month_sums(sales: DataFrame) -> DataFrame:
    """Net sales and quantity by month and each of ``_GROUPS``, in one aggregate over
    sales that have one row per sales_id.  Write it before ``summarise`` reads it
    several times."""
    dated = sales.select(F.date_format("date_key", "yyyy-MM").alias("ym"), *_KEYS, "net_amount", "quantity")
    sets = [[F.col(c) for c in ["ym", *keys]] for keys in _GROUPS]
    return dated.groupingSets(sets, F.col("ym"), *[F.col(k) for k in _KEYS]).agg(
        F.grouping_id().alias("grouped"), F.sum("net_amount").cast(MONEY_SUM).alias("net_sales"), F.sum("quantity").cast("bigint").alias("qty"))


def summarise(sums: DataFrame, star: Star) -> DataFrame:
    """The summary's rows from ``month_sums``.  Sales count under a label as in the
    metric of that breakdown."""
    left_out = lambda keys: int("".join("01"[key not in keys] for key in _KEYS), 2)  # a bit for each key, as Spark numbers groupings
    of = lambda by: sums.where(F.col("grouped") == left_out(_GROUPS[by])).select("ym", *_GROUPS[by], "net_sales", "qty")
    total = lambda df, *keys: df.groupBy("ym", *keys).agg(F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"), F.sum("qty").alias("qty"))
    texts = {"category": of(0).join(star.dim_product.select("product_id", "category"), "product_id"),
             "product_name": of(0).join(star.dim_product.select("product_id", "product_name"), "product_id"),
             "region": of(1).join(star.dim_store.select("store_id", "region"), "store_id"),
             "payment_method": of(2)}
    parts = {name: regroup_by_collation(total(df, name), [name], ["net_sales", "qty"], keys=["ym"]).withColumnRenamed(name, "label")
             for name, df in texts.items()}
    signed_up = of(4).join(star.dim_date.select("date_key"), "date_key", "left_semi").join(customers_once(star.dim_customer), "customer_id")
    parts |= {"hour_of_day": of(3).withColumnRenamed("hour_of_day", "label"),
              "day": total(of(4), "date_key").withColumnRenamed("date_key", "label"),
              "new": total(signed_up.where("sign_up_date = date_key"), "date_key").withColumnRenamed("date_key", "label"),
              "returning": total(signed_up.where("sign_up_date < date_key"), "date_key").withColumnRenamed("date_key", "label")}
    return reduce(DataFrame.unionByName, [
        df.select("ym", F.lit(name).alias("breakdown"), F.col("label").cast("string").alias("label"), "net_sales", "qty")
        for name, df in parts.items()])


def views_of(summary: DataFrame) -> dict[str, DataFrame]:
    """The eight dashboard metrics, read from the summary alone."""
    rows = lambda name, label="label": summary.where(F.col("breakdown") == name).select("ym", F.col("label").alias(label), "net_sales", "qty")
    money = lambda *keys: F.sum("net_sales").cast(MONEY_SUM).alias("net_sales")
    grouped = lambda name: regroup_by_collation(rows(name, name), [name], ["net_sales"])
    names = regroup_by_collation(rows("product_name", "product_name").withColumnRenamed("qty", "qty_sold"), ["product_name"], ["qty_sold", "net_sales"])
    day = F.col("label").cast("date").alias("date_key")
    of = lambda name: F.coalesce(F.sum(F.when(F.col("breakdown") == name, F.col("net_sales"))), F.lit(0)).cast(MONEY_SUM)
    return {
        "daily_sales": rows("day").select(day, "net_sales", "qty"),
        "monthly_sales": rows("day").groupBy("ym").agg(money()),
        "sales_by_category": grouped("category"),
        "sales_by_region": grouped("region"),
        "top_products": names.orderBy(F.col("net_sales").desc_nulls_last(), "product_name").limit(10),
        "payment_sales": grouped("payment_method"),
        "hourly_sales": rows("hour_of_day").groupBy(F.col("label").cast("int").alias("hour_of_day")).agg(money()),
        "new_vs_returning": summary.where(F.col("breakdown").isin("day", "new", "returning")).groupBy(day).agg(
            of("new").alias("new_customer_sales"), of("returning").alias("returning_sales")),
    }
