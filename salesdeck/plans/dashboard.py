"""The dashboard: seven metrics in one run, chart series, shares, money text
and JSON export.

``dashboard_metrics`` scans the fact once, removes copies once, and computes
every per-key partial sum the seven metrics need in a single grouping-sets
aggregate (map-side partial aggregation shrinks each set before the
shuffle).  Each metric then finishes from its slice of that small result,
exactly as the standalone metric does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.money import MONEY_SUM, money_text
from salesdeck.operators.shaping import json_array, series, with_share
from salesdeck.plans import metrics
from salesdeck.sources.tables import Star

_KEYS = ["date_key", "product_id", "store_id", "customer_id", "payment_method", "hour_of_day"]
_SETS = {
    "by_day": ["date_key"],
    "by_product": ["product_id"],
    "by_store": ["store_id"],
    "by_payment": ["payment_method"],
    "by_hour": ["hour_of_day"],
    "by_customer_day": ["date_key", "customer_id"],
}

DASHBOARD_METRICS = ["monthly_sales", "sales_by_category", "sales_by_region", "top_products",
                     "payment_sales", "hourly_sales", "new_vs_returning"]


def _grouping_id(keys: list[str]) -> int:
    gid = 0
    for k in _KEYS:
        gid = (gid << 1) | (0 if k in keys else 1)
    return gid


def partial_sums_table(fact: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Per-key partial sums (net_sales, qty) of copy-free sales for every
    grouping the dashboard needs, in one grouping-sets aggregate; ``_gid``
    tells the groupings apart.  Write it once when several metrics read it."""
    sales = metrics.sales_columns(fact, *_KEYS, "quantity", "net_amount",
                                  copies_removed=copies_removed)
    return sales.groupingSets(
        [[F.col(k) for k in keys] for keys in _SETS.values()], *[F.col(k) for k in _KEYS]
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_sales"),
        F.sum("quantity").cast("bigint").alias("qty"),
    )


def partial_sums(table: DataFrame) -> dict[str, DataFrame]:
    """The slices of ``partial_sums_table`` by grouping."""
    return {name: table.where(F.col("_gid") == _grouping_id(keys)).select(*keys, "net_sales", "qty")
            for name, keys in _SETS.items()}


def dashboard_metrics(star: Star, partials: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven dashboard metrics, each exactly as its standalone job.

    ``partials`` is ``partial_sums_table(star.fact_sales)``, usually written
    once by the caller so the fact is scanned and aggregated once."""
    p = partial_sums(partials if partials is not None else partial_sums_table(star.fact_sales))
    return {
        "monthly_sales": metrics.finish_monthly(p["by_day"], star.dim_date),
        "sales_by_category": metrics.finish_category(p["by_product"], star.dim_product),
        "sales_by_region": metrics.finish_region(p["by_store"], star.dim_store),
        "top_products": metrics.finish_top_products(p["by_product"], star.dim_product),
        "payment_sales": metrics.finish_payment(p["by_payment"]),
        "hourly_sales": metrics.finish_hourly(p["by_hour"]),
        "new_vs_returning": metrics.finish_new_vs_returning(
            p["by_customer_day"], star.dim_customer, star.dim_date),
    }


# Label column and measures of each metric in the tidy form.
_TIDY = {
    "daily_sales": ("date_key", ["net_sales", "qty"]),
    "monthly_sales": ("ym", ["net_sales"]),
    "sales_by_category": ("category", ["net_sales"]),
    "sales_by_region": ("region", ["net_sales"]),
    "top_products": ("product_name", ["qty_sold", "net_sales"]),
    "payment_sales": ("payment_method", ["net_sales"]),
    "hourly_sales": ("hour_of_day", ["net_sales"]),
    "new_vs_returning": ("date_key", ["new_customer_sales", "returning_sales"]),
}


def _label_text(df: DataFrame, column: str) -> Column:
    """Label as text: dates as yyyy-MM-dd, numbers as decimal text."""
    if df.schema[column].dataType.simpleString() == "date":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def tidy(results: dict[str, DataFrame]) -> DataFrame:
    """Union of metric results as (metric, label, measure, value)."""
    parts = []
    for name, df in results.items():
        label, measures = _TIDY[name]
        label = _label_text(df, label)
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY_SUM).alias("value"))
                          for m in measures])
        parts.append(df.select(F.lit(name).alias("metric"), label.alias("label"), F.inline(cells)))
    return reduce(DataFrame.unionByName, parts)


def refresh_dashboard(star: Star, partials: DataFrame | None = None) -> DataFrame:
    return tidy(dashboard_metrics(star, partials))


def _rank_key(df: DataFrame) -> list[Column]:
    # net_sales descending with nulls last, then name ascending
    return [F.col("net_sales").isNull(), -F.col("net_sales"), F.col("product_name")]


# Row order of each metric as the page shows it.
_PAGE_ORDER = {
    "monthly_sales": lambda df: ["ym"],
    "sales_by_category": lambda df: ["category"],
    "sales_by_region": lambda df: ["region"],
    "top_products": _rank_key,
    "payment_sales": lambda df: ["payment_method"],
    "hourly_sales": lambda df: ["hour_of_day"],
    "new_vs_returning": lambda df: ["date_key"],
}


def export_dashboard_json(star: Star, partials: DataFrame | None = None) -> DataFrame:
    """One row per metric: its rows as one JSON array in page order."""
    parts = [df.agg(F.lit(name).alias("metric"), json_array(df, _PAGE_ORDER[name](df)).alias("json"))
             for name, df in dashboard_metrics(star, partials).items()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ charts

def monthly_series(monthly: DataFrame) -> DataFrame:
    return series(monthly, ["ym"], "ym", ["net_sales"])


def hourly_series(hourly: DataFrame) -> DataFrame:
    return series(hourly, ["hour_of_day"], "hour_of_day", ["net_sales"])


def top_products_series(top: DataFrame) -> DataFrame:
    """Names in rank order with the quantity sold (the bar chart plots
    quantity although ranking is by net sales)."""
    return series(top, _rank_key(top), "product_name", ["qty_sold"])


def new_returning_series(nvr: DataFrame) -> DataFrame:
    return series(nvr, ["date_key"], "date_key", ["new_customer_sales", "returning_sales"],
                  ["new_values", "returning_values"])


def payment_share(payment: DataFrame) -> DataFrame:
    return with_share(payment, "net_sales")


def category_share(category: DataFrame) -> DataFrame:
    return with_share(category, "net_sales")


def money_labels(daily: DataFrame) -> DataFrame:
    return daily.select("date_key", "net_sales", money_text("net_sales").alias("net_sales_text"))


# ---------------------------------------------------------------- equivalent SQL

MONTHLY_SERIES_SQL = """
SELECT COALESCE(list(ym ORDER BY ym), []) AS labels,
       COALESCE(list(net_sales ORDER BY ym), []) AS "values"
FROM (
  SELECT CAST(d.y AS VARCHAR) || '-' || LPAD(CAST(d.m AS VARCHAR), 2, '0') AS ym,
         CAST(SUM(s.net_amount) AS DECIMAL(22,2)) AS net_sales
  FROM (SELECT DISTINCT sales_id, date_key, net_amount FROM fact_sales) s
  JOIN dim_date d ON d.date_key = s.date_key
  GROUP BY d.y, d.m) m
"""

HOURLY_SERIES_SQL = """
SELECT COALESCE(list(hour_of_day ORDER BY hour_of_day), []) AS labels,
       COALESCE(list(net_sales ORDER BY hour_of_day), []) AS "values"
FROM (
  SELECT hour_of_day, CAST(SUM(net_amount) AS DECIMAL(22,2)) AS net_sales
  FROM (SELECT DISTINCT sales_id, hour_of_day, net_amount FROM fact_sales) s
  GROUP BY hour_of_day) h
"""


def register_views(star: Star) -> list[str]:
    """Register every sales metric as a temporary view named after it, so
    dashboards and analysts can query them with Spark SQL (for example
    ``SELECT * FROM monthly_sales ORDER BY ym``).  Each view computes its own
    metric only, over the tables as they are when it is queried.  Returns the
    view names."""
    fact = star.fact_sales
    views = {
        "daily_sales": metrics.daily_sales(fact),
        "monthly_sales": metrics.monthly_sales(fact, star.dim_date),
        "sales_by_category": metrics.sales_by_category(fact, star.dim_product),
        "sales_by_region": metrics.sales_by_region(fact, star.dim_store),
        "top_products": metrics.top_products(fact, star.dim_product),
        "payment_sales": metrics.payment_sales(fact),
        "hourly_sales": metrics.hourly_sales(fact),
        "new_vs_returning": metrics.new_vs_returning(fact, star.dim_customer, star.dim_date),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
