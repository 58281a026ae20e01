"""Coverage of the dimensions by sales: days and stores without sales,
customers who never bought, and sale dates outside the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.dedupe import without_copies


def store_day_coverage(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Every (calendar day, store) pair without a sale.

    Only missing pairs are produced: per store, the calendar's days minus the
    store's sale days in the calendar (a set no larger than the calendar,
    built from distinct pairs combined map-side), exploded.  The calendar is
    one array row, broadcast to the stores."""
    calendar = dim_date.select("date_key")
    days = calendar.agg(F.sort_array(F.collect_set("date_key")).alias("_days"))
    sold = (fact.select("store_id", "date_key").distinct()
            .join(calendar, "date_key", "left_semi")
            .groupBy("store_id").agg(F.collect_set("date_key").alias("_sold")))
    stores = dim_store.select("store_id").join(sold, "store_id", "left")
    missing = stores.join(F.broadcast(days), how="inner").select(
        "store_id",
        F.explode(F.array_except("_days", F.coalesce("_sold", F.array().cast("array<date>"))))
        .alias("date_key"))
    return missing.select("date_key", "store_id")


def stores_without_sales(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    sold = fact.select("store_id").distinct()
    return dim_store.join(sold, "store_id", "left_anti").select("store_id", "store_name", "region")


def inactive_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    customers = without_copies(dim_customer, "customer_id", "sign_up_date")
    buyers = fact.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti")


def calendar_gaps(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sale dates missing from the calendar ('not_in_calendar', with their
    distinct sales) and calendar days without sales ('no_sales', 0)."""
    per_day = (without_copies(fact, "sales_id", "date_key").groupBy("date_key")
               .agg(F.count(F.lit(1)).alias("sales_rows")))
    days = dim_date.select("date_key")
    outside = per_day.join(days, "date_key", "left_anti").select(
        "date_key", F.lit("not_in_calendar").alias("kind"), "sales_rows")
    idle = days.join(per_day.select("date_key"), "date_key", "left_anti").select(
        "date_key", F.lit("no_sales").alias("kind"), F.lit(0).cast("bigint").alias("sales_rows"))
    return outside.unionByName(idle)


# Equivalent SQL of the coverage checks (used by the tests with DuckDB).

STORE_DAY_COVERAGE_SQL = """
SELECT d.date_key, st.store_id
FROM dim_date d CROSS JOIN dim_store st
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f
                  WHERE f.date_key = d.date_key AND f.store_id = st.store_id)
"""

STORES_WITHOUT_SALES_SQL = """
SELECT store_id, store_name, region FROM dim_store st
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.store_id = st.store_id)
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, sign_up_date FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_id = c.customer_id)
"""

CALENDAR_GAPS_SQL = """
SELECT date_key, 'not_in_calendar' AS kind, COUNT(DISTINCT sales_id) AS sales_rows
FROM fact_sales f WHERE date_key NOT IN (SELECT date_key FROM dim_date)
GROUP BY date_key
UNION ALL
SELECT date_key, 'no_sales' AS kind, CAST(0 AS BIGINT) AS sales_rows
FROM dim_date d WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.date_key = d.date_key)
"""
