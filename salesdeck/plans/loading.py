"""Loading the warehouse: validation of raw extracts, defaults, quarantine,
idempotent appends and the calendar dimension.

A raw sale is accepted when its date is in the calendar, its product, store
and customer exist, its hour is 0..23, its payment method is one of the
domain's spellings ignoring case and accents (then stored in the domain
spelling), and its gross and net amounts are present.  Everything else goes
to a quarantine table with the list of broken rules.

Each dimension is reduced to its distinct keys before the sales are joined with
it, so Spark chooses the join by the size of those keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.dates import calendar_columns, is_weekend
from salesdeck.functions.text import collation_key, fold_text
from salesdeck.operators.dedupe import without_copies
from salesdeck.sources.tables import FACT_SALES, PAYMENT_METHODS, Star

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

# Rule names of the fact load, in the order they are reported.
SALE_RULES = [
    "date_not_in_calendar",
    "unknown_product",
    "unknown_store",
    "unknown_customer",
    "hour_out_of_range",
    "payment_not_in_domain",
    "missing_amount",
]


def reasons_array(checks: list[tuple[Column, str]]) -> Column:
    """Array of the names whose condition is true, in the given order."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def payment_spellings(fact: DataFrame) -> DataFrame:
    """Map each stored payment spelling to its domain spelling when they are
    equal ignoring case and accents.  The key function runs on the distinct
    spellings only."""
    spark = fact.sparkSession
    domain = spark.createDataFrame([(fold_text(p), p) for p in PAYMENT_METHODS],
                                   "_ck string, payment_domain string")
    raw = fact.select("payment_method").where(F.col("payment_method").isNotNull()).distinct()
    keyed = raw.select("payment_method", collation_key(F.col("payment_method")).alias("_ck"))
    return keyed.join(F.broadcast(domain), "_ck").select("payment_method", "payment_domain")


def check_sales(star: Star, load_ts: dt.datetime | Column) -> DataFrame:
    """Copy-free raw sales with defaults applied, payment in domain spelling
    where it matches, and ``reasons`` (empty when accepted)."""
    load_ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    fact = star.fact_sales
    looked_up = fact.select(*FACT_COLUMNS).distinct()
    bad = {}
    for dim, key, flag in [(star.dim_date, "date_key", "_d"), (star.dim_product, "product_id", "_p"),
                           (star.dim_store, "store_id", "_s"), (star.dim_customer, "customer_id", "_c")]:
        known = dim.select(key).distinct().withColumn(flag, F.lit(True))
        looked_up = looked_up.join(known, key, "left")
        bad[key] = F.col(flag).isNull()
    # few spellings match the domain; dealt out by payment method, most sales would meet in a handful of tasks
    looked_up = looked_up.join(F.broadcast(payment_spellings(fact)), "payment_method", "left")
    hour = F.col("hour_of_day")
    broken = {
        "date_not_in_calendar": bad["date_key"],
        "unknown_product": bad["product_id"],
        "unknown_store": bad["store_id"],
        "unknown_customer": bad["customer_id"],
        "hour_out_of_range": hour.isNull() | (hour < 0) | (hour > 23),
        "payment_not_in_domain": F.col("payment_domain").isNull(),
        "missing_amount": F.col("gross_amount").isNull() | F.col("net_amount").isNull(),
    }
    reasons = reasons_array([(broken[rule], rule) for rule in SALE_RULES])
    defaults = {
        "discount_amount": F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(12,2)")),
        "created_at": F.coalesce(F.col("created_at"), load_ts),
        "payment_method": F.coalesce(F.col("payment_domain"), F.col("payment_method")),
    }
    return looked_up.select(
        *[defaults.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS], reasons.alias("reasons"))


def accepted_sales(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).select(*FACT_COLUMNS)


def quarantined_sales(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def quarantine_bad_sales(star: Star, load_ts: dt.datetime | Column) -> DataFrame:
    """Each rejected sales_id with every rule it breaks."""
    return quarantined_sales(check_sales(star, load_ts)).select("sales_id", "reasons")


def load_warehouse(star: Star, load_ts: dt.datetime | Column) -> DataFrame:
    """Accepted sales: one row per sales_id, the twelve fact columns."""
    return accepted_sales(check_sales(star, load_ts))


def reconcile(fact: DataFrame, loaded: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Raw rows per store and month against what the load wrote of them."""
    group = ["store_id", F.date_format("date_key", "yyyy-MM").alias("ym")]
    received = fact.groupBy(*group).agg(F.count(F.lit(1)).alias("received_rows"))
    written = loaded.select("sales_id", F.lit(True).alias("_in")).unionByName(
        quarantine.select("sales_id", F.lit(False).alias("_in")))
    once = without_copies(fact, "sales_id", "store_id", "date_key", "net_amount").join(written, "sales_id", "left")
    net = lambda side: F.coalesce(F.sum(F.when(side, F.col("net_amount"))), F.lit(0)).cast("decimal(22,2)")
    sales = once.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_sales"), F.count_if("_in").alias("accepted_rows"), F.count_if(~F.col("_in")).alias("rejected_rows"),
        net(F.col("_in")).alias("accepted_net"), net(~F.col("_in")).alias("rejected_net"))
    sales = sales.withColumnsRenamed({"store_id": "_store", "ym": "_ym"})
    same = F.col("store_id").eqNullSafe(F.col("_store")) & F.col("ym").eqNullSafe(F.col("_ym"))
    return received.join(sales, same).select(
        "store_id", "ym", "received_rows", (F.col("received_rows") - F.col("_sales")).alias("copy_rows"),
        "accepted_rows", "rejected_rows", "accepted_net", "rejected_net")


def unbalanced(months: DataFrame) -> DataFrame:
    """The store months of ``reconcile`` with sales that are neither in the fact table
    nor in the quarantine, or in both."""
    return months.where("received_rows <> copy_rows + accepted_rows + rejected_rows")


# ------------------------------------------------------------------ dimensions

def _checked_dimension(df: DataFrame, not_null: list[str], lengths: list[tuple[str, int]],
                       extra: list[tuple[Column, str]] = ()) -> DataFrame:
    checks = [(F.col(c).isNull(), f"{c}_null") for c in not_null]
    checks += [(F.char_length(F.col(c)) > n, f"{c}_too_long") for c, n in lengths]
    checks += list(extra)
    return df.withColumn("reasons", reasons_array(checks))


def check_customers(dim_customer: DataFrame) -> DataFrame:
    """Copy-free customers with ``reasons``; gender stored upper case."""
    customers = dim_customer.distinct()
    gender = F.upper(F.col("gender"))
    checked = _checked_dimension(
        customers, ["customer_name", "gender", "sign_up_date"], [("customer_name", 100)],
        [(F.col("gender").isNotNull() & ~gender.isin("M", "F"), "gender_not_in_domain")])
    return checked.withColumn("gender", F.when(gender.isin("M", "F"), gender)
                              .otherwise(F.col("gender")))


def check_products(dim_product: DataFrame) -> DataFrame:
    return _checked_dimension(dim_product, ["product_name", "category", "brand", "unit_price"],
                              [("product_name", 100), ("category", 50), ("brand", 50)])


def check_stores(dim_store: DataFrame) -> DataFrame:
    return _checked_dimension(dim_store, ["store_name", "region", "city"],
                              [("store_name", 100), ("region", 50), ("city", 60)])


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame, key: str) -> DataFrame:
    return checked.where(F.size("reasons") > 0).select(key, "reasons")


# ------------------------------------------------------------------ calendar

def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (none if end < start)."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(days, 0)).select(*calendar_columns(d), is_weekend(d).alias("is_weekend"))


def sale_date_span(fact: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest date_key of the sales (one aggregate row)."""
    row = fact.agg(F.min("date_key"), F.max("date_key")).first()
    return row[0], row[1]


# ------------------------------------------------------------------ appends

def split_by_cutoff(fact: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows created before ``cutoff`` and all others (null created_at included).
    Copies of a sale agree in created_at, so they fall on the same side."""
    before = F.col("created_at") < F.lit(cutoff).cast("timestamp")
    return fact.where(before), fact.where(~F.coalesce(before, F.lit(False)))


def new_sales(accepted_batch: DataFrame, table: DataFrame) -> DataFrame:
    """Accepted batch rows whose sales_id is not in the fact table yet."""
    return accepted_batch.join(table.select("sales_id"), "sales_id", "left_anti")

