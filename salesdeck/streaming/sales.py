"""Streaming sales metrics and the streaming fact load.

The fact is read as a stream; copies of a sale are dropped by a streaming
de-duplication on sales_id (so a replay counts once however late it comes),
and no watermark is set, so no row is ever dropped for lateness.  The
metrics are small (one row per day, hour or payment spelling), so each
micro-batch writes the complete current result as a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesdeck.functions.money import MONEY_SUM
from salesdeck.operators.collation import regroup_by_collation
from salesdeck.plans import loading, metrics, quality
from salesdeck.sources.sinks import materialize, staged
from salesdeck.sources.tables import FACT_SALES, Star
from salesdeck.streaming.source import read_log, start_stream, write_version


def _versioned(result_path: str, finish: Callable[[DataFrame], DataFrame] = lambda d: d):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch), result_path, batch_id)
    return handle


def daily_sales_stream(sales: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    once = sales.select("sales_id", "date_key", "net_amount", "quantity").dropDuplicates(["sales_id"])
    agg = once.groupBy("date_key").agg(
        F.sum("net_amount").cast(MONEY_SUM).alias("net_sales"),
        F.sum("quantity").cast("bigint").alias("qty"))
    return start_stream(agg, _versioned(result_path), checkpoint, "complete", available_now)


def hourly_sales_stream(sales: DataFrame, result_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    once = sales.select("sales_id", "hour_of_day", "net_amount").dropDuplicates(["sales_id"])
    agg = once.groupBy("hour_of_day").agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_sales"))
    return start_stream(agg, _versioned(result_path), checkpoint, "complete", available_now)


def payment_sales_stream(sales: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """State holds one sum per stored spelling; each version regroups the
    spellings with the collation, so the shown spelling is the smallest one
    seen over the whole stream."""
    once = sales.select("sales_id", "payment_method", "net_amount").dropDuplicates(["sales_id"])
    agg = once.groupBy("payment_method").agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_sales"))
    def finish(d: DataFrame) -> DataFrame:
        return regroup_by_collation(d, ["payment_method"], ["net_sales"])

    return start_stream(agg, _versioned(result_path, finish), checkpoint, "complete", available_now)


def new_vs_returning_stream(sales: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                            result_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Stream-static joins with the customer and calendar tables.

    The static sides (copy-free customers, calendar days) are written once to
    the shared folder when the stream starts; a stream-static join would
    otherwise evaluate them again for every micro-batch."""
    once = sales.select("sales_id", "date_key", "customer_id", "net_amount").dropDuplicates(["sales_id"])
    days = materialize(dim_date.select("date_key").distinct(), "stream-calendar-days")
    customers = materialize(metrics.customers_once(dim_customer), "stream-customers")
    matched = once.join(days, "date_key", "left_semi").join(customers, "customer_id")
    su, d, net = F.col("sign_up_date"), F.col("date_key"), F.col("net_amount")
    zero = F.lit(0).cast(MONEY_SUM)
    agg = matched.groupBy("date_key").agg(
        F.coalesce(F.sum(F.when(su == d, net)), zero).cast(MONEY_SUM).alias("new_customer_sales"),
        F.coalesce(F.sum(F.when(su < d, net)), zero).cast(MONEY_SUM).alias("returning_sales"))
    return start_stream(agg, _versioned(result_path), checkpoint, "complete", available_now)


BREACH_COLUMNS = "sales_id bigint, copies bigint, broken array<struct<check_name:string,column_name:string>>"


def quality_stream(sales: DataFrame, dims: Star, result_path: str, log_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Violation counts of the sales fact against the fixed dimensions.

    Copies of a sale are equal, so the state is how many came of each.  A
    micro-batch logs the sales it touched that break a check, and the counts
    are taken from that log: they read what is wrong, not all sales."""
    keys = {fk: materialize(getattr(dims, dim).select(fk).distinct(), f"stream-{fk}-keys")
            for fk, dim in quality.FOREIGN_KEYS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(quality.with_reference_breaches(batch, keys), log_path, batch_id)
        write_version(quality.breach_counts(read_log(batch.sparkSession, log_path, BREACH_COLUMNS)), result_path, batch_id)

    return start_stream(quality.sales_by_breach(sales), handle, checkpoint, "update", available_now)


#: Columns of the load's tables, for ``read_log``.
LOADED_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SALES.fields)
QUARANTINE_COLUMNS = "sales_id bigint, reasons array<string>"


def load_sales_stream(sales: DataFrame, dims: Star, load_ts, fact_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving sales against the fixed dimensions; accepted rows are
    appended to the fact table and rejected rows to the quarantine, each
    micro-batch as its own partition (``batch_id``).  The dimensions' key
    sets are written once to the shared folder when the stream starts."""
    once = sales.dropDuplicates(["sales_id"])
    keys = [materialize(dim.select(key).distinct(), f"stream-{key}-keys")
            for dim, key in [(dims.dim_date, "date_key"), (dims.dim_product, "product_id"),
                             (dims.dim_store, "store_id"), (dims.dim_customer, "customer_id")]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the checks read the batch more than once, its de-duplication runs once
        with staged(batch, "sales-batch") as rows:
            load(Star(rows, *keys), batch_id)

    def load(star: Star, batch_id: int) -> None:
        with staged(loading.check_sales(star, load_ts), "checked-sales") as checked:
            write_version(loading.accepted_sales(checked), fact_path, batch_id, ["date_key"])
            write_version(loading.quarantined_sales(checked).select("sales_id", "reasons"),
                          quarantine_path, batch_id)

    return start_stream(once, handle, checkpoint, "append", available_now)
