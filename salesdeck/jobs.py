"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<folder>/<table>.parquet``.  Jobs that write
tables (loads, account batches, streams, exports) write into a fresh folder
under the session's shared folder (``spark.checkpoint.dir``) and return the
written table read back, so the result is what a reader of the warehouse
sees.  Jobs with an ``output`` argument replace the table in that folder
instead (``sources.sinks.read_table_at`` reads it).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from salesdeck.plans import (
    accounts, baskets, coverage, dashboard, forecast, loading, metrics, quality, returning, sampling, summary,
)
from salesdeck.sources.months import month_folders, read_months, write_month, write_months
from salesdeck.sources.releases import Parts, current_release, publish, read_released, write_parts
from salesdeck.sources.sinks import (
    current_folder,
    finished_folders,
    new_output_folder,
    read_table_at,
    replace_partitions,
    replace_table,
    staged,
    write_table,
)
from salesdeck.sources.tables import FACT_SALES, SCHEMAS, USERS, Star, read_star, read_table
from salesdeck.streaming import accounts as account_streams
from salesdeck.streaming import sales as sales_streams
from salesdeck.streaming.source import read_latest, read_log, stream_table


def _star(spark: SparkSession, folder: str):
    return read_star(spark, folder)


# ------------------------------------------------------------------ metrics

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and quantity per sale date over all recorded sales."""
    return metrics.daily_sales(read_table(spark, folder, "fact_sales"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per calendar month (YYYY-MM) over sales dated in the calendar."""
    s = _star(spark, folder)
    return metrics.monthly_sales(s.fact_sales, s.dim_date)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per product category over sales of catalogued products."""
    s = _star(spark, folder)
    return metrics.sales_by_category(s.fact_sales, s.dim_product)


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per store region over sales of known stores."""
    s = _star(spark, folder)
    return metrics.sales_by_region(s.fact_sales, s.dim_store)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product names with the largest net sales, with quantity sold."""
    s = _star(spark, folder)
    return metrics.top_products(s.fact_sales, s.dim_product)


def payment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per payment method as recorded."""
    return metrics.payment_sales(read_table(spark, folder, "fact_sales"))


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per stored hour of day."""
    return metrics.hourly_sales(read_table(spark, folder, "fact_sales"))


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, net sales to customers on their sign-up day and to earlier sign-ups."""
    s = _star(spark, folder)
    return metrics.new_vs_returning(s.fact_sales, s.dim_customer, s.dim_date)


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, quantity and sale count per store and day."""
    return metrics.store_daily_sales(read_table(spark, folder, "fact_sales"))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per month and product category."""
    s = _star(spark, folder)
    return metrics.monthly_category_sales(s.fact_sales, s.dim_date, s.dim_product)


def region_payment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per store region and payment method."""
    s = _star(spark, folder)
    return metrics.region_payment_sales(s.fact_sales, s.dim_store)


def sales_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and sale count per part of the trading day."""
    return metrics.sales_by_day_part(read_table(spark, folder, "fact_sales"))


def weekend_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday: net sales, sale count and trading days."""
    return metrics.weekend_sales(read_table(spark, folder, "fact_sales"))


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer: first and last purchase, purchase days and net sales."""
    s = _star(spark, folder)
    return metrics.customer_sales_summary(s.fact_sales, s.dim_customer)


def sales_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, sales to known customers dated before their sign-up."""
    s = _star(spark, folder)
    return metrics.sales_before_signup(s.fact_sales, s.dim_customer, s.dim_date)


# ------------------------------------------------------------------ coverage

def store_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day and store pairs without any sale."""
    s = _star(spark, folder)
    return coverage.store_day_coverage(s.fact_sales, s.dim_date, s.dim_store)


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with no recorded sale."""
    s = _star(spark, folder)
    return coverage.stores_without_sales(s.fact_sales, s.dim_store)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers who never bought anything."""
    s = _star(spark, folder)
    return coverage.inactive_customers(s.fact_sales, s.dim_customer)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates missing from the calendar and calendar days without sales."""
    s = _star(spark, folder)
    return coverage.calendar_gaps(s.fact_sales, s.dim_date)


# ------------------------------------------------------------------ quality

QUALITY_TABLES = ["fact_sales", "dim_date", "dim_product", "dim_store", "dim_customer", "users"]


def _tables(spark: SparkSession, folder: str, names=QUALITY_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the star and accounts tables."""
    return quality.null_counts(_tables(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values outside the gender and payment-method enumerations."""
    t = _tables(spark, folder, ["fact_sales", "dim_customer"])
    return quality.domain_violations(t["fact_sales"], t["dim_customer"])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values that occur in more than one row of a table with a unique key."""
    return quality.duplicate_keys(_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose foreign keys name no dimension row, per foreign key."""
    t = _tables(spark, folder)
    return quality.orphan_references(t["fact_sales"], t)


def text_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared length, per column."""
    return quality.text_length_violations(_tables(spark, folder))


def hour_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose stored hour is outside 0..23."""
    return quality.hour_range_violations(read_table(spark, folder, "fact_sales"))


def amount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose net amount is not gross minus discount."""
    return quality.amount_consistency(read_table(spark, folder, "fact_sales"))


def max_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Largest id of each keyed table."""
    return quality.max_keys(_tables(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of all checks, written as a table for this run."""
    out = new_output_folder(spark, "quality_report")
    write_table(quality.quality_report(_tables(spark, folder)), out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ sampling

def keyed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of sales chosen by a hash of the sale id."""
    return sampling.keyed_sample(read_table(spark, folder, "fact_sales"))


def stratified_sample_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample with a keep rate per hour band."""
    return sampling.stratified_sample_by_day_part(read_table(spark, folder, "fact_sales"))


def sampled_category_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Category net sales estimated from a keyed sample of about 1%."""
    s = _star(spark, folder)
    return sampling.sampled_category_estimate(s.fact_sales, s.dim_product)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten product names, from one running sum per product."""
    s = _star(spark, folder)
    return sampling.approx_top_products(s.fact_sales, s.dim_product)


def approx_hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of net sales per hour estimated from a 5% keyed sample."""
    return sampling.approx_hourly_share(read_table(spark, folder, "fact_sales"))


def recompute_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored amounts next to amounts recomputed from catalogue prices."""
    s = _star(spark, folder)
    return sampling.recompute_sales_amounts(s.fact_sales, s.dim_product)


# ------------------------------------------------------------------ dashboard

def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment method's share of total net sales."""
    return dashboard.payment_share(payment_sales(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product category's share of total net sales."""
    return dashboard.category_share(sales_by_category(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly chart series: month labels in order with net sales."""
    return dashboard.monthly_series(monthly_sales(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly chart series: hours in order with net sales."""
    return dashboard.hourly_series(hourly_sales(spark, folder))


def top_products_series(spark: SparkSession, folder: str) -> DataFrame:
    """Top-products chart series: names in rank order with quantity sold."""
    return dashboard.top_products_series(top_products(spark, folder))


def new_returning_series(spark: SparkSession, folder: str) -> DataFrame:
    """New-versus-returning chart series: dates with two aligned value arrays."""
    return dashboard.new_returning_series(new_vs_returning(spark, folder))


def money_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net sales with display text (thousands separators, two decimals)."""
    return dashboard.money_labels(daily_sales(spark, folder))


def refresh_dashboard(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The seven metrics as one tidy table, written as the dashboard table.

    The per-key partial sums are written once to the shared folder, so the
    fact is scanned, de-duplicated and aggregated once for all seven metrics
    and a lost executor does not send the job back to the fact."""
    star = _star(spark, folder)
    out = output or new_output_folder(spark, "dashboard")
    with staged(dashboard.partial_sums_table(star.fact_sales), "dashboard-partials") as partials:
        return replace_table(dashboard.refresh_dashboard(star, partials), out)


def export_dashboard_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON array per metric, written as one text document per metric."""
    star = _star(spark, folder)
    out = new_output_folder(spark, "dashboard_json")
    with staged(dashboard.partial_sums_table(star.fact_sales), "dashboard-partials") as partials:
        (dashboard.export_dashboard_json(star, partials)
         .write.mode("errorifexists").partitionBy("metric").text(out))
    return spark.read.text(out).select("metric", F.col("value").alias("json"))


def sales_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the sales metrics as SQL views and read every view back, in the
    tidy form of the dashboard table."""
    return dashboard.tidy({name: spark.sql(f"SELECT * FROM {name}")
                           for name in dashboard.register_views(_star(spark, folder))})


def customer_cohort_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per sign-up month and sale month."""
    s = _star(spark, folder)
    return metrics.customer_cohort_sales(s.fact_sales, s.dim_customer, s.dim_date)


def compare_sales_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The last quarter's net sales against those of a year before, by
    category, product, region and payment method."""
    s = _star(spark, folder)
    return metrics.compare_sales_periods(s.fact_sales, s.dim_product, s.dim_store)


def forecast_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net sales per store for the four weeks from 4 December 2026, written
    as the forecast table.  Beside it, ``errors`` compares the method with the
    plain weekday mean over the four weeks before."""
    s, first_day = _star(spark, folder), dt.date(2026, 12, 4)
    out = new_output_folder(spark, "forecast")
    write_table(forecast.forecast_errors(s.fact_sales, s.dim_store, first_day - dt.timedelta(28)), f"{out}/errors")
    write_table(forecast.forecasts(s.fact_sales, s.dim_store, first_day).drop("plain_net_sales"), f"{out}/store_sales")
    return spark.read.parquet(f"{out}/store_sales")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy on one visit, and their lift."""
    s = _star(spark, folder)
    return baskets.products_bought_together(s.fact_sales, s.dim_product)


def predict_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each customer buys again in the four weeks from 4 December 2026,
    written as a table.  Beside it, ``errors`` compares the method with the customer's
    own share of earlier periods, over the four weeks before."""
    s = _star(spark, folder)
    out = new_output_folder(spark, "returning")
    with staged(returning.purchase_periods(s.fact_sales, s.dim_customer, dt.date(2026, 12, 4)), "purchase-periods") as periods:
        write_table(returning.return_errors(periods), f"{out}/errors")
        write_table(returning.return_chances(periods).select("customer_id", "probability"), f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


# ------------------------------------------------------------------ loading

def default_load_ts(fact: DataFrame) -> dt.datetime:
    """Load time for rows without created_at: the extract's latest created_at,
    so reruns of a load stamp the same value."""
    return fact.agg(F.max("created_at")).first()[0] or dt.datetime(1970, 1, 1)


def _write_sales_load(star: Star, load_ts, out: str) -> tuple[DataFrame, DataFrame]:
    """Replace the fact table and its quarantine in ``out``; returns both as written."""
    with staged(loading.check_sales(star, load_ts), "checked-sales") as checked:
        write_months(loading.accepted_sales(checked), f"{out}/fact_sales")
        quarantine = replace_table(loading.quarantined_sales(checked), f"{out}/fact_sales_quarantine")
    return read_months(star.fact_sales.sparkSession, f"{out}/fact_sales", FACT_SALES), quarantine.select("sales_id", "reasons")


def _stored_months(spark: SparkSession, out: str) -> Parts:
    """The fact table's folder of each month, as releases name them."""
    return {month: [place.removeprefix(f"{out}/")] for month, place in month_folders(spark, f"{out}/fact_sales").items()}


def _stored_table(spark: SparkSession, out: str, name: str) -> Parts:
    """The folder of another table, as releases name it."""
    return {"all": [current_folder(spark, f"{out}/{name}").removeprefix(f"{out}/")]}


def _load_and_publish(star: Star, load_ts, out: str) -> tuple[DataFrame, DataFrame]:
    """Load fact table and quarantine, and make both current at once."""
    spark, written = star.fact_sales.sparkSession, _write_sales_load(star, load_ts, out)
    publish(spark, out, {"fact_sales": _stored_months(spark, out),
                         "fact_sales_quarantine": _stored_table(spark, out, "fact_sales_quarantine")})
    return written


def load_warehouse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate the raw sales, write the fact table by month, and its quarantine."""
    star = _star(spark, folder)
    return _load_and_publish(star, default_load_ts(star.fact_sales), output or new_output_folder(spark, "warehouse"))[0]


def quarantine_bad_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The quarantine side of the fact load, written beside the fact table."""
    star = _star(spark, folder)
    return _load_and_publish(star, default_load_ts(star.fact_sales), output or new_output_folder(spark, "warehouse"))[1]


def reload_month(star: Star, month: dt.date, load_ts: dt.datetime, out: str) -> None:
    """Replace one month of the fact table in ``out`` with all sales of that month
    that the load accepts now; its rejected sales go to the month's own quarantine."""
    first = month.replace(day=1)
    after = (first + dt.timedelta(32)).replace(day=1)
    rows = star.fact_sales.where((F.col("date_key") >= F.lit(first)) & (F.col("date_key") < F.lit(after)))
    with staged(loading.check_sales(replace(star, fact_sales=rows), load_ts), "checked-sales") as checked:
        replace_table(loading.quarantined_sales(checked).select("sales_id", "reasons"),
                      f"{out}/fact_sales_quarantine_{first:%Y_%m}")
        write_month(loading.accepted_sales(checked), f"{out}/fact_sales", first)


def reload_sales_month(spark: SparkSession, folder: str, output: str | None = None, *,
                       month: dt.date = dt.date(2026, 12, 1),
                       load_ts: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bring late and missed sales of one month into the fact table.

    Without a table in ``output`` yet, the sales created before ``load_ts`` are
    loaded first.  Returns the whole fact table."""
    star = _star(spark, folder)
    out = output or new_output_folder(spark, "warehouse")
    _load_created_before(star, load_ts, out)
    reload_month(star, month, load_ts, out)
    publish(spark, out, parts={"fact_sales": {f"{month:%Y-%m}": _stored_months(spark, out)[f"{month:%Y-%m}"]}})
    return read_released(spark, out, "fact_sales", FACT_SALES)


def _load_created_before(star: Star, load_ts: dt.datetime, out: str) -> None:
    """Load the sales created before ``load_ts``, unless ``out`` has a fact table."""
    spark = star.fact_sales.sparkSession
    if not month_folders(spark, f"{out}/fact_sales"):
        _load_and_publish(replace(star, fact_sales=loading.split_by_cutoff(star.fact_sales, load_ts)[0]), load_ts, out)
    elif "fact_sales" not in current_release(spark, out):
        publish(spark, out, {"fact_sales": _stored_months(spark, out)})


def _write_summary(sales: DataFrame, star: Star, out: str) -> Parts:
    with staged(summary.month_sums(sales), "month-sums") as sums:
        # a month has a row per label, which one file holds well
        return write_parts(summary.summarise(sums, star).repartition("ym"), out, "sales_summary", F.col("ym"))


def refresh_sales_summary(spark: SparkSession, folder: str, output: str | None = None, *,
                          month: dt.date = dt.date(2026, 12, 1),
                          load_ts: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Reload one month of the fact table and summarise that month anew.

    The summary answers every dashboard metric (``plans.summary.views_of``).  Readers
    go over to the new month in both tables at once.  Without a summary in ``output``
    yet, the whole fact table is summarised first.  Returns the whole summary."""
    star, out, ym = _star(spark, folder), output or new_output_folder(spark, "warehouse"), f"{month:%Y-%m}"
    _load_created_before(star, load_ts, out)
    if not current_release(spark, out).get("sales_summary"):
        publish(spark, out, {"sales_summary": _write_summary(read_released(spark, out, "fact_sales", FACT_SALES), star, out)})
    reload_month(star, month, load_ts, out)
    stored = _stored_months(spark, out)[ym]
    sales = spark.read.schema(FACT_SALES).parquet(*[f"{out}/{place}" for place in stored])
    publish(spark, out, parts={"fact_sales": {ym: stored}, "sales_summary": {ym: []} | _write_summary(sales, star, out)})
    return read_released(spark, out, "sales_summary", summary.SUMMARY_COLUMNS)


def release_waiting_sales(star: Star, load_ts: dt.datetime, out: str) -> None:
    """Judge the quarantined sales of ``out`` again and add those that pass now to the
    fact table.  Accepted sales are neither read nor written.  Fact table, quarantine
    and the list of released sales change at once, so after a stop the job can run again."""
    spark, held = star.fact_sales.sparkSession, current_release(star.fact_sales.sparkSession, out)
    waiting = read_released(spark, out, "fact_sales_quarantine", WAITING)
    with staged(loading.check_sales(replace(star, fact_sales=waiting), load_ts), "judged-sales") as judged:
        passed = loading.accepted_sales(judged)
        added = write_parts(passed.sortWithinPartitions("date_key"), out, "fact_sales", F.date_format("date_key", "yyyy-MM"))
        left = replace_table(loading.quarantined_sales(judged), f"{out}/fact_sales_quarantine")
        log = write_parts(passed.select("sales_id"), out, "released_sales", F.lit("all"))
    more = lambda name, new: {part: held.get(name, {}).get(part, []) + places for part, places in new.items()}
    publish(spark, out, {"fact_sales_quarantine": _stored_table(spark, out, "fact_sales_quarantine")},
            {"fact_sales": more("fact_sales", added), "released_sales": more("released_sales", log)})


def release_quarantined_sales(spark: SparkSession, folder: str, output: str | None = None, *,
                              late_customers: str = "sign_up_date >= DATE'2026-10-01'",
                              late_products: str = "category = 'Merchandise'") -> DataFrame:
    """Let sales into the fact table whose customer or product was missing at first.

    Without a fact table in ``output`` yet, the sales are loaded while the customers
    and products of the two conditions are still unknown.  Returns every sale that was
    ever quarantined: released, or the rules it still breaks."""
    star, out = _star(spark, folder), output or new_output_folder(spark, "warehouse")
    load_ts = default_load_ts(star.fact_sales)
    if "fact_sales" not in current_release(spark, out):
        known = lambda dim, late: dim.where(~F.coalesce(F.expr(late), F.lit(False)))
        _load_and_publish(replace(star, dim_customer=known(star.dim_customer, late_customers),
                                  dim_product=known(star.dim_product, late_products)), load_ts, out)
    release_waiting_sales(star, load_ts, out)
    return read_released(spark, out, "released_sales", "sales_id bigint").select(
        "sales_id", F.lit(True).alias("released"), F.array().cast("array<string>").alias("reasons")).unionByName(
        read_released(spark, out, "fact_sales_quarantine", WAITING).select("sales_id", F.lit(False).alias("released"), "reasons"))


def reconcile_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the extract, then account for its rows per store and month:
    received, copies, accepted and rejected, as written.  The months that do not
    balance are a table of their own, ``unbalanced_months``."""
    star, out = _star(spark, folder), output or new_output_folder(spark, "reconcile")
    months = replace_table(loading.reconcile(star.fact_sales, *_load_and_publish(
        star, default_load_ts(star.fact_sales), out)), f"{out}/reconciled_months")
    replace_table(loading.unbalanced(months), f"{out}/unbalanced_months")
    return months


def append_batch(star: Star, load_ts, table: str, quarantine: str, batch: str) -> None:
    """Append the accepted rows of ``star.fact_sales`` (a raw batch) to the fact
    table at ``table``, partitioned by ``load_batch`` and month.

    Rows whose sales_id is already in another batch are skipped.  Copies of a sale
    have its date, so only the months that the batch has sales of are searched.  The
    batch's own partitions are replaced, so running the same batch again, or after a
    stop part way, leaves the table as one clean run would."""
    spark = star.fact_sales.sparkSession
    checked = loading.check_sales(star, load_ts).select(
        "*", F.lit(batch).alias("load_batch"), F.date_format("date_key", "yyyy-MM").alias("ym"))
    with staged(checked, "append-stage") as batch_rows:
        new = batch_rows
        if _exists(spark, table):
            new = new.join(sales_of_other_batches(batch_rows, table, batch), "sales_id", "left_anti")
        replace_partitions(new.where(F.size("reasons") == 0)
                           .select(*loading.FACT_COLUMNS, "load_batch", "ym")
                           .sortWithinPartitions("ym", "date_key"), table, ["load_batch", "ym"])
        replace_partitions(new.where(F.size("reasons") > 0)
                           .select("sales_id", "reasons", "load_batch"), quarantine, ["load_batch"])


def sales_of_other_batches(batch_rows: DataFrame, table: str, batch: str) -> DataFrame:
    """The sales_ids that other batches loaded in the months of ``batch_rows``; files
    of other months are not opened."""
    months = [r.ym for r in batch_rows.where(F.size("reasons") == 0).select("ym").distinct().collect()]  # of the calendar
    return read_loaded_fact(batch_rows.sparkSession, table).where(
        (F.col("load_batch") != batch) & F.col("ym").isin(months)).select("sales_id")


#: The quarantine keeps whole sales, so that they can be judged again.
WAITING = StructType(FACT_SALES.fields + [StructField("reasons", ArrayType(StringType()), True)])

LOADED_FACT = StructType(FACT_SALES.fields + [StructField("load_batch", StringType(), True), StructField("ym", StringType(), True)])


def read_loaded_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table written by ``append_batch`` (declared schema, so an
    empty table reads as empty)."""
    return spark.read.schema(LOADED_FACT).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales created before a cutoff, then append all later ones as a
    batch; the cutoff is the midpoint of the extract's created_at range."""
    star = _star(spark, folder)
    fact = star.fact_sales
    lo, hi = fact.agg(F.min("created_at"), F.max("created_at")).first()
    cutoff = lo + (hi - lo) / 2 if lo and hi else dt.datetime(1970, 1, 1)
    load_ts = default_load_ts(fact)
    existing, batch = loading.split_by_cutoff(fact, cutoff)
    out = new_output_folder(spark, "fact_append")
    table, quarantine = f"{out}/fact_sales", f"{out}/fact_sales_quarantine"
    append_batch(replace(star, fact_sales=existing), load_ts, table, quarantine, "initial")
    append_batch(replace(star, fact_sales=batch), load_ts, table, quarantine,
                 f"created_from_{cutoff:%Y%m%dT%H%M%S}")
    return read_loaded_fact(spark, table).select(*loading.FACT_COLUMNS)


def _write_dimension(checked: DataFrame, key: str, out: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Replace a dimension and its quarantine in ``out``; returns both as written."""
    with staged(checked, name) as rows:
        return (replace_table(loading.accepted(rows), f"{out}/{name}"),
                replace_table(loading.rejected(rows, key), f"{out}/{name}_quarantine"))


def load_customers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the customer dimension: copies removed, bad rows quarantined."""
    checked = loading.check_customers(read_table(spark, folder, "dim_customer"))
    return _write_dimension(checked, "customer_id", output or new_output_folder(spark, "dim_customer"), "dim_customer")[0]


def load_products(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the product dimension, quarantining rows that break its rules."""
    checked = loading.check_products(read_table(spark, folder, "dim_product"))
    return _write_dimension(checked, "product_id", output or new_output_folder(spark, "dim_product"), "dim_product")[0]


def load_stores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the store dimension, quarantining rows that break its rules."""
    checked = loading.check_stores(read_table(spark, folder, "dim_store"))
    return _write_dimension(checked, "store_id", output or new_output_folder(spark, "dim_store"), "dim_store")[0]


def build_calendar(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The calendar from the first to the last sale date, written as the
    calendar table."""
    start, end = loading.sale_date_span(read_table(spark, folder, "fact_sales"))
    calendar = loading.build_calendar(spark, start, end) if start else \
        loading.build_calendar(spark, dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    return replace_table(calendar, output or new_output_folder(spark, "dim_date"))


def rebuild_warehouse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Replace every warehouse table from the raw extracts: the calendar over the
    raw calendar's span, the three checked dimensions, and the fact checked
    against the rebuilt dimensions.  ``read_warehouse`` has the old tables until all
    new ones are written.  Returns the rows written per table."""
    raw = _star(spark, folder)
    out = output or new_output_folder(spark, "rebuild")
    first, last = raw.dim_date.agg(F.min("date_key"), F.max("date_key")).first()
    built = {"dim_date": replace_table(
        loading.build_calendar(spark, first or dt.date(1970, 1, 2), last or dt.date(1970, 1, 1)), f"{out}/dim_date")}
    for name, key, checked in [
        ("dim_product", "product_id", loading.check_products(raw.dim_product)),
        ("dim_store", "store_id", loading.check_stores(raw.dim_store)),
        ("dim_customer", "customer_id", loading.check_customers(raw.dim_customer)),
    ]:
        built[name], built[f"{name}_quarantine"] = _write_dimension(checked, key, out, name)
    star = replace(raw, **{name: table for name, table in built.items() if not name.endswith("_quarantine")})
    built["fact_sales"], built["fact_sales_quarantine"] = _write_sales_load(star, default_load_ts(raw.fact_sales), out)
    publish(spark, out, {name: _stored_table(spark, out, name) for name in built if name != "fact_sales"}
            | {"fact_sales": _stored_months(spark, out), "sales_summary": {}, "released_sales": {}})
    return reduce(DataFrame.unionByName, [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
                                          for name, table in built.items()])


def read_warehouse(spark: SparkSession, path: str) -> Star:
    """The star tables of a warehouse that ``rebuild_warehouse`` writes in ``path``,
    all of one release."""
    return Star(*(read_released(spark, path, field.name, SCHEMAS[field.name]) for field in fields(Star)))


# ------------------------------------------------------------------ accounts

def _accounts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def normalize_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up posts with e-mail and display name trimmed as the form does."""
    (signups,) = _accounts(spark, folder, "signups")
    return accounts.normalize_signups(signups)


def validate_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Every form rule each sign-up breaks."""
    (signups,) = _accounts(spark, folder, "signups")
    return accounts.validate_signups(signups)


def taken_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups whose e-mail already belongs to an account."""
    signups, users = _accounts(spark, folder, "signups", "users")
    return accounts.taken_emails(signups, users)


def first_signup_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sign-ups for free e-mails, earliest post per e-mail only."""
    signups, users = _accounts(spark, folder, "signups", "users")
    return accounts.first_signup_wins(signups, users)


def signup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per sign-up post: accepted, invalid, taken or repeated."""
    signups, users = _accounts(spark, folder, "signups", "users")
    return accounts.signup_outcomes(signups, users)


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The name shown for each account."""
    (users,) = _accounts(spark, folder, "users")
    return accounts.display_labels(users)


def resolve_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Each login attempt with the account it names, or none."""
    logins, users = _accounts(spark, folder, "logins", "users")
    return accounts.resolve_logins(logins, users)


def last_login_update(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose last login moves forward with a login batch."""
    logins, users = _accounts(spark, folder, "logins", "users")
    return accounts.last_login_update(logins, users)


def register_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Register a sign-up batch: rejected posts are kept with their reasons and
    the accepted users are appended to a new copy of the accounts table.
    Returns the appended rows."""
    signups, users = _accounts(spark, folder, "signups", "users")
    out = new_output_folder(spark, "register_signups")
    with staged(accounts.classify_signups(signups, users), "classified") as classified:
        write_table(classified.where(F.col("outcome") != "accepted").select(
            "signup_id", "submitted_at", "email", "display_name", "reasons", "taken", "outcome"),
            f"{out}/signups_rejected")
        added = accounts.new_users(
            classified.where(F.col("outcome") == "accepted")
            .select("signup_id", "submitted_at", "email", "display_name"), users)
        write_table(added, f"{out}/users_added")
    new = spark.read.parquet(f"{out}/users_added")
    write_table(users.unionByName(new), f"{out}/users")
    return new


def failed_login_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's runs of failed logins, and whether a success ended them."""
    logins, users = _accounts(spark, folder, "logins", "users")
    return accounts.failed_login_runs(logins, users)


def apply_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a login batch; unmatched attempts are reported and the updated
    accounts table is written to a new location (never over its input)."""
    logins, users = _accounts(spark, folder, "logins", "users")
    out = new_output_folder(spark, "apply_logins")
    write_table(accounts.unmatched_logins(logins, users), f"{out}/logins_unmatched")
    write_table(accounts.apply_logins(users, logins), f"{out}/users")
    return spark.read.parquet(f"{out}/users")


def upsert_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accounts after one sign-up batch and one login batch, as a new table."""
    users, signups, logins = _accounts(spark, folder, "users", "signups", "logins")
    return replace_table(accounts.upsert_users(users, signups, logins),
                         output or new_output_folder(spark, "users"))


# ------------------------------------------------------------------ streams
# With ``output``, a job keeps its tables and its progress in that folder: the
# next run goes on where the last one stopped.

def _stream_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the daily sales stream over the fact table until it has caught up."""
    out = output or new_output_folder(spark, "stream_daily_sales")
    sales = stream_table(spark, folder, "fact_sales")
    _stream_to_end(sales_streams.daily_sales_stream(sales, f"{out}/result", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/result")


def stream_hourly_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the hourly sales stream over the fact table until it has caught up."""
    out = output or new_output_folder(spark, "stream_hourly_sales")
    sales = stream_table(spark, folder, "fact_sales")
    _stream_to_end(sales_streams.hourly_sales_stream(sales, f"{out}/result", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/result")


def stream_payment_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the payment sales stream over the fact table until it has caught up."""
    out = output or new_output_folder(spark, "stream_payment_sales")
    sales = stream_table(spark, folder, "fact_sales")
    _stream_to_end(sales_streams.payment_sales_stream(sales, f"{out}/result", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/result")


def stream_new_vs_returning(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the new-versus-returning stream until it has caught up."""
    out = output or new_output_folder(spark, "stream_new_vs_returning")
    sales = stream_table(spark, folder, "fact_sales")
    s = _star(spark, folder)
    _stream_to_end(sales_streams.new_vs_returning_stream(
        sales, s.dim_customer, s.dim_date, f"{out}/result", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/result")


def stream_quality_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the constraint checks over the sales stream until it has caught up."""
    out = output or new_output_folder(spark, "stream_quality_report")
    _stream_to_end(sales_streams.quality_stream(
        stream_table(spark, folder, "fact_sales"), _star(spark, folder), f"{out}/result", f"{out}/breaches",
        f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/result")


def stream_load_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the fact table from the sales stream; returns the loaded fact."""
    out = output or new_output_folder(spark, "stream_load_sales")
    sales = stream_table(spark, folder, "fact_sales")
    s = _star(spark, folder)
    # the first start's load time holds for later ones, whatever has arrived since
    if not finished_folders(spark, f"{out}/load_time"):
        replace_table(spark.createDataFrame([(default_load_ts(s.fact_sales),)], "load_ts timestamp"), f"{out}/load_time")
    _stream_to_end(sales_streams.load_sales_stream(
        sales, s, read_table_at(spark, f"{out}/load_time").first()[0], f"{out}/fact_sales",
        f"{out}/fact_sales_quarantine", f"{out}/_checkpoint"))
    return read_log(spark, f"{out}/fact_sales", sales_streams.LOADED_COLUMNS).select(*loading.FACT_COLUMNS)


def stream_last_login(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply the login stream to the accounts table, which is right after every
    micro-batch; returns the accounts."""
    out = output or new_output_folder(spark, "stream_last_login")
    users = read_table(spark, folder, "users")
    logins = stream_table(spark, folder, "logins")
    _stream_to_end(account_streams.last_login_stream(
        logins, users, f"{out}/last_login_updates", f"{out}/_checkpoint", tables=out))
    return read_released(spark, out, "users", USERS)


def stream_signups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Register the sign-up stream; returns the registered users."""
    out = output or new_output_folder(spark, "stream_signups")
    users = read_table(spark, folder, "users")
    posts = stream_table(spark, folder, "signups")
    _stream_to_end(account_streams.signups_stream(
        posts, users, f"{out}/users_added", f"{out}/signups_rejected", f"{out}/_checkpoint"))
    return read_log(spark, f"{out}/users_added", account_streams.ADDED_COLUMNS).select(*accounts.USER_COLUMNS)
