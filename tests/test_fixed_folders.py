"""Jobs that replace a table in a fixed folder, and streams that go on there."""

import datetime as dt
import tempfile
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.__main__ import job_names
from salesdeck.plans import loading
from salesdeck.sources.months import month_folders, read_months, write_month, write_months
from salesdeck.sources.sinks import read_table_at, replace_table
from salesdeck.sources.tables import FACT_SALES, read_star, read_table
from tests.conftest import data_dir
from tests.test_streaming import _sorted, _staged, split_table


def test_a_second_run_replaces_the_table(spark, sf001, odd):
    path = f"{tempfile.mkdtemp(prefix='tables-')}/calendar"
    jobs.build_calendar(spark, sf001, path)
    second = jobs.build_calendar(spark, odd, path)
    assert _sorted(read_table_at(spark, path)) == _sorted(second) == _sorted(jobs.build_calendar(spark, odd))


def test_a_table_can_be_replaced_from_itself(spark):
    path = f"{tempfile.mkdtemp(prefix='tables-')}/numbers"
    for _ in range(2):
        replace_table(spark.range(3), path)
        table = replace_table(read_table_at(spark, path).withColumn("id", F.col("id") + 1), path)
    assert _sorted(table) == [(1,), (2,), (3,)]


def test_a_stream_job_goes_on_in_its_folder(spark, sf001):
    folder, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="tables-")
    files = split_table(sf001, "fact_sales", 3, folder)
    _staged(folder, files, 1)
    first = jobs.stream_hourly_sales(spark, folder, out).agg(F.sum("net_sales")).first()[0]
    _staged(folder, files, 3)
    assert first < jobs.stream_hourly_sales(spark, folder, out).agg(F.sum("net_sales")).first()[0]
    assert _sorted(jobs.stream_hourly_sales(spark, folder, out)) == _sorted(jobs.hourly_sales(spark, sf001))


def test_the_command_line_offers_every_job():
    assert {"daily_sales", "refresh_dashboard", "stream_signups", "reconcile_load"} <= set(job_names())


def test_a_restarted_load_keeps_its_load_time(spark):
    src, out = f"{data_dir()}/sf0.001", tempfile.mkdtemp(prefix="tables-")
    folder = tempfile.mkdtemp(prefix="stream-")
    for name in ("dim_date", "dim_product", "dim_store", "dim_customer"):
        Path(f"{folder}/{name}.parquet").symlink_to(f"{src}/{name}.parquet")
    files = split_table(src, "fact_sales", 2, folder)
    _staged(folder, files, 1)
    first = jobs.default_load_ts(read_table(spark, folder, "fact_sales"))
    jobs.stream_load_sales(spark, folder, out)
    _staged(folder, files, 2)
    assert jobs.default_load_ts(read_table(spark, folder, "fact_sales")) > first
    loaded = jobs.stream_load_sales(spark, folder, out)
    assert _sorted(loaded) == _sorted(loading.load_warehouse(read_star(spark, src), first))


def test_months_that_do_not_balance_are_listed(spark):
    src, out = f"{data_dir()}/sf0.001", tempfile.mkdtemp(prefix="tables-")
    months = jobs.reconcile_load(spark, src, out)
    assert months.count() and read_table_at(spark, f"{out}/unbalanced_months").count() == 0
    star = read_star(spark, src)
    lost = read_months(spark, f"{out}/fact_sales", FACT_SALES).where("sales_id % 500 <> 7")
    found = loading.unbalanced(loading.reconcile(star.fact_sales, lost, read_table_at(spark, f"{out}/fact_sales_quarantine")))
    assert 0 < found.count() < months.count()


def test_a_month_is_reloaded_alone(spark, sf001):
    star, out = read_star(spark, sf001), tempfile.mkdtemp(prefix="tables-")
    month, cutoff = dt.date(2026, 3, 1), dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    early = loading.load_warehouse(replace(star, fact_sales=loading.split_by_cutoff(star.fact_sales, cutoff)[0]), cutoff)
    full = loading.load_warehouse(star, cutoff)
    in_month = F.date_format("date_key", "yyyy-MM") == "2026-03"
    want = _sorted(early.where(~in_month).unionByName(full.where(in_month)))
    assert want != _sorted(early)
    assert _sorted(jobs.reload_sales_month(spark, sf001, out, month=month, load_ts=cutoff)) == want
    before = month_folders(spark, f"{out}/fact_sales")
    assert _sorted(jobs.reload_sales_month(spark, sf001, out, month=month, load_ts=cutoff)) == want
    after = month_folders(spark, f"{out}/fact_sales")
    assert {m for m in after if after[m] != before[m]} == {"2026-03"}


def test_a_date_filter_opens_only_its_months(spark, sf001):
    out = tempfile.mkdtemp(prefix="tables-")
    fact = jobs.load_warehouse(spark, sf001, out)
    first, last = dt.date(2026, 1, 20), dt.date(2026, 2, 10)
    some = read_months(spark, f"{out}/fact_sales", FACT_SALES, first, last)
    assert {path.split("ym=")[1][:7] for path in some.inputFiles()} == {"2026-01", "2026-02"}
    assert _sorted(some) == _sorted(fact.where(F.col("date_key").between(first, last)))


def test_a_stopped_write_is_not_read(spark):
    path = f"{tempfile.mkdtemp(prefix='tables-')}/sales"
    sales = spark.createDataFrame([(1, dt.date(2026, 1, 5)), (2, dt.date(2026, 2, 5))], "sales_id bigint, date_key date")
    write_months(sales, path)
    write_month(sales.where("sales_id = 3"), path, dt.date(2026, 2, 1))  # the month has no sales any more
    write_month(sales, path, dt.date(2026, 1, 1))
    Path(f"{path}/version=3/ym=2026-01/_SUCCESS").unlink()
    assert _sorted(read_months(spark, path, sales.schema)) == [(1, dt.date(2026, 1, 5))]
    write_months(sales.where("sales_id = 2"), path)
    assert _sorted(read_months(spark, path, sales.schema)) == [(2, dt.date(2026, 2, 5))]


def test_rebuilding_replaces_all_tables(spark, sf001, odd):
    out = tempfile.mkdtemp(prefix="tables-")
    jobs.rebuild_warehouse(spark, sf001, out)
    assert _sorted(jobs.rebuild_warehouse(spark, odd, out)) == _sorted(jobs.rebuild_warehouse(spark, odd))
    assert read_table_at(spark, f"{out}/dim_store").count() == jobs.load_stores(spark, odd).count()
