"""Warehouse tables that change together, and the jobs that change them."""

import datetime as dt
import tempfile
from dataclasses import fields

import pytest
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.plans import accounts, metrics, quality, summary
from salesdeck.sources.releases import current_release, publish, read_released, write_parts
from salesdeck.sources.tables import FACT_SALES, USERS, Star, read_star, read_table
from salesdeck.streaming import accounts as account_streams
from salesdeck.streaming.source import stream_table
from tests.conftest import data_dir
from tests.test_streaming import _run, _sorted, _staged, forget_last_commit, split_table


@pytest.fixture(scope="module")
def small():
    return f"{data_dir()}/sf0.001"


def contents(star):
    return {f.name: _sorted(getattr(star, f.name)) for f in fields(Star)}


def test_a_release_names_all_tables_at_once(spark):
    path = tempfile.mkdtemp(prefix="tables-")
    numbers = spark.range(10)
    publish(spark, path, {"a": write_parts(numbers, path, "a", F.col("id") % 2), "b": write_parts(numbers, path, "b", F.lit("x"))})
    written = write_parts(numbers.where("id = 1"), path, "a", F.col("id") % 2)
    read = lambda name, *parts: sorted(r[0] for r in read_released(spark, path, name, "id bigint", *parts).collect())
    assert read("a") == list(range(10)) and read("a", ["1"]) == [1, 3, 5, 7, 9]  # not released yet
    publish(spark, path, {"b": {}}, {"a": written})
    assert read("a") == [0, 1, 2, 4, 6, 8] and read("b") == [] == read("c")


def test_a_second_writer_is_told(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="tables-")
    publish(spark, path, {"a": {}})
    monkeypatch.setattr("salesdeck.sources.releases._numbers", lambda *_: [])
    with pytest.raises(RuntimeError):
        publish(spark, path, {"a": {"all": ["elsewhere"]}})
    monkeypatch.undo()
    assert current_release(spark, path) == {"a": {}}


def test_a_stopped_rebuild_leaves_the_old_tables(spark, small, odd, monkeypatch):
    out = tempfile.mkdtemp(prefix="tables-")
    jobs.rebuild_warehouse(spark, small, out)
    old = contents(jobs.read_warehouse(spark, out))
    assert all(old.values())
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "publish", lambda *_, **__: 1 / 0)  # everything is written by then
        with pytest.raises(ZeroDivisionError):
            jobs.rebuild_warehouse(spark, odd, out)
    assert contents(jobs.read_warehouse(spark, out)) == old
    jobs.rebuild_warehouse(spark, odd, out)
    fresh = tempfile.mkdtemp(prefix="tables-")
    jobs.rebuild_warehouse(spark, odd, fresh)
    assert contents(jobs.read_warehouse(spark, out)) == contents(jobs.read_warehouse(spark, fresh)) != old


def test_accounts_are_current_after_every_micro_batch(spark, small):
    dest, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    files = split_table(small, "logins", 3, dest)
    users = read_table(spark, small, "users")
    for count in (1, 3):
        _staged(dest, files, count)
        if count == 3:
            forget_last_commit(f"{out}/c")  # the last micro-batch runs again
        _run(account_streams.last_login_stream(stream_table(spark, dest, "logins", 1), users, f"{out}/u", f"{out}/c", tables=out))
        so_far = read_table(spark, dest, "logins")
        assert _sorted(read_released(spark, out, "users", USERS)) == _sorted(accounts.apply_logins(users, so_far))


def test_summary_answers_the_dashboard_and_changes_by_month(spark, small):
    out, month = tempfile.mkdtemp(prefix="tables-"), dt.date(2026, 3, 1)
    cutoff = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    refreshed = jobs.refresh_sales_summary(spark, small, out, month=month, load_ts=cutoff)
    star, fact = read_star(spark, small), read_released(spark, out, "fact_sales", FACT_SALES)
    assert _sorted(fact) == _sorted(jobs.reload_sales_month(spark, small, month=month, load_ts=cutoff))
    assert _sorted(refreshed) == _sorted(summary.summarise(summary.month_sums(fact), star))
    totals = refreshed.where("breakdown not in ('new', 'returning')").groupBy("ym", "breakdown").agg(F.sum("net_sales"), F.sum("qty"))
    assert totals.drop("breakdown").distinct().count() == refreshed.select("ym").distinct().count()
    expected = {
        "daily_sales": metrics.daily_sales(fact), "monthly_sales": metrics.monthly_sales(fact, star.dim_date),
        "sales_by_category": metrics.sales_by_category(fact, star.dim_product), "sales_by_region": metrics.sales_by_region(fact, star.dim_store),
        "top_products": metrics.top_products(fact, star.dim_product), "payment_sales": metrics.payment_sales(fact),
        "hourly_sales": metrics.hourly_sales(fact), "new_vs_returning": metrics.new_vs_returning(fact, star.dim_customer, star.dim_date)}
    views = summary.views_of(refreshed)
    assert views.keys() == expected.keys()
    for name, view in views.items():
        assert view.columns == expected[name].columns and _sorted(view) == _sorted(expected[name]), name
    before = current_release(spark, out)["sales_summary"]
    jobs.refresh_sales_summary(spark, small, out, month=month, load_ts=cutoff)
    after = current_release(spark, out)["sales_summary"]
    assert {ym for ym in after if after[ym] != before[ym]} == {"2026-03"}


@pytest.mark.parametrize("stopped", [False, True])
def test_waiting_sales_are_released(spark, small, monkeypatch, stopped):
    out = tempfile.mkdtemp(prefix="tables-")
    if stopped:  # after the release has written its files, before readers see them
        calls, real = [], jobs.publish
        monkeypatch.setattr(jobs, "publish", lambda *a, **k: real(*a, **k) if not calls.append(1) and len(calls) != 2 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.release_quarantined_sales(spark, small, out)
    first = jobs.release_quarantined_sales(spark, small, out)
    outcome = _sorted(first)
    held = dict(_sorted(jobs.quarantine_bad_sales(spark, small)))
    assert len({r[0] for r in outcome}) == len(outcome) and any(r[1] for r in outcome)
    assert {r[0]: r[2] for r in outcome if not r[1]} == held and all(r[2] == () or r[2] == [] for r in outcome if r[1])
    fact = lambda: _sorted(read_released(spark, out, "fact_sales", FACT_SALES))
    want = _sorted(jobs.load_warehouse(spark, small))
    assert fact() == want
    assert _sorted(jobs.release_quarantined_sales(spark, small, out)) == outcome and fact() == want
