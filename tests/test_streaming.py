"""Streams over table folders split into ordered files: results after the
whole stream equal the batch jobs, also across a stop and restart and a
replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.plans import accounts, loading, metrics, quality
from salesdeck.sources.tables import read_star, read_table
from salesdeck.streaming import accounts as account_streams
from salesdeck.streaming import sales as sales_streams
from salesdeck.streaming.source import read_latest, read_log, stream_table

LOAD_TS = dt.datetime(2030, 1, 1)


def split_table(src_folder: str, name: str, parts: int, dest: str, replay_late: bool = True) -> list[Path]:
    """Write ``name`` as ``parts`` files in stored row order under
    ``dest/<name>.parquet/`` with increasing modification times; the last
    file also repeats a few rows of the first (a late replay)."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    folder = Path(dest) / f"{name}.parquet"
    folder.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if replay_late and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 25)])
        path = folder / f"part-{i:05d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def _staged(dest: str, files: list[Path], upto: int) -> None:
    """Keep only the first ``upto`` files visible (the rest wait aside)."""
    for i, f in enumerate(files):
        aside = Path(dest) / "waiting" / f.name
        aside.parent.mkdir(exist_ok=True)
        if i >= upto and f.exists():
            f.rename(aside)
        elif i < upto and aside.exists():
            aside.rename(f)
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))


def forget_last_commit(checkpoint: str) -> None:
    """Drop the commit marker of the last micro-batch (and its checksum), as
    if the query had stopped before committing it; a restart replays it."""
    commits = Path(checkpoint, "commits")
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if (commits / name).exists():
            (commits / name).unlink()


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def split_sales(sf001):
    dest = tempfile.mkdtemp(prefix="stream-")
    files = split_table(sf001, "fact_sales", 5, dest)
    return dest, files


def test_daily_sales_stream_restart_and_replay(spark, sf001, split_sales):
    dest, files = split_sales
    out = tempfile.mkdtemp(prefix="stream-out-")
    result, ckpt = f"{out}/result", f"{out}/ckpt"
    _staged(dest, files, 2)
    _run(sales_streams.daily_sales_stream(stream_table(spark, dest, "fact_sales", 1), result, ckpt))
    _staged(dest, files, 5)
    # forget that the last micro-batch committed: the restart replays it
    forget_last_commit(ckpt)
    _run(sales_streams.daily_sales_stream(stream_table(spark, dest, "fact_sales", 1), result, ckpt))
    want = _sorted(metrics.daily_sales(read_table(spark, sf001, "fact_sales")))
    assert _sorted(read_latest(spark, result)) == want


@pytest.mark.parametrize("kind", ["hourly", "payment", "new_vs_returning"])
def test_metric_streams_equal_batch_across_restart(spark, sf001, split_sales, kind):
    dest, files = split_sales
    out = tempfile.mkdtemp(prefix="stream-out-")
    star = read_star(spark, sf001)

    def start():
        src = stream_table(spark, dest, "fact_sales", 1)
        if kind == "hourly":
            return sales_streams.hourly_sales_stream(src, f"{out}/r", f"{out}/c")
        if kind == "payment":
            return sales_streams.payment_sales_stream(src, f"{out}/r", f"{out}/c")
        return sales_streams.new_vs_returning_stream(src, star.dim_customer, star.dim_date,
                                                     f"{out}/r", f"{out}/c")

    _staged(dest, files, 3)
    _run(start())
    _staged(dest, files, 5)
    forget_last_commit(f"{out}/c")
    _run(start())
    if kind == "hourly":
        want = metrics.hourly_sales(star.fact_sales)
    elif kind == "payment":
        want = metrics.payment_sales(star.fact_sales)
    else:
        want = metrics.new_vs_returning(star.fact_sales, star.dim_customer, star.dim_date)
    assert _sorted(read_latest(spark, f"{out}/r")) == _sorted(want)


def test_load_stream_writes_each_sale_once(spark, sf001, split_sales):
    dest, files = split_sales
    out = tempfile.mkdtemp(prefix="stream-out-")
    star = read_star(spark, sf001)
    fact, quarantine, ckpt = f"{out}/fact", f"{out}/quarantine", f"{out}/ckpt"
    _staged(dest, files, 3)
    _run(sales_streams.load_sales_stream(stream_table(spark, dest, "fact_sales", 1), star, LOAD_TS,
                                         fact, quarantine, ckpt))
    _staged(dest, files, 5)
    forget_last_commit(ckpt)
    _run(sales_streams.load_sales_stream(stream_table(spark, dest, "fact_sales", 1), star, LOAD_TS,
                                         fact, quarantine, ckpt))
    loaded = read_log(spark, fact, sales_streams.LOADED_COLUMNS).select(*loading.FACT_COLUMNS)
    assert _sorted(loaded) == _sorted(loading.load_warehouse(star, LOAD_TS))
    q = read_log(spark, quarantine, sales_streams.QUARANTINE_COLUMNS).select("sales_id", "reasons")
    assert _sorted(q) == _sorted(loading.quarantine_bad_sales(star, LOAD_TS))


def test_last_login_stream_equals_batch(spark, sf001):
    dest = tempfile.mkdtemp(prefix="stream-")
    files = split_table(sf001, "logins", 4, dest)
    out = tempfile.mkdtemp(prefix="stream-out-")
    users = read_table(spark, sf001, "users")
    _staged(dest, files, 2)
    _run(account_streams.last_login_stream(stream_table(spark, dest, "logins", 1), users,
                                           f"{out}/u", f"{out}/c"))
    _staged(dest, files, 4)
    forget_last_commit(f"{out}/c")
    _run(account_streams.last_login_stream(stream_table(spark, dest, "logins", 1), users,
                                           f"{out}/u", f"{out}/c"))
    got = account_streams.accounts_after_logins(users, read_log(spark, f"{out}/u", account_streams.LOGIN_COLUMNS))
    want = accounts.apply_logins(users, read_table(spark, sf001, "logins"))
    assert _sorted(got) == _sorted(want)


def registered_in_stored_order(spark, folder, users):
    """The users a sign-up table adds when posts count in stored row order."""
    rows, seen = [], set()
    for place, row in enumerate(pq.read_table(f"{folder}/signups.parquet").to_pylist()):
        if row["signup_id"] not in seen:
            seen.add(row["signup_id"])
            rows.append((row["signup_id"], row["submitted_at"], row["email"], row["display_name"], place))
    posts = spark.createDataFrame(
        rows, "signup_id bigint, submitted_at timestamp_ntz, email string, display_name string, arrival bigint")
    won = accounts.classify_signups(posts, users, account_streams.ARRIVAL).where("outcome = 'accepted'")
    return accounts.new_users(won, users, account_streams.ARRIVAL)


def test_signup_job_follows_stored_order(spark, odd):
    users = read_table(spark, odd, "users")
    assert _sorted(jobs.stream_signups(spark, odd)) == _sorted(registered_in_stored_order(spark, odd, users))


def test_streams_go_on_after_a_batch_without_results(spark, sf001):
    """The first file holds made-up rows that are all rejected or unmatched."""
    dest, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    changes = {"signups": ("signup_id", {"email": "no address"}), "logins": ("login_id", {"email": "nobody@nowhere.example"}),
               "fact_sales": ("sales_id", {"store_id": -1})}
    for name, (key, values) in changes.items():
        table = read_table(spark, sf001, name)
        bad = table.limit(20).withColumn(key, -table[key] - 1)
        for column, value in values.items():
            bad = bad.withColumn(column, F.lit(value).cast(table.schema[column].dataType))
        for part, rows in enumerate((bad, table)):
            path = f"{dest}/{name}.parquet/part-{part}.parquet"
            Path(path).parent.mkdir(exist_ok=True)
            pq.write_table(rows.toArrow(), path)
            os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))
    users, star = read_table(spark, sf001, "users"), read_star(spark, sf001)
    _run(account_streams.signups_stream(stream_table(spark, dest, "signups", 1), users, f"{out}/a", f"{out}/r", f"{out}/c"))
    added = read_log(spark, f"{out}/a", account_streams.ADDED_COLUMNS).select(*accounts.USER_COLUMNS)
    assert _sorted(added) == _sorted(registered_in_stored_order(spark, sf001, users))
    _run(account_streams.last_login_stream(stream_table(spark, dest, "logins", 1), users, f"{out}/u", f"{out}/c2"))
    moved = read_log(spark, f"{out}/u", account_streams.LOGIN_COLUMNS)
    assert _sorted(account_streams.accounts_after_logins(users, moved)) == _sorted(
        accounts.apply_logins(users, read_table(spark, sf001, "logins")))
    _run(sales_streams.load_sales_stream(stream_table(spark, dest, "fact_sales", 1), star, LOAD_TS, f"{out}/f", f"{out}/q", f"{out}/c3"))
    loaded = read_log(spark, f"{out}/f", sales_streams.LOADED_COLUMNS)
    assert loaded.count() == loading.load_warehouse(star, LOAD_TS).count()


def test_signup_stream_first_post_wins_across_batches(spark, sf001):
    dest = tempfile.mkdtemp(prefix="stream-")
    files = split_table(sf001, "signups", 3, dest)
    out = tempfile.mkdtemp(prefix="stream-out-")
    users = read_table(spark, sf001, "users")

    def start():
        return account_streams.signups_stream(stream_table(spark, dest, "signups", 1), users,
                                              f"{out}/added", f"{out}/rejected", f"{out}/c")

    _staged(dest, files, 2)
    _run(start())
    _staged(dest, files, 3)
    forget_last_commit(f"{out}/c")
    _run(start())
    added = _sorted(read_log(spark, f"{out}/added", account_streams.ADDED_COLUMNS).select(*accounts.USER_COLUMNS))
    assert added == _sorted(registered_in_stored_order(spark, sf001, users))
    ids = [r[0] for r in added]
    base = users.agg({"id": "max"}).first()[0]
    assert sorted(ids) == list(range(base + 1, base + 1 + len(ids)))


def test_signups_are_judged_without_the_logs_of_earlier_batches(spark, sf001):
    """Posts made up for the test; the users logged by the first micro-batch are moved away
    before the second, which must still know their e-mails."""
    dest, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    users = read_table(spark, sf001, "users")
    Path(f"{dest}/signups.parquet").mkdir()

    def post(part, rows):
        table = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), email, name) for i, email, name in rows],
                                      read_table(spark, sf001, "signups").schema)
        pq.write_table(table.toArrow(), f"{dest}/signups.parquet/part-{part}.parquet")
        _run(account_streams.signups_stream(stream_table(spark, dest, "signups", 1), users, f"{out}/a{part}", f"{out}/r", f"{out}/c"))

    post(0, [(1, "new@example.com", "A"), (2, " NEW@example.com", "B"), (3, "", "C"), (4, "", "D")])
    base = users.agg({"id": "max"}).first()[0]
    assert [r.id for r in spark.read.parquet(f"{out}/a0").collect()] == [base + 1]
    Path(f"{out}/a0_last_id").rename(f"{out}/a1_last_id")
    post(1, [(1, "new@example.com", "A"), (5, "New@Example.com", "E"), (6, "other@example.com", "F"), (3, "", "C")])
    assert [(r.id, r.signup_id) for r in spark.read.parquet(f"{out}/a1").collect()] == [(base + 2, 6)]
    rejected = {(r.signup_id, r.outcome, r.batch_id) for r in spark.read.parquet(f"{out}/r").collect()}
    assert rejected == {(2, "repeated", 0), (3, "invalid", 0), (4, "invalid", 0), (5, "taken", 1)}


def test_quality_stream_equals_the_report(spark, sf001, odd):
    for source in (sf001, odd):
        dest, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
        files, star = split_table(source, "fact_sales", 3, dest), read_star(spark, source)

        def start():
            return sales_streams.quality_stream(stream_table(spark, dest, "fact_sales", 1), star,
                                                f"{out}/result", f"{out}/log", f"{out}/c")

        _staged(dest, files, 2)
        _run(start())
        _staged(dest, files, 3)
        forget_last_commit(f"{out}/c")
        _run(start())
        tables = {name: getattr(star, name) for name in ("dim_date", "dim_product", "dim_store", "dim_customer")}
        tables |= {"fact_sales": read_table(spark, dest, "fact_sales"), "users": read_table(spark, source, "users")}
        assert _sorted(read_latest(spark, f"{out}/result")) == _sorted(
            quality.quality_report(tables).where("table_name = 'fact_sales'"))


def test_stream_jobs_run_on_single_file_tables(spark, sf001):
    got = _sorted(jobs.stream_hourly_sales(spark, sf001))
    assert got == _sorted(metrics.hourly_sales(read_table(spark, sf001, "fact_sales")))
