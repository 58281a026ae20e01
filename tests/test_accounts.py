"""Sign-up and login batches against a Python brute force of the form rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from salesdeck import jobs
from salesdeck.functions.text import fold_text
from salesdeck.plans import accounts
from tests.brute import email_ok, form_trim, load


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _posts(folder):
    s = load(folder, "signups").drop_duplicates(subset=["signup_id"])
    out = []
    for r in s.itertuples(index=False):
        email, name = form_trim(r.email), form_trim(r.display_name)
        reasons = []
        if not email_ok(email):
            reasons.append("email_invalid")
        if name == "":
            reasons.append("name_missing")
        if len(name) > 100:
            reasons.append("name_too_long")
        out.append(dict(signup_id=r.signup_id, submitted_at=r.submitted_at, email=email,
                        display_name=name, reasons=reasons))
    return out


def _user_keys(folder):
    users = load(folder, "users")
    keys: dict = {}
    for r in users.itertuples(index=False):
        keys.setdefault(fold_text(r.email), []).append(r.id)
    return users, keys


def _outcomes(folder):
    posts = _posts(folder)
    _, keys = _user_keys(folder)
    firsts: dict = {}
    for p in posts:
        p["taken"] = p["email"] != "" and fold_text(p["email"]) in keys
        if not p["reasons"] and not p["taken"]:
            k = fold_text(p["email"])
            cur = firsts.get(k)
            if cur is None or (p["submitted_at"], p["signup_id"]) < (cur["submitted_at"], cur["signup_id"]):
                firsts[k] = p
    winners = {p["signup_id"] for p in firsts.values()}
    for p in posts:
        p["outcome"] = ("invalid" if p["reasons"] else "taken" if p["taken"]
                        else "accepted" if p["signup_id"] in winners else "repeated")
    return posts


def test_validate_signups(spark, folder):
    got = {r.signup_id: (list(r.reasons), r.valid) for r in jobs.validate_signups(spark, folder).collect()}
    want = {p["signup_id"]: (p["reasons"], not p["reasons"]) for p in _posts(folder)}
    assert got == want


def test_taken_emails(spark, folder):
    _, keys = _user_keys(folder)
    want = {(p["signup_id"], uid) for p in _posts(folder) if p["email"] != ""
            for uid in keys.get(fold_text(p["email"]), [])}
    got = {tuple(r) for r in jobs.taken_emails(spark, folder).collect()}
    assert got == want


def test_signup_outcomes_and_first_wins(spark, folder):
    posts = _outcomes(folder)
    got = {tuple(r) for r in jobs.signup_outcomes(spark, folder).collect()}
    assert got == {(p["signup_id"], p["outcome"]) for p in posts}
    first = {r.signup_id: (r.email, r.display_name) for r in jobs.first_signup_wins(spark, folder).collect()}
    assert first == {p["signup_id"]: (p["email"], p["display_name"]) for p in posts
                     if p["outcome"] == "accepted"}
    keys = [fold_text(e) for e, _ in first.values()]
    assert len(keys) == len(set(keys))


def test_register_signups_numbers_new_ids_in_post_order(spark, folder):
    posts = sorted((p for p in _outcomes(folder) if p["outcome"] == "accepted"),
                   key=lambda p: (p["submitted_at"], p["signup_id"]))
    base = int(load(folder, "users")["id"].max())
    got = sorted((tuple(r) for r in jobs.register_signups(spark, folder).collect()), key=lambda r: r[0])
    want = [(base + i + 1, p["email"], p["display_name"], None, p["submitted_at"].to_pydatetime())
            for i, p in enumerate(posts)]
    assert got == want


def _resolved(folder):
    _, keys = _user_keys(folder)
    logins = load(folder, "logins").drop_duplicates(subset=["login_id"])
    out = {}
    for r in logins.itertuples(index=False):
        email = None if r.email is None else form_trim(r.email)
        uid = None
        if email:
            ids = keys.get(fold_text(email))
            uid = min(ids) if ids else None
        out[r.login_id] = (r.attempted_at, r.succeeded, uid)
    return out


def test_resolve_logins(spark, folder):
    got = {r.login_id: (pd.Timestamp(r.attempted_at), r.succeeded, r.user_id)
           for r in jobs.resolve_logins(spark, folder).collect()}
    assert got == _resolved(folder)


def _latest(folder):
    latest: dict = {}
    for at, ok, uid in _resolved(folder).values():
        if ok and uid is not None:
            latest[uid] = max(latest.get(uid, at), at)
    return latest


def test_last_login_update_and_apply_logins(spark, folder):
    users, _ = _user_keys(folder)
    latest = _latest(folder)
    stored = {r.id: (None if pd.isna(r.last_login) else r.last_login) for r in users.itertuples()}
    want_moves = {(uid, stored[uid], t) for uid, t in latest.items()
                  if stored[uid] is None or t > stored[uid]}
    got = {(r.id, None if r.last_login_before is None else pd.Timestamp(r.last_login_before),
            pd.Timestamp(r.last_login_after)) for r in jobs.last_login_update(spark, folder).collect()}
    assert got == want_moves
    applied = {r.id: r.last_login for r in jobs.apply_logins(spark, folder).collect()}
    assert set(applied) == set(stored)
    for uid, old in stored.items():
        new = max([t for t in (old, latest.get(uid)) if t is not None], default=None)
        assert (None if applied[uid] is None else pd.Timestamp(applied[uid])) == new


def test_upsert_users_is_idempotent(spark, sf001):
    users, signups, logins = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in
                              ("users", "signups", "logins"))
    once = accounts.upsert_users(users, signups, logins)
    first = sorted(tuple(r) for r in once.collect())
    again = accounts.upsert_users(once, signups, logins)
    assert sorted(tuple(r) for r in again.collect()) == first
    assert len(first) == users.count() + jobs.register_signups(spark, sf001).count()


def test_first_post_wins_within_a_batch(spark):
    # made-up addresses for the test
    users = spark.createDataFrame([(1, "öld@example.test", None, None, dt.datetime(2024, 1, 1))],
                                  "id bigint, email string, display_name string, "
                                  "last_login timestamp_ntz, created_at timestamp_ntz")
    t = dt.datetime(2025, 1, 1)
    posts = spark.createDataFrame([
        (1, t, " New@Example.test ", "A"), (2, t, "new@example.test", "B"),
        (3, t - dt.timedelta(1), "OLD@example.test", "C"), (4, t, "bad", "D"),
        (5, t + dt.timedelta(1), "NEW@EXAMPLE.TEST", "E"), (6, t, "n\u0301ew@example.test", "F"),
        (1, t, " New@Example.test ", "A")],
        "signup_id bigint, submitted_at timestamp_ntz, email string, display_name string")
    out = {r.signup_id: r.outcome for r in accounts.signup_outcomes(posts, users).collect()}
    assert out == {1: "accepted", 2: "repeated", 3: "taken", 4: "invalid", 5: "repeated",
                   6: "invalid"}
