"""Failed logins, baskets and returning customers against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from salesdeck import jobs
from salesdeck.functions.text import fold_text
from salesdeck.plans import accounts, returning
from salesdeck.sources.tables import read_star, read_table
from tests.brute import load, sales_once


@pytest.mark.parametrize("chunk", [7, 100_000])
def test_failed_login_runs(spark, odd, monkeypatch, chunk):
    monkeypatch.setattr(accounts, "RUN_CHUNK", chunk)
    by_account = defaultdict(list)
    for r in jobs.resolve_logins(spark, odd).where("user_id is not null").collect():
        by_account[r["user_id"]].append((r["attempted_at"], r["login_id"], r["succeeded"]))
    expected = set()
    for user, attempts in by_account.items():
        run = []
        for when, ident, succeeded in [*sorted(attempts), (None, None, True)]:
            if not succeeded:
                run.append((when, ident))
            elif run:
                expected.add((run[0][1], user, run[0][0], run[-1][0], len(run), when))
                run = []
    found = [tuple(r) for r in jobs.failed_login_runs(spark, odd).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_products_bought_together(spark, odd):
    products = load(odd, "dim_product").drop_duplicates("product_id").set_index("product_id")["product_name"].to_dict()
    sales = [s for s in sales_once(odd).itertuples() if s.quantity > 0 and s.product_id in products]
    spelling = {}
    for s in sales:
        name = products[s.product_id]
        spelling[fold_text(name)] = min(name, spelling.get(fold_text(name), name))
    visits = defaultdict(set)
    for s in sales:
        visits[s.customer_id, s.store_id, s.date_key].add(spelling[fold_text(products[s.product_id])])
    alone, both = Counter(n for v in visits.values() for n in v), Counter(p for v in visits.values() for p in combinations(sorted(v), 2))
    expected = {(a, b, n, alone[a], alone[b], n * len(visits) / (alone[a] * alone[b])) for (a, b), n in both.items()}
    assert {tuple(r) for r in jobs.products_bought_together(spark, odd).collect()} == expected


def test_returning_customers(spark, sf001):
    first = dt.date(2026, 12, 4)
    found = {r["customer_id"]: r["probability"] for r in jobs.predict_returning_customers(spark, sf001).collect()}
    known = set(load(sf001, "dim_customer")["customer_id"])
    bought, came = defaultdict(set), set()
    for customer, day in sales_once(sf001)[["customer_id", "date_key"]].itertuples(index=False):
        if day < first:
            bought[customer].add((first - dt.timedelta(1) - day).days // 28)
        elif day < first + dt.timedelta(28):
            came.add(customer)
    assert found.keys() == bought.keys() & known and all(0 <= p <= 1 for p in found.values())
    error = lambda chance: sum((chance(c) - (c in came)) ** 2 for c in found) / len(found)
    assert error(found.get) < error(lambda c: len(bought[c] & set(range(12))) / 12)
    star = read_star(spark, sf001)
    errors = returning.return_errors(returning.purchase_periods(star.fact_sales, read_table(spark, sf001, "dim_customer"), first)).first()
    assert errors["error"] < errors["plain_error"]
