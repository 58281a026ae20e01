"""Brute-force versions of the jobs in plain pandas/Python, used as the
expected results for jobs that SQL cannot state (collation grouping, account
rules)."""

from __future__ import annotations

import decimal
import re

import pandas as pd

from salesdeck.functions.text import EMAIL_PATTERN, FORM_TRIM_CHARS, fold_text


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def sales_once(folder: str) -> pd.DataFrame:
    fact = load(folder, "fact_sales")
    return fact.drop_duplicates(subset=["sales_id"])


def dsum(values) -> decimal.Decimal | None:
    vals = [v for v in values if v is not None and not (isinstance(v, float) and pd.isna(v))]
    return sum(vals, decimal.Decimal("0.00")) if vals else None


def collation_groups(rows: list[tuple], label_index: int, value_indexes: list[int],
                     key_indexes: list[int] = ()) -> set[tuple]:
    """Group rows by (keys, folded label); show min label; sum values."""
    groups: dict = {}
    for r in rows:
        label = r[label_index]
        k = tuple(r[i] for i in key_indexes) + (fold_text(label) if label is not None else None,)
        g = groups.setdefault(k, {"labels": [], "values": [[] for _ in value_indexes]})
        g["labels"].append(label)
        for j, i in enumerate(value_indexes):
            g["values"][j].append(r[i])
    out = set()
    for k, g in groups.items():
        labels = [x for x in g["labels"] if x is not None]
        shown = min(labels) if labels else None
        sums = tuple(dsum(v) for v in g["values"])
        out.add(tuple(k[:-1]) + (shown,) + sums)
    return out


def form_trim(value) -> str:
    return ("" if value is None else value).strip(FORM_TRIM_CHARS)


def email_ok(email: str) -> bool:
    return re.fullmatch(EMAIL_PATTERN, email) is not None
