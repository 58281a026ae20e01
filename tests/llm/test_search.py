"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from salesdeck.llm import search

SCHEMA = "doc_id bigint, text string, item_id bigint, score string, rank int"
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return _TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_score(docs, item_text, k):
    counts = [(i, Counter(split(t))) for i, t in docs]
    with_terms, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scored = []
    for ident, own in counts:
        score = 0
        for term in {*split(item_text)}:
            holders = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders + 1)))
            if own[term]:
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * (50 + 50 * own.total() * with_terms // length)))
        if score > 0:
            scored.append((-score, ident is None, ident))
    return [(rank, ident, -score) for rank, (score, _, ident) in enumerate(sorted(scored)[:k], 1)]


@pytest.mark.parametrize("parts", [1, 12])
def test_ranks_match_scoring_every_document(spark, parts):
    draw = random.Random(parts)
    # few frequent and many rare words, so that searches stop taking in documents early
    word = lambda: f"W{int(draw.paretovariate(0.6)) % 90}é"
    docs = [(i, " ".join(word() for _ in range(draw.randint(1, 30)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "--"), (None, "w1é w50É"), (5, docs[5][1]), (6, docs[5][1]), (403, "w3é, " * 9000)]
    items = [(i, " ".join(word() for _ in range(draw.randint(1, 12)))) for i in range(12)]
    table = spark.createDataFrame([(i, t, 9, "clash", 0) for i, t in docs], SCHEMA).repartition(parts)
    asked = spark.createDataFrame([*items, (12, None), (13, "unknown"), (0, items[0][1].lower())], "item_id bigint, text string")
    found = {}
    for r in search.ranked_documents(table, asked, k=7).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    assert found.keys() <= {i for i, _ in items}
    for ident, text in items:
        assert sorted(found.get(ident, [])) == every_score(docs, text, 7)


def test_blocks_of_searches_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common word{i}") for i in range(20)], "doc_id bigint, text string")
    asked = spark.createDataFrame([(i, f"word{i} common") for i in range(20)], "item_id bigint, text string")
    monkeypatch.setattr(search, "BLOCK_CHARS", 100)
    best = {r["item_id"]: r["doc_id"] for r in search.ranked_documents(docs, asked, k=3).where("rank = 1").collect()}
    assert best == {i: i for i in range(20)}
    assert search.ranked_documents(docs.limit(0), asked).count() == 0 and search.ranked_documents(docs, asked.limit(0)).count() == 0
