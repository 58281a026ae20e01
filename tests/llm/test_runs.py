"""Runs of repeated words against a search of every period."""

import random

import numpy as np
import pytest

from salesdeck.llm import runs


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 260))]
    for _ in range(draw.randint(0, 5)):
        if len(words) > 4:
            start = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - start) // 2))
            for i in range(start + period, draw.randint(start, len(words))):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("direct", [2, 4, 16])
def test_runs_match_a_search_of_every_period(monkeypatch, direct):
    monkeypatch.setattr(runs, "DIRECT", direct)
    draw = random.Random(direct)
    for _ in range(400):
        words, least = repetitive(draw), draw.choice([2, 12])
        hashes = np.array([hash(str(w).encode()) for w in words], np.int64).view(np.uint64)
        assert list(zip(*(x.tolist() for x in runs.word_runs(hashes, least=least)))) == every_run(words, least)


def test_texts_keep_the_first_period(spark):
    draw, rows = random.Random(5), [(None, None), (1, ""), (2, " \t\n"), (3, "no run here"), (3, "no run here"), (4, " a " * 13)]
    rows += [(i, "  ".join(f"w{w}" for w in repetitive(draw))) for i in range(5, 80)]
    rows.append((80, " ".join(f"x{i % 30_000}" for i in range(90_000))))
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, runs string, words int")
    found = runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "words", "runs", "collapsed"]
    expected = []
    for ident, text in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        own = [(0, 90_000, 30_000)] if ident == 80 else sorted(every_run(words, 12), key=lambda r: (r[0], r[2]))
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        expected.append((ident, len(words), own, " ".join(w for i, w in enumerate(words) if i not in gone)))
    order = lambda r: (r[0] is not None, r[0], r[1])
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in found.collect()), key=order) == sorted(expected, key=order)
    short = {r["doc_id"]: r for r in runs.run_digests(found).collect()}
    assert short[1]["n_runs"] == 0 and short[1]["start"] is None and short[1]["runs_sha256"] == short[1]["collapsed_sha256"]
    assert tuple(short[80])[1:6] == (1, 0, 90_000, 30_000, 3000)
    assert runs.periodic_runs(docs.limit(0)).count() == 0
