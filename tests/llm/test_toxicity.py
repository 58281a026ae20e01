"""The label model on made-up votes, and toxicity scores on held-out labels."""

import random

import duckdb
import numpy as np
import pytest

from salesdeck.llm import toxicity, votes


def test_label_model_finds_the_class_behind_dependent_votes():
    # three honest voters, and a bad one that three others copy most of the time
    draw, rows, truth = random.Random(1), [], []
    for _ in range(20_000):
        toxic = draw.random() < 0.2
        right = lambda chance: votes.YES if toxic == (draw.random() < chance) else votes.NO
        honest, bad = [right(0.9) for _ in range(3)], right(0.6)
        copies = [bad if draw.random() < 0.95 else right(0.6) for _ in range(3)]
        rows.append("".join(votes.NOTHING if draw.random() < 0.2 else vote for vote in [*honest, bad, *copies]) + votes.NOTHING)
        truth.append(toxic)
    kinds, place, counts = np.unique(rows, return_inverse=True, return_counts=True)
    labelled = [r[:-1] + (votes.YES if t else votes.NO) for r, t in zip(rows[:300], truth)]
    more, n = np.unique(labelled, return_counts=True)
    model = votes.fit_label_model([*kinds, *more], np.concatenate([counts, n]).astype(float))
    assert min(model.alone[1, :3, 1]) > max(model.alone[1, 3:, 1]) and max(model.alone[0, :3, 1]) < min(model.alone[0, 3:, 1])
    assert sum(v > 2 and p > 2 for v, p in model.parents.items()) == 3
    found = model.probability(list(kinds))[place] > 0.5
    majority = np.array([r.count(votes.YES) > r.count(votes.NO) for r in rows])
    assert (found == truth).mean() > 0.9 and (majority == truth).mean() < 0.75


def test_classifier_reaches_the_minimum():
    draw = np.random.default_rng(2)
    texts = [([0, 1], [float(a), float(b)], 1.0, float(a + draw.normal() > b)) for a, b in draw.random((400, 2))]
    model = toxicity.fit_classifier(["a", "b"], texts, penalty=1.0)
    x = np.array([[*v, 1.0, 0.1] for _, v, *_ in texts])
    point = np.array([model.weights["a"], model.weights["b"], model.offset, model.slope * 10])
    error = 1 / (1 + np.exp(-x @ point)) - np.array([y for *_, y in texts])
    assert np.abs(x.T @ error + point).max() < 0.05


def test_toxicity_on_held_out_labels(spark, sf01):
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(spark, sf01).collect()}
    labels = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{sf01}/labels.parquet'").fetchall())
    held = [i for i in labels if i in found and found[i]["held_out"]]
    assert len(found) == 10_000 and all(0 <= r["score"] <= 1 for r in found.values())
    assert sum(found[i]["predicted"] for i in held if labels[i]) > 0.9 * sum(labels[i] for i in held)
    assert sum(found[i]["predicted"] for i in held if not labels[i]) < 0.01 * len(held)


@pytest.mark.parametrize("labelled", [True, False])
def test_words_on_no_list_and_odd_rows(spark, labelled):
    draw = random.Random(3)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):  # "zork" is made up: it occurs in abusive texts only
        words = draw.choices(plain, k=60)
        if i % 4 == 0:
            words[::15] = ["idiot", "zork", "worthless", "zork"]
        rows.append((i, " ".join(words), "clash", i))
    rows += [(600, " ".join(["zork", *plain[:20], "zork"] * 3), None, 0), (601, None, None, 0), (602, "", None, 0), (None, "plain", None, 0),
             (603, "wordaa " * 40_000, None, 0), (5, rows[5][1], None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, _votes int")
    known = [(i, int(i % 4 == 0)) for i in range(0, 600, 2)] if labelled else []
    labels = spark.createDataFrame([*known, (3, None), (5, 0), (5, 1), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    found = {r["doc_id"]: r["predicted"] for r in scored.collect()}
    assert scored.count() == len(rows) and all(found[i] == (i % 4 == 0) for i in range(600))
    assert found[600] == labelled and not any(found[i] for i in (601, 602, 603, None))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs, model).first()["predicted"] == 0 and toxicity.score_toxicity(docs.limit(0), model).count() == 0
