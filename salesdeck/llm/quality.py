"""Quality scores by a linear classifier on naive Bayes features.

The features are indicators of byte n-grams, each scaled by the log-ratio of its
smoothed shares in the two classes.  A linear model with hinge loss is fitted on
them by dual coordinate descent, and its margin is turned into a probability on
labelled documents that the fit leaves out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table

SAMPLE_DOCS = 12_000  # labelled documents that the model is fitted on
BUCKETS = 1 << 18
ORDERS = (2, 4)  # bytes in an n-gram
DITTO = b"\x01"


def features(text: str | None) -> np.ndarray:
    """The buckets of the n-grams that occur in ``text``, ascending.  A word like
    the one before it is written as a ditto mark, so repetition has n-grams too."""
    words = (text or "").encode().lower().split()
    words = [b"", *(DITTO if a == b else b for a, b in zip([b"", *words], words)), b""]
    folded = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint32)
    seen = np.zeros(BUCKETS, dtype=bool)
    for order in ORDERS:
        size = len(folded) - order + 1
        if size > 0:
            packed = np.full(size, order, dtype=np.uint32)
            for at in range(order):
                packed = packed * np.uint32(0x01000193) ^ folded[at:at + size]
            seen[(packed * np.uint32(0x9E3779B1)) >> np.uint32(14)] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    weights: np.ndarray  # per bucket, the naive Bayes ratios included
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum() / np.sqrt(max(1, len(buckets))))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def _ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share in good and in bad documents."""
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def _descend(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + cost * hinge losses, each class with
    equal total cost, by dual coordinate descent."""
    sign = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(good) / max(1, 2 * good.sum()), cost * len(good) / max(1, 2 * (~good).sum()))
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v for v in values])
    weights, dual, draw = np.zeros(BUCKETS), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            if norms[i]:
                slack = 1 - sign[i] * (weights[rows[i]] @ values[i])
                new = min(max(dual[i] + slack / norms[i], 0.0), limit[i])
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights * ratios


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-out margins (Newton's method)."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 10) -> QualityModel:
    """A model of documents given by their features; a fifth of them set the
    probabilities."""
    held = np.arange(len(rows)) % 5 == 0
    train = [r for r, h in zip(rows, held) if not h]
    ratios = _ratios(train, good[~held])
    model = QualityModel(_descend(train, ratios, good[~held], cost, passes).astype(np.float32))
    model.slope, model.offset = _calibrate(np.array([model.margin(r) for r, h in zip(rows, held) if h]), good[held])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                  id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A model from about ``sample_docs`` labelled documents, chosen by a hash of
    their id.  Label 1 is good, 0 is bad; rows without a label are not used.
    With fewer than two classes every text gets the share of good labels."""
    known = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("_good")).where("_good is not null")
    share = min(1.0, sample_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # the sample's size bounds what is broadcast
    found = docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select(
        F.col("_id").cast("bigint"), "_good", F.col(text_col)).mapInArrow(
        _featured, "_id bigint, _good boolean, _buckets binary").collect()
    found.sort(key=lambda r: (r["_id"] * 0x9E3779B1 % (1 << 32), r["_good"]))
    good = np.array([r["_good"] for r in found], dtype=bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), offset=float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    return fit([np.frombuffer(r["_buckets"], np.int32) for r in found], good)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = [features(t.as_py()).astype(np.int32).tobytes() for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(buckets, pa.binary())],
                                         ["_id", "_good", "_buckets"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """One row per document: ``id_col``, score, predicted.

    score (0 to 1) is the probability that the document is good, predicted is 1
    from ``threshold`` on.  Null and empty texts are scored like any other, by
    the model's offset and the features of an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        scored, "_id bigint, score double").select(
        F.col("_id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _fold(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(_fold() != 0))
    return score_quality(docs, model).select("doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")
