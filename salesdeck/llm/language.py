"""Language identification with character models.

One interpolated Kneser-Ney model of character 4-grams per language is fitted on
a bounded sample of labelled documents.  The models lie in sorted arrays of
packed character keys with a column of log-probabilities per language, so one
binary search scores a character in all languages.  The language with the lowest
cross-entropy per character wins; a text whose best cross-entropy lies far above
that of texts the models have not seen is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table

SAMPLE_DOCS = 1000  # labelled documents per language that the models are fitted on
DISCOUNT = 0.75
SHARPNESS = 100.0  # characters of evidence that the score counts at most
EVIDENCE = 50.0  # nats beyond the limit that reject a text
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """The key of each character with the three before it, 16 bits each."""
    folded = " ".join(text.lower().split())
    codes = np.frombuffer(f"   {folded}".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64) & np.uint64(0xFFFF)
    return codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]


@dataclass
class _Level:
    """Log-probabilities of the grams of one order, and what an unseen gram's
    context leaves to the next lower order."""

    keys: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


@dataclass
class LanguageModels:
    """``languages`` in the order of the models' columns; texts far above
    ``limit`` nats per character are rejected."""

    languages: list[str]
    levels: list[_Level]
    floor: float
    limit: float = np.inf

    def rejects(self, cost: float, text: str) -> bool:
        """Whether ``cost``, the text's lowest cross-entropy, is too high for any
        of the languages; a short text says too little to be rejected."""
        return (cost - self.limit) * len(text) > EVIDENCE

    def cross_entropies(self, text: str) -> np.ndarray:
        """Nats per character in each language."""
        keys, times = np.unique(grams(text), return_counts=True)
        total = np.zeros(len(self.languages))
        carried = np.zeros((len(keys), len(self.languages)))
        for depth, level in enumerate(self.levels):
            at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
            hit = level.keys[at] == keys
            total += times[hit] @ (carried[hit] + level.logs[at[hit]])
            keys, times, carried = keys[~hit], times[~hit], carried[~hit]
            if not len(keys):
                break
            context = keys >> np.uint64(16)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            carried = carried + np.where((level.contexts[at] == context)[:, None], level.weights[at], 0.0)
            keys = keys & np.uint64((1 << 16 * (3 - depth)) - 1)
        total += times @ (carried + self.floor) if len(keys) else 0
        return -total / max(1, len(grams(text)))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's 4-gram keys (ascending) and counts."""
    languages = sorted(counts)
    alphabet = len(np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in counts.values()])))
    floor = -np.log(alphabet + 1.0)
    by_order = []
    tables = dict(counts)
    for depth in range(4):
        by_order.append(tables)
        # below the highest order, a gram counts once for each character seen before it
        tables = {name: np.unique(k & np.uint64((1 << 16 * (3 - depth)) - 1), return_counts=True)
                  for name, (k, _) in tables.items()}
    levels: list[_Level] = []
    for depth in reversed(range(4)):
        tables = by_order[depth]
        keys = np.unique(np.concatenate([k for k, _ in tables.values()]))
        contexts = np.unique(keys >> np.uint64(16))
        logs, weights = np.empty((len(keys), len(languages))), np.empty((len(contexts), len(languages)))
        lower = keys & np.uint64((1 << 16 * (3 - depth)) - 1)
        for j, name in enumerate(languages):
            k, n = tables[name]
            own, start = np.unique(k >> np.uint64(16), return_index=True)
            sums = np.add.reduceat(n.astype(float), start)
            kinds = np.diff(np.append(start, len(k)))
            left = _lookup(own, DISCOUNT * kinds / sums, contexts, 1.0)
            below = np.exp(_lookup(levels[0].keys, levels[0].logs[:, j], lower, floor)) if levels else np.exp(floor)
            context = keys >> np.uint64(16)
            seen = np.maximum(_lookup(k, n.astype(float), keys, 0.0) - DISCOUNT, 0) / _lookup(own, sums, context, 1.0)
            logs[:, j] = np.log(seen + _lookup(contexts, left, context, 1.0) * below)
            weights[:, j] = np.log(left)
        levels.insert(0, _Level(keys, logs, contexts, weights))
    return LanguageModels(languages, levels, floor)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, gram, count) of each batch of labelled texts."""
    for batch in batches:
        names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for name in set(names):
            keys, times = np.unique(np.concatenate([grams(t) for n, t in zip(names, texts) if n == name]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(times)], ["_lang", "_gram", "_n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Fit models on about ``sample_docs`` documents of each language, chosen by
    a hash of their id, and set the limit of rejection on a tenth of them that
    the counts leave out: half above what all but a hundredth of their characters
    cost.  Rows without text or language are not used; without any, the models know
    no language, and they reject none where no document could be left out."""
    rows = labelled.select(F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text"),
                           F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)).alias("_draw")).where("_lang is not null")
    sizes = dict(rows.groupBy("_lang").count().collect())  # a row per language
    if not sizes:
        return LanguageModels([], [], 0.0)
    share = F.lit(0)
    for name, n in sizes.items():
        share = F.when(F.col("_lang") == name, int(min(1.0, sample_docs / n) * (1 << 30))).otherwise(share)
    sample = rows.where((F.col("_draw") < share) & F.col("_text").rlike(r"\p{L}"))
    held = F.col("_draw") % 10 == 0
    found = (sample.where(~held).select("_lang", "_text").mapInArrow(_counted, "_lang string, _gram bigint, _n bigint")
             .groupBy("_lang", "_gram").agg(F.sum("_n").alias("_n")).toPandas())  # grams of the bounded sample
    counts = {}
    for name, part in found.groupby("_lang"):
        keys = part["_gram"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        counts[name] = keys[order], part["_n"].to_numpy()[order]
    if not counts:
        return LanguageModels([], [], 0.0)
    models = fit(counts)
    unseen = _scored(sample.where(held), models, "_text", F.length("_text").alias("_size")).select("_nats", "_size").collect()
    if unseen:
        nats, sizes = np.array(sorted(unseen)).T
        models.limit = 1.5 * float(nats[np.searchsorted(np.cumsum(sizes), 0.99 * sizes.sum())])
    return models


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _predict(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores, nats, rejected = [], [], [], []
        for text in batch.column(0):
            text = text.as_py()
            if not _has_letter(text):
                names.append(UNKNOWN), scores.append(0.0), nats.append(None), rejected.append(True)
                continue
            if not models.languages:
                names.append(UNKNOWN), scores.append(0.0), nats.append(None), rejected.append(False)
                continue
            costs = models.cross_entropies(text)
            best = int(costs.argmin())
            names.append(models.languages[best])
            scores.append(float(1 / np.exp((costs[best] - costs) * min(len(text), SHARPNESS)).sum()))
            nats.append(float(costs[best]))
            rejected.append(models.rejects(costs[best], text))
        rest = batch.columns[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(nats, pa.float64()),
             pa.array(rejected, pa.bool_()), *rest],
            ["_pred", "_score", "_nats", "_rejected", *batch.schema.names[1:]])


def _scored(rows: DataFrame, models: LanguageModels, text: Column | str, *carry: Column) -> DataFrame:
    """_pred, _score, _nats, _rejected and the ``carry`` columns of each row."""
    sent = rows.sparkSession.sparkContext.broadcast(models)  # from a bounded sample
    taken = rows.select(F.col(text).alias("_text") if isinstance(text, str) else text, *carry)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in taken.schema.fields[1:])
    return taken.mapInArrow(lambda batches: _predict(batches, sent.value),
                            "_pred string, _score double, _nats double, _rejected boolean" + (f", {kept}" if kept else ""))


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, lang_pred, score, rejected.

    lang_pred is a learned language, or ``und`` where the text is null or has no
    letter; score (0 to 1) is how clearly the language beats the others.
    ``rejected`` marks texts without a letter and texts unlike every language;
    where no language was learned, texts with letters are ``und`` but not rejected.
    Ties go to the first language in alphabetical order."""
    found = _scored(docs, models, text_col, F.col(id_col).alias("_id"))
    return found.select(F.col("_id").alias(id_col), F.col("_pred").alias("lang_pred"), F.col("_score").alias("score"),
                        F.col("_rejected").alias("rejected"))


def _recognised(batches: Iterator[pa.RecordBatch], models: Broadcast, column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for text in batch.column(column):
            text = text.as_py()
            keep.append(_has_letter(text) and not (
                models.value.languages and models.value.rejects(models.value.cross_entropies(text).min(), text)))
        yield batch.filter(pa.array(keep, pa.bool_()))


def in_known_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``identify_languages``
    does not reject."""
    sent, column = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index(text_col)
    return docs.mapInArrow(lambda batches: _recognised(batches, sent, column), docs.schema)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    models = learn_languages(docs.where(_fold(3) != 1))
    return identify_languages(docs, models).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
