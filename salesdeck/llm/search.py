"""Documents ranked for many searches at once, by the terms they share.

Each task indexes the documents of its own part: for every term of the searches,
the documents that hold it and what it adds to their scores.  A search goes through
its terms from the rarest on.  Every document that has a term gets an accumulator,
until all terms still to come add less than the score that the k-th best document
has already: no new document can reach the best k then, and the remaining terms
only update those that still can.  The best of all parts meet at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table

BLOCK_CHARS = 4_000_000  # characters of searches that are answered in one pass
PART_HITS = 1 << 23  # matched words that one index holds
SPREAD = 64  # groups in which the parts' results of a search are merged first
#: Letters and digits of ASCII, A-Z in lower case, and all bytes of other characters; the rest separates terms.
_FOLD = bytes(b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Searches:
    """A block of searches; their terms are numbered from 1."""

    numbers: dict[bytes, int]
    items: list[tuple[int | None, np.ndarray]]  # id and term numbers
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # by term number
    documents: int = 0  # that have a term at all
    length: int = 0  # terms in all documents


def _blocks(searches: DataFrame, item_col: str, text_col: str) -> Iterator[Searches]:
    """All searches, so many at a time that their text is bounded."""
    rows = searches.select(F.col(item_col).cast("bigint").alias("_item"), F.col(text_col).alias("_text")).where("_text is not null")
    blocks = 1 + (rows.agg(F.sum(F.length("_text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        numbers, items = {}, {}
        for item, text in rows.where(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block).collect():
            items.setdefault(item, set()).update(numbers.setdefault(t, len(numbers) + 1) for t in terms(text))
        yield Searches(numbers, [(i, np.array(sorted(ts))) for i, ts in items.items() if ts])


def _counted(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    """(term number, documents with it); documents and their terms under 0 and -1."""
    numbers, found = sent.value.numbers, np.zeros(len(sent.value.numbers) + 1, np.int64)
    length = 0
    for batch in batches:
        for text in batch.column(0):
            words = terms(text.as_py())
            length += len(words)
            found[0] += bool(words)
            found[[numbers[w] for w in numbers.keys() & words]] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(found)), -1)), pa.array(np.append(found, length))], ["_term", "_n"])


class Part:
    """The index of some documents."""

    def __init__(self, searches: Searches, lengths: np.ndarray, hits: list[np.ndarray]) -> None:
        size = len(lengths)
        places, times = np.unique(np.concatenate(hits).astype(np.int64) * size + np.repeat(np.arange(size), [len(h) for h in hits]), return_counts=True)
        numbers, self.docs = np.divmod(places, size)
        norm = 50 + 50 * lengths * searches.documents // searches.length
        self.gains = searches.weights[numbers] * (1_000_000_000 * times // (1000 * times + 20 * norm[self.docs]))
        self.cuts = np.searchsorted(numbers, np.arange(len(searches.weights) + 1))
        self.size, self.weights = size, searches.weights
        self.most = np.zeros(len(self.weights), np.int64)  # that a term adds to a document
        held = np.flatnonzero(np.diff(self.cuts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.cuts[held])

    def best(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) that may be among the best ``k`` for the terms
        ``asked``: all above 0 that reach the k-th score."""
        asked = asked[self.most[asked] > 0]
        asked = asked[np.argsort(-self.weights[asked], kind="stable")]  # the rarest first
        rest = np.append(np.cumsum(self.most[asked][::-1])[::-1][1:], 0)  # that later terms can add
        scores, alive, floor = np.zeros(self.size, np.int64), None, 1
        for term, later in zip(asked, rest):
            docs, gains = (x[self.cuts[term]:self.cuts[term + 1]] for x in (self.docs, self.gains))
            if alive is None:
                scores[docs] += gains
                if self.size >= k and later < scores.max():
                    floor = max(1, int(np.partition(scores, -k)[-k]))
                    if later < floor:
                        alive = np.flatnonzero(scores + later >= floor)
            else:
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                both = docs[at] == alive
                scores[alive[both]] += gains[at[both]]
        found = np.flatnonzero(scores >= floor) if alive is None else alive
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[scores[found] > 0]
        return found, scores[found]


def _ranked(batches: Iterator[pa.RecordBatch], sent: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """(item, document, score) of the best ``k`` of each part for each search."""
    get = sent.value.numbers.get
    ids, lengths, hits, size = [], [], [], 0

    def answers() -> Iterator[pa.RecordBatch]:
        part, names = Part(sent.value, np.array(lengths, np.int64), hits), pa.array(ids, pa.int64())
        order = names.fill_null((1 << 63) - 1).to_numpy()
        for item, asked in sent.value.items:
            found, scores = part.best(asked, k)
            first = np.lexsort((order[found], -scores))[:k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(first), pa.int64()), names.take(pa.array(found[first])), pa.array(scores[first])], ["_item", "_id", "_score"])

    for batch in batches:
        for ident, text in zip(batch.column(0), batch.column(1)):
            words = terms(text.as_py())
            own = np.fromiter(filter(None, map(get, words)), np.int32)
            if len(own):
                ids.append(ident.as_py())
                lengths.append(len(words))
                hits.append(own)
                size += len(own)
                if size > PART_HITS:
                    yield from answers()
                    ids, lengths, hits, size = [], [], [], 0
    if ids:
        yield from answers()


def ranked_documents(docs: DataFrame, searches: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each search: ``item_col``, rank (from 1),
    ``id_col``, score.  Only scores above 0 count; equal ones rank by id.

    A term is a run of letters, digits and characters beyond ASCII; A-Z match a-z.
    It adds the more, the fewer documents have it, the more often it occurs and the
    shorter the document is; each term of a search counts once.  Scores are whole
    numbers, alike on every run.

    Null and empty texts have no terms: such documents are never found, such searches
    find nothing.  Rows with one search id are one search.  Repeated documents are
    ranked one by one; those without an id come last among equal scores.  The
    searches are answered in blocks of ``BLOCK_CHARS``, each a pass over ``docs``."""
    context, parts = docs.sparkSession.sparkContext, []
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    for block in _blocks(searches, item_col, item_text_col):
        sent = context.broadcast(block)  # BLOCK_CHARS bounds it
        counts = dict(texts.select("_text").mapInArrow(lambda batches, sent=sent: _counted(batches, sent), "_term bigint, _n bigint")
                      .groupBy("_term").agg(F.sum("_n")).collect())  # a row per term of the block
        block.documents, block.length = counts.get(0, 0), counts.get(-1, 0)
        block.weights = np.array([0] + [math.floor(1000 * math.log((2 * block.documents + 2) / (2 * counts.get(number, 0) + 1)))
                                        for number in block.numbers.values()])
        parts.append(texts.mapInArrow(lambda batches, sent=context.broadcast(block): _ranked(batches, sent, k),
                                      "_item bigint, _id bigint, _score bigint"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best_first = [F.col("_score").desc(), F.col("_id").asc_nulls_last()]
    place = lambda *groups: F.row_number().over(Window.partitionBy(*groups).orderBy(*best_first))
    spread = found.withColumn("_group", F.pmod(F.xxhash64("_id"), F.lit(SPREAD)))
    merged = spread.withColumn("rank", place("_item", "_group")).where(F.col("rank") <= k).drop("_group")
    return merged.withColumn("rank", place("_item")).where(F.col("rank") <= k).select(
        F.col("_item").alias(item_col), "rank", F.col("_id").alias(id_col), F.col("_score").alias("score"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
