"""Benchmark items found in documents, allowing a few edits.

An item that occurs with at most k edits contains at least one of any k + 1
pieces it is cut into unchanged.  All pieces are searched at once with an
Aho-Corasick automaton; around each piece hit, Myers' bit-parallel algorithm
measures the edit distance of the whole item.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table

BLOCK_CHARS = 1_000_000  # characters of benchmark text searched in one pass
_APART = " " + string.punctuation  # what may stand beside a short item


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def closest_end(item: str, text: str) -> tuple[int, int]:
    """(edits, end) of the place in ``text`` that is closest to ``item``: the
    fewest insertions, deletions and substitutions; the first such end."""
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = full, 0  # rows of the distance column that step up or down by one
    edits, best = len(item), (len(item), 0)
    for end, char in enumerate(text, 1):
        same = where.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(level | up) & full, up & level
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(level | right) & full, right & level
        if edits < best[0]:
            best = edits, end
    return best


class ItemFinder:
    """Finds items of one block of a benchmark in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int) -> None:
        self.items, self.error_rate, self.min_chars = items, error_rate, min_chars

    def __getstate__(self) -> dict:
        return {"items": self.items, "error_rate": self.error_rate, "min_chars": self.min_chars}

    def _budget(self, item: str) -> int:
        return int(len(item) * self.error_rate) if len(item) >= self.min_chars else 0

    @cached_property
    def automaton(self):
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            count = self._budget(text) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, end))
        found = ahocorasick.Automaton()
        for piece, places in pieces.items():
            found.add_word(piece, places)
        found.make_automaton()
        return found

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of every occurrence in a plain text;
        occurrences of one item do not overlap."""
        if not self.items:
            return
        done: dict[int, int] = {}  # item -> end of the text that is settled for it
        for last, places in self.automaton.iter(text):
            for number, piece_end in places:
                ident, item = self.items[number]
                budget = self._budget(item)
                start = last + 1 - piece_end  # of the item, were there no edits before the piece
                if len(item) < self.min_chars and (text[max(0, start - 1):start] + text[last + 1:last + 2]).strip(_APART):
                    continue  # a short item inside longer words
                if start < done.get(number, 0) - budget:
                    continue
                low = max(0, start - budget)
                edits, end = closest_end(item, text[low:start + len(item) + budget])
                if edits <= budget:
                    done[number] = low + end
                    back = closest_end(item[::-1], text[low:low + end][::-1])[1]
                    yield ident, edits, low + end - back, low + end


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of ``text`` whose words cover ``start`` to ``end`` of its plain form."""
    at, span = 0, None
    for word in re.finditer(r"\S+", text):
        after = at + len(word[0].lower())
        if after > start and at < end:
            span = (span[0] if span else word.start(), word.end())
        at = after + 1
    return span or (0, 0)


def _hits(batches: Iterator[pa.RecordBatch], finder: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for ident, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            for item, edits, start, end in finder.value.find(plain(text)):
                rows.append((ident.as_py(), item, edits, *_original_span(text, start, end)))
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.int32()] * 3))],
            ["_id", "item_id", "edits", "start", "end"])


def _clean(batches: Iterator[pa.RecordBatch], finder: Broadcast, column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([next(finder.value.find(plain(t.as_py())), None) is None
                                     for t in batch.column(column)], pa.bool_()))


def _finders(benchmark: DataFrame, item_col: str, text_col: str, error_rate: float,
             min_chars: int) -> Iterator[Broadcast]:
    """One finder for each block of the benchmark, of bounded size."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("_item"), F.col(text_col).alias("_text"))
    chars = items.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == block).distinct().collect()
        texts = sorted(((i, plain(t)) for i, t in part if plain(t)), key=str)
        yield benchmark.sparkSession.sparkContext.broadcast(ItemFinder(texts, error_rate, min_chars))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.05,
                   min_chars: int = 20) -> DataFrame:
    """One row per benchmark item found in a document: ``id_col``, item_id,
    edits, start, end (the characters of the document's text it covers).

    Case and white space don't count; an item may have one edit for each
    1 / ``error_rate`` characters.  Items shorter than ``min_chars`` have to occur
    exactly, as whole words.  Null and empty items are not searched; null and empty
    documents contain nothing.  Repeated rows are each searched.  A larger benchmark
    takes more passes over the documents."""
    found = None
    for finder in _finders(benchmark, item_col, item_text_col, error_rate, min_chars):
        part = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
            lambda batches, finder=finder: _hits(batches, finder),
            "_id bigint, item_id bigint, edits int, start int, end int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("_id", id_col)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", error_rate: float = 0.05, min_chars: int = 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains no
    benchmark item (see ``benchmark_hits``)."""
    column = docs.columns.index(text_col)
    for finder in _finders(benchmark, item_col, item_text_col, error_rate, min_chars):
        docs = docs.mapInArrow(lambda batches, finder=finder: _clean(batches, finder, column), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in a document."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
