"""Language-model scores from log-frequency Bloom filters.

Texts become chunks of numbered words.  The words and pairs of words of all
chunks meet by segments of their hash, where they are counted over the texts to
learn from.  Each segment enters its pairs in a Bloom filter of its own, as large
as its number of pairs asks for, and answers every chunk from it; so filters
grow with the corpus, and no task holds more than one of them.  A count is stored
as its level on a logarithmic scale: the pair is entered once for each level up to
its own, and read back by probing level after level until one is missing.

The chance of a word after another one is the pair's count plus a share for every
word, over the exact count of the first word.  So the chances of all next words add
to 1, but for what the levels round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import mixed, packed, read_table, unpacked
from salesdeck.sources.sinks import materialize

SEGMENT_TOKENS = 1 << 20  # at most, that a segment answers for on average
SEGMENT_BITS = 6  # at least, so that small inputs are spread too
PROBES = 10  # bits per entry
ENTRY_BITS = 18  # of a filter, at least, for each entry: one absent level in 7,000 is found
CHUNK_CHARS = 4_000_000
PRIOR = 1.0  # between 0.5 and 2, held-out texts are about equally likely
#: The smallest count of each level: every count to 16, then eight for each doubling.
FIRST_COUNTS = np.unique(np.ceil(2.0 ** (np.arange(8 * 62) / 8))).astype(np.int64)
#: What a level counts as: the middle of its counts, and 0 for no level.
LEVEL_COUNTS = np.concatenate([[0.0], (FIRST_COUNTS + np.append(FIRST_COUNTS[1:], FIRST_COUNTS[-1] + 1) - 1) / 2])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, token hashes, first token of each text) of some texts at a time.
    Tokens are words with A-Z in lower case, then one end per text."""
    import xxhash

    def hashed(ids: list, texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += (text or "").encode().lower().split()
            words.append(b" ")  # the end: no word has a space
        return pa.array(ids, pa.int64()), np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(starts)

    ids, texts, size = [], [], 0
    for batch in batches:
        for ident, text in zip(batch.column(0), batch.column(1)):
            ids.append(ident.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > CHUNK_CHARS:
                yield hashed(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield hashed(ids, texts)


def _before(values: np.ndarray) -> np.ndarray:
    """The value of the token before each; a text follows the end of another,
    and the last token of a chunk is an end."""
    return np.roll(values, 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it."""
    return mixed(mixed(_before(tokens)) * np.uint64(3) + tokens)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count, from 1 for a single one; 0 for none."""
    return np.searchsorted(FIRST_COUNTS, counts, "right")


@dataclass
class CountFilter:
    """A Bloom filter of keys at levels."""

    bits: np.ndarray  # a power of two, eight to a byte

    @staticmethod
    def _probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First bit and step of the probes for ``level``."""
        own = mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        return own, own >> np.uint64(32) | np.uint64(1)

    def level(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if it was not entered."""
        found, alive, last = np.zeros(len(keys), np.int64), np.arange(len(keys)), np.uint64(8 * len(self.bits) - 1)
        for level in range(1, len(LEVEL_COUNTS)):
            bit, step = self._probes(keys[alive], level)
            for _ in range(PROBES):
                cell = bit & last
                hit = np.flatnonzero(self.bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1)
                alive, step = alive[hit], step[hit]
                bit = bit[hit] + step
            if not len(alive):
                break
            found[alive] = level
        return found


def filled_filter(keys: np.ndarray, levels: np.ndarray) -> CountFilter:
    """A filter with room for all ``keys``, each entered at every level up to its own."""
    size = 8 << max(3, (int(levels.sum()) * ENTRY_BITS // 8).bit_length())
    cells = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        kept = levels >= level
        keys, levels = keys[kept], levels[kept]
        bit, step = CountFilter._probes(keys, level)
        for _ in range(PROBES):
            cells[bit & np.uint64(size - 1)] = True
            bit += step
    return CountFilter(np.packbits(cells, bitorder="little"))


def _numbered(batches: Iterator[pa.RecordBatch], learned: bool) -> Iterator[pa.RecordBatch]:
    """A row per chunk of texts: its distinct words, and each token's number in them."""
    chunk = TaskContext.get().partitionId() << 32
    for ids, tokens, starts in _chunks(batches):
        words, places = np.unique(tokens, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([2 * chunk + learned]), pa.array([learned]), pa.array([len(tokens)]),
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([starts.astype(np.int64).tobytes()]),
             pa.array([packed(words)]), pa.array([packed(places.astype(np.uint32))])],
            ["_chunk", "_learned", "_tokens", "_ids", "_starts", "_words", "_places"])
        chunk += 1


def _asked(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each chunk and segment: its words, its pairs and their counts, which
    are 0 in texts that are not learned from.  Of a pair's hash, the 32 bits
    after the segment's are kept."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for batch in batches:
        for row in batch.to_pylist():
            words, places = unpacked(row["_words"], np.uint64), unpacked(row["_places"], np.uint32)
            pairs, pair_n = np.unique(_pairs(words[places]), return_counts=True)
            columns = [pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array([row["_chunk"]] * (1 << bits))]
            for keys, counts, kept in ((words, np.bincount(places), words),
                                       (pairs, pair_n, (pairs << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))):
                cuts = np.searchsorted(keys, edges)
                columns.append(pa.array([packed(part) for part in np.split(kept, cuts)], pa.binary()))
                columns.append(pa.array([packed(part) for part in np.split((counts * row["_learned"]).astype(np.uint32), cuts)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["_segment", "_of", "_words", "_word_n", "_pairs", "_pair_n"])


def _answers(table: pa.Table) -> pa.Table:
    """For each chunk, the exact counts of its words of a segment and the levels
    of its pairs; and how many words the segment has, and tokens of them."""
    def summed(name: str, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        parts = [unpacked(x, kind) for x in table.column(f"_{name}s").to_pylist()]
        counts = np.concatenate([unpacked(x, np.uint32) for x in table.column(f"_{name}_n").to_pylist()])
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        return keys, np.bincount(place, counts, len(keys)).astype(np.int64), place, np.cumsum([len(x) for x in parts])[:-1]

    _, word_n, word_at, word_cuts = summed("word", np.uint64)
    pairs, pair_n, pair_at, pair_cuts = summed("pair", np.uint32)
    pairs = pairs.astype(np.uint64)
    found = filled_filter(pairs, levels_of(pair_n)).level(pairs).astype(np.uint16)
    return pa.table({
        "_of": table.column("_of"), "_segment": table.column("_segment"),
        "_word_n": pa.array([packed(x) for x in np.split(word_n[word_at], word_cuts)], pa.binary()),
        "_levels": pa.array([packed(x) for x in np.split(found[pair_at], pair_cuts)], pa.binary()),
        "_kinds": pa.array([int((word_n > 0).sum())] * len(table), pa.int64()),
        "_tokens": pa.array([int(word_n.sum())] * len(table), pa.int64())})


def next_word_chance(pair_n: np.ndarray, before_n: np.ndarray, chance: np.ndarray, prior: float) -> np.ndarray:
    """The chance of a word after another: the counts of the pair and of the first word,
    with ``prior`` more tokens after each word that are spread by ``chance``."""
    return (np.minimum(pair_n, before_n) + prior * chance) / (before_n + prior)


_SCORES = "_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _scored(chunk: pa.Table, answers: pa.Table, prior: float) -> pa.Table:
    """The scores of a chunk's texts.  Every segment answers every chunk, so the
    answers hold the number of all tokens and words too."""
    row, answers = chunk.to_pylist()[0], answers.sort_by("_segment")
    places, starts = unpacked(row["_places"], np.uint32), np.frombuffer(row["_starts"], np.int64)
    tokens, kinds = (sum(answers.column(name).to_pylist()) for name in ("_tokens", "_kinds"))
    counts = np.concatenate([unpacked(x, np.int64) for x in answers.column("_word_n").to_pylist()])[places]
    levels = np.concatenate([unpacked(x, np.uint16) for x in answers.column("_levels").to_pylist()])
    _, pair_at = np.unique(_pairs(unpacked(row["_words"], np.uint64)[places]), return_inverse=True)
    chance = (counts + 0.5) / (tokens + 0.5 * (kinds + 1))
    pair_n = np.where(counts > 0, LEVEL_COUNTS[levels[pair_at]], 0)
    sizes = np.diff(np.append(starts, len(places)))
    columns = (row["_ids"], sizes, np.add.reduceat((counts > 0).astype(np.int64), starts), np.full(len(sizes), tokens),
               np.add.reduceat(np.log10(chance), starts),
               np.add.reduceat(np.log10(next_word_chance(pair_n, _before(counts), chance, prior * np.sqrt(kinds + 1))), starts))
    kinds_of = [pa.int64()] * 4 + [pa.float64()] * 2
    return pa.table({field.split()[0]: pa.array(values, kind) for field, values, kind in zip(_SCORES.split(", "), columns, kinds_of)})


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
                prior: float = PRIOR) -> DataFrame:
    """One row per document: ``id_col``, n_tokens, n_known, train_tokens,
    base_score, score.

    The model is learned from the rows where ``learned`` is true.  score is its
    log10 probability of the text, base_score that of single words with half a
    count added to each, from exact counts.  Single words weigh beside the pairs
    like ``prior`` tokens times the square root of the number of words.  Null and empty texts are one token, the end;
    repeated rows are scored alike."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"),
                        F.coalesce(learned, F.lit(False)).alias("_learn"))
    numbered = lambda flag: texts.where(F.col("_learn") == flag).select("_id", "_text").mapInArrow(
        lambda batches: _numbered(batches, flag),
        "_chunk bigint, _learned boolean, _tokens bigint, _ids array<bigint>, _starts binary, _words binary, _places binary")
    chunks = materialize(numbered(True).unionByName(numbered(False)), "chunks", "zstd")
    bits = max(SEGMENT_BITS, ((chunks.agg(F.sum("_tokens")).first()[0] or 0) // SEGMENT_TOKENS).bit_length())
    answers = (chunks.select("_chunk", "_learned", "_words", "_places")
               .mapInArrow(lambda batches: _asked(batches, bits),
                           "_segment int, _of bigint, _words binary, _word_n binary, _pairs binary, _pair_n binary")
               .groupBy("_segment").applyInArrow(
                   _answers, "_of bigint, _segment int, _word_n binary, _levels binary, _kinds bigint, _tokens bigint"))
    return chunks.groupBy("_chunk").cogroup(answers.groupBy("_of")).applyInArrow(
        lambda chunk, own: _scored(chunk, own, prior), _SCORES).withColumnRenamed("_id", id_col)


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learned from four fifths of them."""
    return score_texts(read_table(spark, folder, "documents"), _fold() != 1).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
