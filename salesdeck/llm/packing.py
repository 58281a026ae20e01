"""Packing of tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters to the packing, so the plan is
made from that histogram, whose size the capacity bounds: pieces above a third
of the capacity are matched, at most two to a sequence; shorter ones, longest
first, go to the fullest sequences that still hold them.  The plan is a table of
rules, each placing a range of equally long pieces, and every piece finds its
own place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import numbered_within, read_table, settled

CACHED_WORDS = 400_000  # token ids kept per worker process, about 60 MB


class _WordEncoder:
    """Token ids of whole texts from a cache of words.

    For tokenizers that drop white space and case and part punctuation from
    letters: encoding the words one by one then gives what encoding the text gives."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        coded = [(t or "").encode() for t in texts]
        # special tokens start with "<|" and do mind the case
        words = [(t if b"<|" in t else t.lower()).split() for t in coded]
        if len(self.known) > CACHED_WORDS:
            # frequent words were met early
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 4))
        new = set().union(*words).difference(self.known)
        # a full stop or comma after a letter is a token of its own: only the rest is new
        ended = [w for w in new if w[-1] in b".," and w[-2:-1].isalpha()]
        new.difference_update(ended)
        self._learn(list(new.union((w[:-1] for w in ended), (b".", b",")).difference(self.known)))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)
        return (b"".join(map(self.known.__getitem__, w)) for w in words)

    def _learn(self, words: list[bytes]) -> None:
        split = self.tokenizer.model.tokenize
        rest = []
        for word in words:
            if word.isalpha() and word.islower():  # ASCII letters: the BPE model alone has work to do
                self.known[word] = array("I", [token.id for token in split(word.decode())]).tobytes()
            else:
                rest.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, array("I", x.ids).tobytes()) for w, x in zip(rest, coded))


_encoders: dict[str, _WordEncoder] = {}  # one per worker process and file


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = _encoders.get(path) or _encoders.setdefault(path, _WordEncoder(path))
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                ids += end
                for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[start:start + 4 * capacity]
                    rows.append((doc, number, start // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "_piece", "_start", "_length", "_crc"])


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rules (length, from, to, sequence, each, offset).

    Pieces ``from`` to ``to`` of a length go to sequences from ``sequence`` on,
    ``each`` to a sequence, the first of them at ``offset``."""
    rules = []
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    free: list[int] = []
    sequences = 0

    def put(length: int, each: int, pieces: int, first: int, offset: int) -> None:
        rules.append((length, placed[length], placed[length] + pieces, first, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(free, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if length * 3 > capacity)
    while large:
        long = large[-1]
        at = bisect_right(large, capacity - long) - 1
        partner = large[at] if at >= 0 else 0
        if partner == long and left[long] > 1:
            n = left[long] // 2
            put(long, 2, 2 * n, sequences, 0)
        elif partner and partner != long:
            n = min(left[long], left[partner])
            put(long, 1, n, sequences, 0)
            put(partner, 1, n, sequences, long)
        else:
            partner = large[at - 1] if partner and at > 0 else 0  # a last piece can't pair with itself
            n = min(left[long], left[partner]) if partner else left[long]
            put(long, 1, n, sequences, 0)
            if partner:
                put(partner, 1, n, sequences, long)
        leave(capacity - long - partner, sequences, n)
        sequences += n
        large = [x for x in large if left[x]] if not left[long] or partner and not left[partner] else large

    for length in sorted((x for x in left if x * 3 <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            if at == len(free):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                at = bisect_left(free, length)
            gap = free[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                free.pop(at)
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                put(length, each, each * full, first, capacity - gap)
                leave(gap - each * length, first, full)
            some = left[length] if full < n else 0  # fewer than fill a sequence
            if some:
                put(length, some, some, first + full, capacity - gap)
                leave(gap - some * length, first + full, 1)
                full += 1
            leave(gap, first + full, n - full)
    return rules


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``id_col``, piece, start, length,
    ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``; null and empty texts are the end
    id alone.  Only documents above ``capacity`` are cut.  Repeated rows and
    rows without an id are packed like any other.  ``tokenizer_file`` must hold
    a tokenizer that drops white space and case and parts punctuation from
    letters, and exist on every executor."""
    pieces = settled(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        lambda batches: _pieces(batches, tokenizer_file, capacity, end_id),
        "_id bigint, _piece int, _start bigint, _length bigint, _crc bigint"))
    counts = dict(pieces.groupBy("_length").count().collect())  # at most ``capacity`` rows
    rules = docs.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "_length bigint, _from bigint, _to bigint, _sequence bigint, _each bigint, _offset bigint")
    ranked = numbered_within(pieces, ["_length"], ["_id", "_piece"], "_rank")
    nth = F.col("_rank") - F.col("_from")
    # the number of rules depends on the capacity alone
    placed = ranked.join(F.broadcast(rules), ["_length"]).where("_rank >= _from and _rank < _to")
    return placed.select(
        F.col("_id").alias(id_col), F.col("_piece").alias("piece"), F.col("_start").alias("start"),
        F.col("_length").alias("length"), F.col("_crc").alias("ids_crc32"),
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("_length")).alias("offset"))


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer_file())
