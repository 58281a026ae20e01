"""Passages that repeat within or across documents.

Every run of so many words in a row is hashed.  The runs of all documents meet
by segments of their hash, which answer whether a document with a smaller id has
the same run.  All words of a run that occurred before are marked for removal, so
a passage is found from its first word to its last, wherever it starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import mixed, packed, read_table, unpacked
from salesdeck.sources.sinks import materialize

_WORD = re.compile(r"[^\s.!?]+[.!?]*|[.!?]+")  # a sentence may follow another without a space
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
CHUNK_CHARS = 4_000_000
SEGMENT_CHARS = 6_000_000  # at most, whose runs a segment compares on average
SEGMENT_BITS = 6  # at least, so that small inputs are spread too
#: Chunks are large rows.  Parquet looks at its sizes after each of them, so readers hold a few chunks and not a file of them.
CHUNK_FILES = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_runs(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word) of every ``min_words`` words in a row of a text, and the
    first word of each text; words are numbered through all texts."""
    import xxhash

    hashes, firsts = [], [0]
    for text in texts:
        hashes += map(xxhash.xxh64_intdigest, _WORD.findall(text.lower()))
        firsts.append(len(hashes))
    count, firsts = len(hashes), np.array(firsts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array(hashes, np.uint64) * _powers(_BASE, count)[:-1])])
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(count)  # words from each on to the end of its text
    at = np.flatnonzero(left >= min_words)
    return mixed((sums[at + min_words] - sums[at]) * _powers(_INVERSE, count)[at]), at, firsts


def _stored(ids: list[int | None], texts: list[str]) -> bytes:
    """The texts of a chunk and their ids, compressed."""
    rows, out = pa.record_batch({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return out.getvalue().to_pybytes()


def _read(chunk: pa.Scalar) -> tuple[list[int | None], list[str]]:
    """The ids and texts of a stored chunk."""
    rows = pa.ipc.open_stream(chunk.as_buffer()).read_all()
    return rows["id"].to_pylist(), rows["text"].to_pylist()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per chunk of texts, in the order of their ids; null ids come first."""
    chunk, rows, size = TaskContext.get().partitionId() << 32, [], 0

    def row() -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        ids, texts = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.array([size]), pa.array([_stored(ids, texts)])], ["_chunk", "_chars", "_texts"])

    for batch in batches:
        for ident, text in zip(batch.column(0), batch.column(1)):
            rows.append((ident.as_py(), text.as_py() or ""))
            size += len(rows[-1][1])
            if size > CHUNK_CHARS:
                yield row()
                chunk, rows, size = chunk + 1, [], 0
    if rows:
        yield row()


def _asked(batches: Iterator[pa.RecordBatch], min_words: int, bits: int) -> Iterator[pa.RecordBatch]:
    """For each chunk and segment: its distinct runs, and the smallest id that has each."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for batch in batches:
        for chunk, stored in zip(batch.column("_chunk").to_pylist(), batch.column("_texts")):  # one is unpacked at a time
            ids, texts = _read(stored)
            runs, at, firsts = word_runs(texts, min_words)
            runs, first = np.unique(runs, return_index=True)
            ids = np.array([-1 << 63 if i is None else i for i in ids], np.int64)
            ids = ids[np.searchsorted(firsts, at[first], "right") - 1]
            cuts = np.searchsorted(runs, edges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array([chunk] * (1 << bits)),
                 *(pa.array([packed(part) for part in np.split(values, cuts)], pa.binary())
                   for values in (runs << np.uint64(bits) >> np.uint64(8), ids))], ["_segment", "_of", "_runs", "_first"])


def _answers(table: pa.Table) -> pa.Table:
    """For each chunk, which of its runs of a segment an earlier text of another chunk has."""
    parts = [unpacked(x, np.uint64) for x in table.column("_runs").to_pylist()]
    sizes = [len(x) for x in parts]
    runs = np.concatenate(parts)
    ids = np.concatenate([unpacked(x, np.int64) for x in table.column("_first").to_pylist()])
    order = np.lexsort((np.repeat(table.column("_of").to_numpy(), sizes), ids, runs))
    earlier = np.zeros(len(runs), bool)
    earlier[order[1:]] = runs[order[1:]] == runs[order[:-1]]
    return pa.table({"_of": table.column("_of"), "_segment": table.column("_segment"),
                     "_earlier": pa.array([np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum(sizes)[:-1])], pa.binary()),
                     "_runs": pa.array(sizes, pa.int32())})


def _marked(chunk: pa.Table, answers: pa.Table, min_words: int) -> pa.Table:
    """The stretches of a chunk's texts whose runs occurred before.  Runs that
    overlap their own first occurrence are part of it."""
    (ids, texts), answers = _read(chunk.column("_texts")[0]), answers.sort_by("_segment")
    runs, at, firsts = word_runs(texts, min_words)
    _, first, place = np.unique(runs, return_index=True, return_inverse=True)
    earlier = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(
        answers.column("_earlier").to_pylist(), answers.column("_runs").to_pylist())]).astype(bool)
    at = at[earlier[place] | (at - at[first][place] >= min_words)]
    steps = np.bincount(at, minlength=firsts[-1] + 1) - np.bincount(at + min_words, minlength=firsts[-1] + 1)
    covered = np.cumsum(steps) > 0
    found = []
    for ident, text, low, high in zip(ids, texts, firsts, firsts[1:]):
        edges = np.flatnonzero(np.diff(covered[low:high].astype(np.int8), prepend=0, append=0))
        if len(edges):
            ends = [0, *(m.end() for m in _WORD.finditer(text))]
            found += [(ident, ends[a], ends[b]) for a, b in zip(edges[::2], edges[1::2])]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(
        ("_id", "start", "end"), zip(*found) if found else [[]] * 3)})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 30) -> DataFrame:
    """One row per stretch of text to remove: ``id_col``, start, end.

    Passages repeat when they have the same words but for case and white space.
    The occurrence in the document with the smallest id, and there the first,
    stays.  Passages under ``min_words`` words are left alone.  Null and empty
    texts have none; a document that is a copy of an earlier one is removed
    whole."""
    chunks = materialize(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _chunks, "_chunk bigint, _chars bigint, _texts binary"), "chunks", "uncompressed", **CHUNK_FILES)
    bits = max(SEGMENT_BITS, ((chunks.agg(F.sum("_chars")).first()[0] or 0) // SEGMENT_CHARS).bit_length())
    answers = (chunks.mapInArrow(lambda batches: _asked(batches, min_words, bits),
                                 "_segment int, _of bigint, _runs binary, _first binary")
               .groupBy("_segment").applyInArrow(_answers, "_of bigint, _segment int, _earlier binary, _runs int"))
    return chunks.groupBy("_chunk").cogroup(answers.groupBy("_of")).applyInArrow(
        lambda chunk, own: _marked(chunk, own, min_words), "_id bigint, start bigint, end bigint").withColumnRenamed("_id", id_col)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              min_words: int = 30) -> DataFrame:
    """``docs`` with all its columns, repeated passages cut from the texts.  Ids
    must be unique; rows without one keep their text."""
    cuts = repeated_passages(docs, id_col, text_col, min_words).groupBy(F.col(id_col).alias("_cut_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    rows = docs.select(F.struct("*").alias("_row"))  # so that no column of ``docs`` can clash with those of the cuts
    text = F.col("_row")[text_col]
    whole = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    step = lambda done, cut: F.struct(
        cut["end"].alias("at"),
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (cut["start"] - done["at"]).cast("int"))).alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    cut = F.when(F.col("_cuts").isNull(), text).otherwise(F.aggregate("_cuts", whole, step, rest))
    return rows.join(cuts, F.col("_row")[id_col] == F.col("_cut_id"), "left").select(
        F.col("_row").withField(text_col, cut).alias("_row")).select("_row.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that repeats an earlier passage."""
    return repeated_passages(read_table(spark, folder, "documents"))
