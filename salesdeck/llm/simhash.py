"""Near-copies by SimHash fingerprints, linked through Golay-code hashing.

Every document gets a 64-bit fingerprint.  Two fingerprints that differ in at
most three bits agree in at least one of four 16-bit blocks; of the other 48
bits, taken as two segments of 23, one segment then has at most one error.  The
perfect Golay code (23, 12) maps any 23 bits to the nearest codeword.  A segment
yields the codeword indices of itself and of its 23 one-bit neighbours (six at
most), so two segments at one or two errors share an index.  Block and index
form the keys; documents that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table, settled
from salesdeck.llm.components import smallest_reachable

GENERATOR = 0b101011100011  # of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of ``text``: a bit is 1 if set in over half of the
    hashes of its word shingles.  Without words it is 0."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    first = [0, *ends[:-shingle].tolist()]
    last = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the unpacked bits of very long texts
        ones += np.unpackbits(hashes[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["_id", "_fp"])


def _remainders(values: np.ndarray) -> np.ndarray:
    """Each 23-bit value modulo the generator polynomial (11 bits)."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0).astype(rest.dtype)
    return rest


def _error_patterns() -> np.ndarray:
    """For each of the 2048 remainders, the error of at most three bits that leaves it."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits]).astype(np.int64)
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


def golay_indices(segments: np.ndarray) -> np.ndarray:
    """The codeword indices of each 23-bit segment and of its 23 neighbours."""
    around = segments[:, None] ^ np.array([0, *(1 << i for i in range(23))], dtype=np.int64)
    return (around ^ _error_patterns()[_remainders(around)]) >> 11


def candidate_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints at most three bits apart share a key."""
    rows, keys = [], []
    for block in range(4):
        turned = fingerprints << np.uint64(16 * block) | fingerprints >> np.uint64((64 - 16 * block) % 64)
        exact = (turned >> np.uint64(48)).astype(np.int64)
        for half in range(2):
            segment = (turned >> np.uint64(24 * half) & np.uint64((1 << 23) - 1)).astype(np.int64)
            index = np.sort(golay_indices(segment), axis=1)
            new = np.ones(index.shape, dtype=bool)
            new[:, 1:] = index[:, 1:] != index[:, :-1]
            row, column = np.nonzero(new)
            rows.append(row)
            keys.append((2 * block + half) << 28 | exact[row] << 12 | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(prints), 4096):
            part = prints[start:start + 4096]
            row, key = candidate_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["_key", "_fp"])


def spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links at most ``max_bits`` apart that connect whatever such links connect
    within ``members``: fewer links than members, not all pairs."""
    left, right, rest = [], [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = np.bitwise_count(rest ^ node) <= max_bits
            found = rest[near]
            left.append(np.full(len(found), node))
            right.append(found)
            reached.extend(found)
            rest = rest[~near]
    return np.concatenate(left or [members[:0]]), np.concatenate(right or [members[:0]])


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; the rows arrive sorted by key."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
        sizes = np.diff(edges)
        twos = edges[:-1][sizes == 2]
        near = np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits
        left, right = [prints[twos][near]], [prints[twos + 1][near]]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            a, b = spanning_links(prints[start:start + size], max_bits)
            left.append(a)
            right.append(b)
        ends = np.sort(np.stack([np.concatenate(left), np.concatenate(right)]).view(np.int64), axis=0)
        ends = np.unique(ends, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["_a", "_b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        if len(keys) and keys[0] != keys[-1]:
            last = np.searchsorted(keys, keys[-1])  # the last run may go on in the next batch
            yield links(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
    if len(keys):
        yield links(keys, prints)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                max_bits: int = 3) -> DataFrame:
    """One row per document: ``id_col``, fingerprint, component_id.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles count as often as they occur.  Documents link when
    their fingerprints differ in at most ``max_bits`` (3 at most) bits, and
    component_id is the smallest id reachable over links.  A text with fewer
    words than a shingle is one shingle; null texts and texts without words
    have fingerprint zero, linked like any other.  Rows without an id link
    others but can't name a component unless no member has an id."""
    if max_bits > 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")
    prints = settled(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "_id bigint, _fp bigint"))
    distinct = settled(prints.groupBy("_fp").agg(F.min("_id").alias("_first")))
    keyed = distinct.select("_fp").mapInArrow(_keyed, "_key bigint, _fp bigint")
    links = (keyed.repartition("_key").sortWithinPartitions("_key")
             .mapInArrow(lambda batches: _linked(batches, max_bits), "_a bigint, _b bigint").distinct())
    linked = smallest_reachable(links)
    groups = distinct.join(linked, F.col("_fp") == F.col("node"), "left").select(
        "_fp", "_first", F.coalesce("component", "_fp").alias("_group"))
    smallest = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = groups.join(smallest, "_group").select("_fp", "component_id")
    return prints.join(named, "_fp").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-copies it is in."""
    return near_copies(read_table(spark, folder, "documents"))
