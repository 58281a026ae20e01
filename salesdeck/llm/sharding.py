"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id, so equal
texts are neighbours.  Splitters between shards are found by counting, over all
partitions, the exact bytes below candidate boundaries; each round refines only
the interval that holds a splitter, until the boundary is within the tolerance.
The rows are then exchanged once, into their shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import numbered_within, read_table, settled

PROBE_BITS = 10  # candidate boundaries per refined interval: 1024


@dataclass
class _Interval:
    """The interval of keys that holds one splitter: those that start with
    ``prefix`` and leave ``free`` bits open."""

    target: int  # bytes that should lie below the splitter
    below: int = 0  # exact bytes below the interval
    prefix: int = 0
    free: int = 64
    settled: bool = False  # the interval's lower end is within the tolerance

    @property
    def start(self) -> int:
        return self.prefix << self.free


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _refine(rows: DataFrame, key: str, intervals: list[_Interval], tolerance: float, may_split: bool) -> None:
    """Narrow every interval until an end is within ``tolerance`` bytes of its
    target or only one key is left; that key falls on the nearer side of the
    splitter unless it ``may_split``."""
    while waiting := [x for x in intervals if x.free and not x.settled]:
        free = waiting[0].free
        step = min(PROBE_BITS, free)
        inside = rows
        if free < 64:
            inside = rows.where(F.shiftrightunsigned(key, free).isin(sorted({x.prefix for x in waiting})))
        counted = inside.groupBy(F.shiftrightunsigned(key, free - step).alias("bin")).agg(
            F.sum("_size"), F.min(key), F.max(key)).collect()  # at most 1024 rows for each splitter
        bins = sorted((b % (1 << 64), size, low, high) for b, size, low, high in counted)
        for x in waiting:
            for prefix, size, low, high in (y for y in bins if y[0] >> step == x.prefix):
                if x.below + size > x.target:
                    break
                x.below += size
            x.prefix, x.free = prefix, free - step
            short, over = x.target - x.below, x.below + size - x.target
            if min(short, over) <= tolerance or (low == high and not may_split):
                x.settled = True
                x.prefix += over < short
            elif low == high:
                x.prefix, x.free = low % (1 << 64), 0


def _splitters(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """(text key, id key) of the first row of every shard but the first, as
    unsigned numbers in ascending order."""
    total = rows.agg(F.sum("_size")).first()[0]
    if not total:
        return []
    allowed = tolerance * total / shards
    intervals = [_Interval(total * i // shards) for i in range(1, shards)]
    _refine(rows, "_text_key", intervals, allowed, True)
    found = []
    for x in intervals:
        if x.settled:
            found.append((x.start, 0))
        else:  # one text has more bytes than the tolerance here: split among its copies
            within = _Interval(x.target, x.below)
            _refine(rows.where(F.col("_text_key") == _signed(x.start)), "_id_key", [within], allowed, False)
            found.append((x.start, within.start))
    return sorted(found)


def _from(key: Column, bound: int) -> Column:
    """``key`` >= ``bound`` for a bigint that holds an unsigned number."""
    if bound >= 1 << 64:
        return F.lit(False)
    top = 1 << 63  # flipping the top bit makes signed order that of unsigned numbers
    return key.bitwiseXOR(F.lit(-top)) >= F.lit(_signed(bound ^ top))


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.01) -> DataFrame:
    """One row per document: ``id_col``, size, text_crc32, shard, slot.

    A row weighs the UTF-8 bytes of its text (a null text has none) plus 8.
    Shards differ from the mean by the tolerance, or by the row that lies on
    the boundary.  Equal texts share a shard unless they outweigh the
    tolerance at a boundary.  Slots count from 0 in every shard without gaps.
    Repeated rows and null ids are placed like any other; an empty table gives
    no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = settled(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 8).cast("bigint").alias("_size"),
        F.crc32(text.cast("binary")).alias("_crc"), F.xxhash64(text).alias("_text_key"),
        F.xxhash64(F.col(id_col)).alias("_id_key")))
    shard = F.lit(0)
    for text_key, id_key in _splitters(rows, shards, tolerance):
        above = _from(F.col("_text_key"), text_key)
        if id_key:
            same = F.col("_text_key") == _signed(text_key)
            above = above & (~same | _from(F.col("_id_key"), id_key))
        shard = shard + above.cast("int")
    placed = numbered_within(rows.withColumn("_shard", shard), ["_shard"], ["_id_key", "_id"], "_slot")
    return placed.select(F.col("_id").alias(id_col), F.col("_size").alias("size"),
                         F.col("_crc").alias("text_crc32"), F.col("_shard").alias("shard"),
                         F.col("_slot").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
