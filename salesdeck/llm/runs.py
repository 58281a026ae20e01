"""Stretches of a text in which the same words come again and again.

A run has a smallest period: words that far apart are equal.  Periods under
``DIRECT`` are found by comparing every word with the one a period later.  Longer
ones are found scale by scale: at scale w, every window of w stretches of w words
names its smallest stretch by hash.  Windows a period apart are equal inside a
run, so they name equal stretches a period apart.  Each such pair is a seed, which
is extended to both sides by comparing stretches of halving length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import mixed

DIRECT = 16  # a power of two: periods from here on come from minimizers
CHUNK_WORDS = 200_000  # texts looked at together


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` (a power of two) values in a row."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _named(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the smallest of some window of ``width``; ties all count."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    low = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), width, np.maximum) == hashes)


def _seeds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of pairs of equal minimizers 2 to 4 widths apart.

    Equal stretches at most half a width apart overlap, so they lie in one run of a
    shorter period, and pairs within such a cluster show nothing new.  The distances
    between two clusters differ by multiples of that period; pairs with an end of
    the earlier or the start of the later one have every distance there is."""
    at = _named(hashes, width)
    at = at[np.argsort(hashes[at], kind="stable")]
    value = hashes[at]
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (at[1:] - at[:-1] > width // 2)
    first = np.flatnonzero(new)
    cluster, last = np.cumsum(new) - 1, np.append(first[1:], len(at)) - 1
    places, periods = [], []
    for ends, step in ((first, 1), (last, -1), (first, -1)):
        mine, theirs = np.arange(len(at)), cluster + step
        while len(mine):
            inside = (theirs >= 0) & (theirs < len(first))
            mine, theirs = mine[inside], theirs[inside]
            other = ends[theirs]
            gap = (at[other] - at[mine]) * step
            near = (value[other] == value[mine]) & (gap < 4 * width)
            mine, theirs, other, gap = mine[near], theirs[near] + step, other[near], gap[near]
            wanted = gap >= 2 * width
            places.append(np.minimum(at[mine], at[other])[wanted])
            periods.append(gap[wanted])
    return (np.concatenate(places), np.concatenate(periods)) if places else (at[:0], at[:0])


def _reach(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are equal, or before them."""
    total = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        hashes, size = levels[level], 1 << level
        for _ in range(2 if level == len(levels) - 1 else 1):
            a, b = (left - total - size, right - total - size) if back else (left + total, right + total)
            fits = (a >= 0) & (b < len(hashes))
            total += size * (fits & (hashes[np.where(fits, a, 0)] == hashes[np.where(fits, b, 0)]))
    return total


def word_runs(words: np.ndarray, longest: int | None = None, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of ``words``, given as 64-bit hashes, by
    start and period.  A run has at least ``least`` words and two whole periods.
    ``longest`` is the most words of one text, when several stand one after another
    with a word of their own between them."""
    longest = len(words) if longest is None else longest
    found = []
    for period in range(1, min(DIRECT, longest // 2 + 1)):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        long = sizes >= max(least - period, period)
        found.append((starts[long], sizes[long] + period, np.full(long.sum(), period)))
    levels = [words]  # hashes of 1, 2, 4, ... words in a row
    while 2 << len(levels) <= 2 * longest and len(levels[-1]) > 1 << len(levels) - 1:
        below, half = levels[-1], 1 << len(levels) - 1
        levels.append(mixed(mixed(below[:-half]) + below[half:]))
    for level in range(DIRECT.bit_length() - 2, len(levels)):
        width = 1 << level
        if 4 * width > longest:
            break
        left, period = _seeds(levels[level], width)
        before = _reach(levels, left, left + period, True)
        size = before + _reach(levels, left, left + period, False)
        long = size >= np.maximum(least - period, period)
        found.append(((left - before)[long], (size + period)[long], period[long]))
    if not found:
        return tuple(np.zeros((3, 0), np.int64))
    start, length, period = map(np.concatenate, zip(*found))
    # a stretch with several periods has the smallest; the others are its multiples
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    own = np.ones(len(start), bool)
    own[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort((period[own], start[own]))
    return start[own][order], length[own][order], period[own][order]


def _kept(count: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words stay when each run keeps its first period only."""
    steps = np.bincount(start + period, minlength=count + 1) - np.bincount(start + length, minlength=count + 1)
    return np.cumsum(steps[:count]) == 0


def _found(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def looked_at(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(words) for words in texts])
        first = np.concatenate([[0], np.cumsum(sizes + 1)])
        hashes = np.empty(first[-1], np.uint64)
        for number, (at, words) in enumerate(zip(first, texts)):
            hashes[at:at + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            hashes[at + len(words)] = number  # a border: no other word equals it
        runs = word_runs(hashes, int(sizes.max()), least)
        cuts = np.searchsorted(runs[0], first)
        stays = _kept(len(hashes), *runs)
        left = [words if low == high else [*compress(words, stays[at:at + len(words)].tolist())]
                for words, at, low, high in zip(texts, first, cuts, cuts[1:])]
        inside = runs[0] - first[np.searchsorted(first, runs[0], "right") - 1]
        fields = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (inside, *runs[1:])], fields=list(kind.value_type))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), fields, type=kind),
             pa.array([b" ".join(words).decode() for words in left])], ["_id", "words", "runs", "collapsed"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for ident, text in zip(batch.column(0), batch.column(1)):
            ids.append(ident.as_py())
            texts.append((text.as_py() or "").encode().split())  # at space and \x09 to \x0D
            size += len(texts[-1])
            if size > CHUNK_WORDS:
                yield looked_at(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield looked_at(ids, texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """One row per document: ``id_col``, words, runs, collapsed.

    Words are separated by ASCII white space and numbered from 0.  runs lists every
    stretch of at least ``least`` words and two periods that no neighbouring word
    extends (start, length and period, by start and period).  collapsed is the text
    with each run cut to its first period, its words joined by single spaces.

    Null and empty texts have no words.  Repeated rows each get their own row.  A
    text is looked at as a whole by one task, in memory in proportion to its words."""
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        lambda batches: _found(batches, least),
        "_id bigint, words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    ).withColumnRenamed("_id", id_col)


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in short: the number of runs, the longest one (of equal ones
    the first, then that of the smallest period), hashes of all runs and of the
    collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        found.columns[0], F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length"), (-F.col("_longest.short")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
