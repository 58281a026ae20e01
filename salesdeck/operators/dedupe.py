"""Removal of exact copies.

Raw extracts repeat some rows as identical copies (replayed micro-batches, a
re-run export).  Because copies agree in every column, ``distinct`` over a
projection that contains the key removes them.  Spark plans ``distinct`` as a
hash aggregate on the projected columns with a partial (map-side) stage, so
copies meet on the map side first and even a key holding a large share of all
rows is collapsed before the shuffle.  Projecting first keeps the shuffle to
the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def without_copies(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per value of ``key`` with ``columns``; copies count once."""
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).distinct()
