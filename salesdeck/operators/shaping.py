"""Shaping aggregated results for charts and export.

All of these run on results that are already aggregated (one row per month,
hour, category, ...), so the single-row outputs below are small by
construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_share(df: DataFrame, value: str, name: str = "pct") -> DataFrame:
    """Add ``name`` = 100 * value / total of ``value`` over all rows (double,
    not rounded).  Null values get null and add nothing to the total; a zero
    or null total gives null everywhere.  The total is a one-row aggregate
    joined to every row."""
    total = df.agg(F.sum(F.col(value).cast("double")).alias("_total"))
    joined = df.crossJoin(F.broadcast(total))
    pct = F.when(F.col("_total") != 0,
                 F.lit(100.0) * F.col(value).cast("double") / F.col("_total"))
    return joined.withColumn(name, pct).drop("_total")


def series(df: DataFrame, order: Sequence[Column | str], labels: str,
           values: Sequence[str], value_names: Sequence[str] | None = None) -> DataFrame:
    """One row: ``labels`` and each of ``values`` as arrays, aligned and sorted
    by ``order``.  An empty input gives empty arrays."""
    value_names = list(value_names or ["values"] * len(values))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    item = F.struct(
        F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)]).alias("k"),
        F.col(labels).alias("label"),
        *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)],
    )
    collected = df.agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return collected.select(
        _field_array("_items", "label").alias("labels"),
        *[_field_array("_items", f"v{i}").alias(n) for i, n in enumerate(value_names)],
    )


def _field_array(items: str, field: str) -> Column:
    return F.transform(items, lambda x: x[field])


def json_array(df: DataFrame, order: Sequence[Column | str]) -> Column:
    """Aggregate expression: all rows of ``df`` as one JSON array of objects in
    ``order``.  Spark writes non-ASCII text as itself and dates as yyyy-MM-dd."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[F.col(c) for c in df.columns])
    item = F.struct(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)]).alias("k"),
                    row.alias("r"))
    return F.to_json(F.transform(F.sort_array(F.collect_list(item)), lambda x: x["r"]),
                     {"ignoreNullFields": "false"})
