"""Grouping text the way the warehouse collation compares it.

Labels such as category, region, payment method and product name group when
they are equal after compatibility decomposition, removal of combining marks
and case folding; the group shows its smallest stored spelling in code-point
order (Spark compares strings by UTF-8 bytes, which is code-point order).

The input is already aggregated on the stored spelling, so the Python key
function runs once per distinct spelling, not once per sale; the regroup is a
second, small aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.text import collation_key


def regroup_by_collation(
    df: DataFrame,
    labels: Sequence[str],
    sums: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Merge rows whose ``labels`` are collation-equal.

    ``sums`` are additive measures summed again (null only when every merged
    value is null) and keep their type; ``keys`` are grouped as stored.
    Output columns: ``keys``, ``labels`` (smallest spelling), ``sums``."""
    key_cols = [f"_ck_{c}" for c in labels]
    keyed = df.select(
        *keys, *labels, *sums,
        *[collation_key(F.col(c)).alias(k) for c, k in zip(labels, key_cols)],
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    merged = keyed.groupBy(*keys, *key_cols).agg(
        *[F.min(c).alias(c) for c in labels],
        *[F.sum(c).cast(types[c]).alias(c) for c in sums],
    )
    return merged.select(*keys, *labels, *sums)
