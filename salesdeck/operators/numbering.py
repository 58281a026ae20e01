"""Dense numbering of rows in a total order without a one-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by a global sort, written as a
checkpoint so the partition contents are fixed, counted per partition (one
small row per partition), and numbered as
``start + rows in earlier partitions + position in the partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.sources.sinks import shared_folder

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_in_order(
    df: DataFrame, order: Sequence[Column | str], start: int | Column, name: str = "row_no"
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique column).  ``start``
    is the first number, or a column of ``df`` holding it."""
    spark = df.sparkSession
    start = F.lit(start) if isinstance(start, int) else start
    shared_folder(spark)  # a checkpoint folder must be set
    ranged = df.sort(*order).checkpoint(eager=True)
    pos = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _POSITION_BITS)
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    # one row per partition of ``ranged``: a size bounded by the partition count
    numbered = pos.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (start + F.col("_before")
         + (F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS))).cast("bigint"),
    )
    return numbered.drop("_mid", "_part", "_before")
