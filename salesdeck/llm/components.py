"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import settled


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``larger_only``: every larger neighbour is linked (the node itself stays
    where it is); otherwise the node and its smaller neighbours are."""
    if larger_only:
        around = edges.union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a"), F.least("a", "m").alias("m"))
    joined = around.join(smallest, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``edges`` has two bigint columns.  Large-star and small-star steps
    alternate until every node links straight to its component's smallest
    node; each round is written to the shared checkpoint folder.  Rows with a
    null end are left out; an empty graph gives an empty table."""
    a, b = edges.columns
    links = settled(edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b"))
                    .where("a <> b").distinct())
    mark = None
    while True:
        links = settled(_towards_smallest(_towards_smallest(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
