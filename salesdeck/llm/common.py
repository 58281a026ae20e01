"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.sources.sinks import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    so later readers neither recompute it nor depend on any executor."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def one_space(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def numbered_within(df: DataFrame, groups: Sequence[str], tie: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``groups``.

    Every group is spread over as many parts as the session has shuffle
    partitions by a hash of ``tie``; parts are counted first and each row gets
    the rows of earlier parts plus its place in its own part.  One group may
    hold most rows without ending in one task.  ``df`` is read twice, so pass a
    settled one."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*tie), F.lit(parts)))
    keys = [*groups, "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*tie)) - 1
    return (dealt.join(offsets, keys)
            .withColumn(name, (F.col("_before") + place).cast("bigint"))
            .drop("_part", "_before"))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Other hashes for ``keys``, one for each."""
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9FB21C651E98DF25)
    return keys ^ keys >> np.uint64(29)


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on: the
    upper bytes of counts and of sorted hashes compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()
