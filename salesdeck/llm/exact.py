"""Exact copies of documents, found by progressive refinement.

Documents can only be equal when their lengths are, then the hashes of their
beginnings, then the hashes of their whole texts.  A first pass groups lengths
and beginnings.  The groups with more than one document are marked in a bitmap
of fixed size, which every task gets, so that the second pass hashes whole
texts of the surviving groups only and no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import one_space, read_table, settled

BITS_PER_ROW = 32768
BITMAP_ROWS = 2048  # of 4 KB each: at most 8 MB reach an executor, at any input size


def _slot(size: Column, head: Column) -> Column:
    return F.pmod(F.xxhash64(size, head), F.lit(BITS_PER_ROW * BITMAP_ROWS))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: Sequence[Column] = (), head_chars: int = 200) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, and ``carry``.

    Texts are equal when identical after each run of ASCII white space became
    one space; a null text counts as empty, and empty texts equal each other.
    The smallest id of equal texts stays.  Rows repeated under one id are one
    document and stay together; rows without an id stay only where their whole
    group has none.  ``carry`` columns may use ``_text``, the normalised text.
    """
    texts = docs.select(F.col(id_col).alias("_id"), one_space(F.col(text_col)).alias("_text"))
    measured = texts.select("_id", "_text", F.length("_text").alias("_size"),
                            F.xxhash64(F.substring("_text", 1, head_chars)).alias("_head"))
    shared = measured.groupBy("_size", "_head").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    slots = shared.select(_slot(F.col("_size"), F.col("_head")).alias("_slot"))
    bitmap = slots.groupBy(F.expr(f"_slot div {BITS_PER_ROW}").alias("_row")).agg(
        F.bitmap_construct_agg(F.expr(f"_slot % {BITS_PER_ROW}")).alias("_bits"))
    slot = _slot(F.col("_size"), F.col("_head"))
    marked = measured.withColumn("_slot", slot).join(
        F.broadcast(bitmap), F.expr(f"_slot div {BITS_PER_ROW}") == F.col("_row"), "left")
    byte = F.conv(F.hex(F.expr(f"substring(_bits, cast(_slot % {BITS_PER_ROW} div 8 + 1 as int), 1)")), 16, 10)
    survives = F.coalesce(F.expr("shiftright(cast({} as int), cast(_slot % 8 as int)) & 1 = 1".format("_byte")),
                          F.lit(False))
    hashed = settled(marked.withColumn("_byte", byte).select(
        "_id", F.when(survives, F.sha2("_text", 256)).alias("_full"), *carry))
    copies = (hashed.where("_full is not null").groupBy("_full")
              .agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    kept = F.col("_keep").isNull() | F.coalesce(F.col("_id") == F.col("_keep"), F.lit(False))
    extra = [c for c in hashed.columns if c not in ("_id", "_full")]
    # texts that are surely unique join by their id, so that they don't meet in one task
    key = F.coalesce("_full", F.col("_id").cast("string"))
    return hashed.withColumn("_key", key).join(copies.withColumnRenamed("_full", "_key"), "_key", "left").select(
        F.col("_id").alias(id_col), F.coalesce("_keep", "_id").alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("bigint").alias("group_size"), kept.alias("kept"), *extra)


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and its text's SHA-256."""
    return exact_copies(read_table(spark, folder, "documents"),
                        carry=[F.sha2("_text", 256).alias("text_sha256")])


EXACT_COPY_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""
