"""The document pipeline: from raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage reads what its predecessor
wrote and keeps the columns of ``documents``; the last one returns the place of
every piece of a document in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck.llm.common import read_table
from salesdeck.llm.decontaminate import without_benchmark
from salesdeck.llm.exact import exact_copies
from salesdeck.llm.language import in_known_languages, learn_languages
from salesdeck.llm.packing import pack_documents, word_tokenizer_file
from salesdeck.llm.simhash import near_copies
from salesdeck.sources.sinks import materialize, new_output_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages that labelled documents have.  Null
    texts and texts without a letter go; repeated rows share one fate."""
    return in_known_languages(docs, learn_languages(docs))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those ids; rows without an id stay.  The ids are written
    first, so Spark knows their size when it picks the join."""
    dropped = materialize(ids.select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; white space does not count.  Null and
    empty texts are equal, and rows repeated under one id stay together."""
    return _without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies.  Texts without a word are one group;
    rows repeated under one id stay together."""
    return _without(docs, near_copies(docs).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark.  Null and empty texts contain
    none; repeated rows share one fate."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens.  Null and empty texts
    take one token, and repeated rows each have a place."""
    return pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage over the documents of ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    target = new_output_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
