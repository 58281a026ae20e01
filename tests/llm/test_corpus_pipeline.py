"""The whole document pipeline on small tables."""

import duckdb

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        counts = [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns, name
            docs = kept.checkpoint()
            counts.append(docs.count())
        assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
        texts = [" ".join((r["text"] or "").split()) for r in docs.collect()]
        assert len(set(texts)) == len(texts)


def test_run_packs_what_is_left(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    known = {r[0] for r in duckdb.sql(f"SELECT doc_id FROM '{sf001}/documents.parquet'").fetchall()}
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= known
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_an_empty_table_passes_every_stage_after_learning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
