"""The stages one after another on the smallest tables."""

import corpus_pipeline
from encore.llm import jobs
from tests.conftest import data_dir


def test_stages_keep_columns_and_reach_packed_sequences(spark):
    base = data_dir("sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    docs, left = documents, documents.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == documents.columns and 0 < docs.count() <= left
        left = docs.count()
    words = sum(len((r.text or "").split()) for r in docs.collect())
    assert corpus_pipeline.pack(spark, docs, base).selectExpr("sum(n_words)").first()[0] == words
    assert corpus_pipeline.run(spark, base).selectExpr("sum(n_words)").first()[0] == words


def test_repeated_passages_come_with_every_deduplicated_text(spark):
    base = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = jobs.repeated_passages(spark, base).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        cut = sum(p.end - p.start for p in r.repeats)
        assert len(r.deduplicated or "") == len(texts[r.doc_id] or "") - cut
