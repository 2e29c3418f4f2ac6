from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    given = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == before.columns, name
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert ids <= given and len(ids) > 0.4 * len(given), name
        given = ids
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == given


def test_odd_tables(spark, sf0001):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (2, "", None, None, 0), (3, "a word or two", "en", "s", 13)]
    for docs in (spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], DOCUMENTS)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf0001).collect()


def test_documents_without_an_id_stay(spark, sf0001):
    rows = [(None, "a clean text of seven words here", "en", "s", 32), (3, "some other words that nobody wrote before", "en", "s", 41)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix_sources):
        assert {r["doc_id"] for r in stage(spark, docs, sf0001).collect()} == {None, 3}
