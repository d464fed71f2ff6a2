"""The corpus pipeline over made-up documents with one planted case for each stage."""

import corpus_pipeline

from gridlens.llm.shared import new_folder


def test_each_stage_decides(spark):
    plain = {i: " ".join(f"w{i}x{j}" for j in range(40)) for i in range(20)}
    leaked = " ".join(f"item{j}" for j in range(30))
    texts = {**plain, 20: plain[3] + " end", 21: "123 456", 22: "before " + leaked, 23: "write to made.up@mail.example.com today"}
    folder = new_folder(spark, "tables")
    docs = spark.createDataFrame([(i, t, "en", "src0", len(t)) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert found.keys() == {*range(20), 23}
    assert all(found[i] == plain[i] for i in plain) and "made.up@" not in found[23]
    assert corpus_pipeline.run(spark, folder).where("size(ids) > 0").count() == 21


def test_texts_in_unknown_languages(spark):
    texts = [("plain words of a known language", "en"), ("more words of a known language", None), ("совсем другие буквы", None), ("12", "en"), (None, None)]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "doc_id bigint, text string, lang string")
    languages = lambda docs: {r["doc_id"]: r["lang"] for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert languages(docs) == {0: "en", 1: "en"}
    assert languages(docs.where("lang is null")) == {1: None, 2: None}
    assert languages(docs.limit(0)) == {}
