"""The whole pipeline over the smallest data set."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from textsignal.llm.tables import written


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "stage-of-test")
        assert docs.columns == columns, name
        assert 0.6 * before < docs.count() <= before, name
    tokens = corpus_pipeline.tokenize(spark, docs, sf0001)
    assert tokens.count() == docs.count()


def test_each_stage_removes_its_own_cases(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    stages = dict(corpus_pipeline.STAGES)
    kept = {r.doc_id for r in stages["quality classifier"](spark, source, sf0001).collect()}
    good = {i for i, q in quality.items() if q == 1}
    assert len(good & kept) >= 0.98 * len(good) and len(kept & (quality.keys() - good)) <= 0.1 * len(quality.keys() - good)

    item = next(r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 20)
    words = [f"word{i}" for i in range(80)]
    texts = ["first\nsecond\nthird\nown", "start\nfirst\nsecond\nthird", " ".join(words), " ".join([*words, "more"]), f"Some talk and then {item} and more talk", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "made", 0) for i, t in enumerate(texts)], source.schema)
    assert {r.doc_id: r.text for r in stages["line dedup"](spark, docs, sf0001).collect()}[1] == "start"
    assert {r.doc_id for r in stages["SimHash near-dedup"](spark, docs, sf0001).collect()} == {0, 1, 2, 4, 5}
    assert {r.doc_id for r in stages["benchmark decontamination"](spark, docs, sf0001).collect()} == {0, 1, 2, 3, 5, 6}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == source.columns, name
