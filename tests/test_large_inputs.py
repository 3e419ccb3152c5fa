"""Large lexicons, tables of many files, late files and broken messages."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from textsignal.functions import messages as M
from textsignal.operators.lexicon import classify, classify_confident, lexicon_from_weights
from textsignal.plans import models, posts
from textsignal.streaming import topics as S


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_terms_without_weight_change_nothing(spark, sf0001, scratch_dir):
    terms = spark.read.parquet(f"{sf0001}/model_terms.parquet")
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    extra = spark.range(5000).select(F.lit(posts.DEFAULT_MODEL).alias("model_name"), F.concat(F.lit("zz"), letters).alias("term"), F.lit(0.0).alias("weight"))
    terms.unionByName(extra).write.parquet(f"{scratch_dir}/model_terms.parquet")
    for name in ("posts", "models"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    for job in (posts.classify_text, posts.format_result, models.classify_with_fallback):
        assert _rows(job(spark, scratch_dir)) == _rows(job(spark, sf0001))


def test_infinite_scores_are_not_confident(spark):
    model = lexicon_from_weights({"fire": float("inf"), "flood": 9.0}, bias=-1.0, max_tokens=10)
    docs = spark.createDataFrame([("fire",), ("flood",)], "text string")
    assert [r.text for r in classify_confident(docs, model).collect()] == ["flood"]
    assert {r.text: r.status for r in classify(docs, model).collect()} == {"fire": "error", "flood": "ok"}


def test_topic_table_of_many_files(spark, sf0001, scratch_dir):
    table = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    table.repartition(5).write.parquet(f"{scratch_dir}/topic_records.parquet")
    want = table.where(F.col("topic") == S.ROW_TOPIC).select("partition", "offset", "value")
    found = S.topic_source(spark, scratch_dir).select("partition", "offset", "value")
    assert _rows(found) == _rows(want) and want.count() > 0


def test_text_after_the_object_is_malformed(spark):
    # Deliberately broken messages.
    values = ['{"id":1,"text":"a"}', ' {"id":1} \n', '{"id":1,"text":"a"} junk', '{"id":1},{"id":2}', '{"id":1}]', '[{"id":1}]', "", "{bad"]
    rows = spark.createDataFrame([(v,) for v in values], "value string").withColumn("value", F.col("value").cast("binary"))
    parsed = M.parse_envelope("value")
    found = [r.id for r in rows.select(parsed["id"].alias("id")).collect()]
    assert found == [1, 1] + [None] * 6
