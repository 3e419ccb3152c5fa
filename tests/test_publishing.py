"""Posts and predictions published to topics."""

from __future__ import annotations

import json
from collections import Counter

from textsignal.plans import topics as T
from textsignal.streaming import topics as S


def test_row_messages_hold_every_post(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/posts.parquet").drop("created_at").collect()
    want = Counter(tuple("" if v is None else str(v) for v in r) for r in posts)
    for job in (T.publish_row_messages, T.topic_publish):
        sent = job(spark, sf0001).select("key", "value", "topic").collect()
        assert {(r.key, r.topic) for r in sent} == {(None, "test-tweets")}
        messages = [json.loads(bytes(r.value)) for r in sent]
        assert Counter(tuple(m[c] for c in posts[0].asDict()) for m in messages) == want


def test_predictions_equal_the_scored_stream(spark, sf0001):
    sent = [json.loads(bytes(r.value)) for r in S.publish_predictions(spark, sf0001).collect()]
    scored = S.score_topic_stream(spark, sf0001).collect()
    fields = ("id", "prediction", "confidence", "disaster_label")
    assert Counter(tuple(m[f] for f in fields) for m in sent) == Counter(tuple(r[f] for f in fields) for r in scored)
