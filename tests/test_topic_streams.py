"""Topic streams give the same rows as the equivalent batch query."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textsignal.operators import records as R
from textsignal.plans import posts as P
from textsignal.plans import topics as T
from textsignal.streaming import runner
from textsignal.streaming import topics as S


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def _batch_scored(spark, data_dir, topic=S.ENVELOPE_TOPIC, model="lex-disaster-v2"):
    records = T.topic_records(spark, data_dir, topic)
    scored, rejects = S.score_envelopes(records, P.lexicon(spark, data_dir, model))
    return scored, rejects


def test_topic_source_equals_table(spark, sf001):
    got = S.topic_source(spark, sf001)
    want = T.topic_records(spark, sf001, S.ROW_TOPIC)
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_score_topic_stream_equals_batch(spark, sf001):
    got = S.score_topic_stream(spark, sf001)
    want, _ = _batch_scored(spark, sf001)
    cols = ["id", "text", "prediction", "confidence", "disaster_label", "result"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.count() == T.parse_message(spark, sf001).filter(~F.col("corrupt")).count()


def test_label_counts_stream_equals_batch(spark, sf001):
    got = {r.disaster_label: r["count"] for r in S.stream_label_counts(spark, sf001).collect()}
    want, _ = _batch_scored(spark, sf001)
    assert got == dict(Counter(r.disaster_label for r in want.collect()))


def test_upsert_keeps_latest_record_per_id(spark, sf001, scratch_dir):
    topic = S.records_topic(sf001, S.ENVELOPE_TOPIC)
    model = P.lexicon(spark, sf001, "lex-disaster-v2")
    out, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    runner.finish(S.upsert_job(spark, topic, model, out, ckpt))
    first = _rows(S.read_upserted(spark, out), S.SCORED_ENVELOPE_COLUMNS + ["partition", "offset"])
    # Reading the whole topic again from a new checkpoint changes nothing.
    runner.finish(S.upsert_job(spark, topic, model, out, ckpt + "2"))
    again = _rows(S.read_upserted(spark, out), S.SCORED_ENVELOPE_COLUMNS + ["partition", "offset"])
    assert first == again
    want, _ = _batch_scored(spark, sf001)
    latest = {}
    for r in want.collect():
        if r.id not in latest or (r.partition, r.offset) > (latest[r.id].partition, latest[r.id].offset):
            latest[r.id] = r
    assert first == Counter(
        tuple(r[c] for c in S.SCORED_ENVELOPE_COLUMNS + ["partition", "offset"]) for r in latest.values()
    )


def test_alerts_are_confident_positives(spark, sf001):
    got = S.stream_confident_alerts(spark, sf001)
    want, _ = _batch_scored(spark, sf001)
    want = want.filter((F.col("prediction") == 1) & (F.col("confidence") > 0.8))
    cols = ["id", "text", "confidence", "result", "partition", "offset"]
    assert _rows(got, cols) == _rows(want, cols)


def test_archive_lines_are_messages(spark, sf001):
    got = Counter(r.message for r in S.archive_topic(spark, sf001).collect())
    table = pq.read_table(os.path.join(sf001, "topic_records.parquet")).to_pylist()
    want = Counter(
        (r["value"].decode("utf-8", "replace") if r["value"] is not None else "")
        for r in table
        if r["topic"] == S.ROW_TOPIC
    )
    assert sum(got.values()) == sum(want.values())


def test_score_row_messages_stream(spark, sf001):
    got = S.score_row_messages_stream(spark, sf001)
    parsed = R.parse_row_messages(T.topic_records(spark, sf001, S.ROW_TOPIC))
    n = parsed.filter(~F.col("corrupt") & F.col("text").isNotNull()).count()
    assert got.count() == n


def test_publish_envelopes_round_trip(spark, sf001, scratch_dir):
    rows = T.publish_envelopes(spark, sf001, os.path.join(scratch_dir, "topic")).collect()
    texts = Counter(json.loads(bytes(r.value))["text"] for r in rows)
    posts = pq.read_table(os.path.join(sf001, "posts.parquet")).to_pylist()
    assert texts == Counter(p["text"] for p in posts if p["text"] is not None)
    assert all(r.key is None and r.topic == S.ENVELOPE_TOPIC for r in rows)
