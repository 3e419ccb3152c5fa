"""Sinks fed by one stream, the paced replay and the table of latest rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from textsignal.operators.inference import ModelSpec
from textsignal.operators.lexicon import lexicon_from_weights
from textsignal.plans import posts as P
from textsignal.plans import topics as T
from textsignal.sources.latest_rows import LatestRows
from textsignal.sources.topics import Topic, folder_topic
from textsignal.streaming import runner
from textsignal.streaming import topics as S
from textsignal.streaming.replay import paced_topic_replay, replay


def _messages(first: int, last: int) -> list[tuple]:
    return [(None, f'{{"id": {i}, "text": "text {i}"}}'.encode(), "made", 0, i, None, 0) for i in range(first, last)]


def test_fanout_scores_each_record_once_and_survives_a_restart(spark, scratch_dir):
    scored = spark.sparkContext.accumulator(0)

    class Counting:
        def predict_logits(self, texts):
            scored.add(len(texts))
            return np.array([[0.0, 1.0]] * len(texts))

    topic, out = folder_topic(f"{scratch_dir}/topic", "made"), f"{scratch_dir}/out"
    schema = S.RECORD_SCHEMA
    for first, last in ((0, 70), (70, 100)):
        spark.createDataFrame(_messages(first, last), schema).write.mode("append").parquet(topic.folder)
        queries = S.fanout_job(spark, topic, ModelSpec("counting", Counting), out, f"{scratch_dir}/checkpoint")
        queries[0].processAllAvailable()
        queries[1].processAllAvailable()
        printed = sum(p.numInputRows for p in queries[1].recentProgress)
        assert not queries[0].awaitTermination(1) and queries[1].isActive
        runner.drain(*queries)
        assert printed == last - first
        assert scored.value == last
        assert sorted(r.id for r in spark.read.parquet(out).collect()) == [*range(last)]


def test_sinks_hold_every_message(spark, sf0001):
    values = [r.value for r in T.topic_records(spark, sf0001, S.ROW_TOPIC).select(F.col("value").cast("string").alias("value")).collect()]
    lines = Counter(line for v in values for line in (v or "").split("\n"))
    assert Counter(r.message for r in S.archive_topic(spark, sf0001).collect()) == lines
    assert Counter(r.value for r in S.text_sink(spark, sf0001).collect()) == lines
    assert Counter(r.message for r in S.console_sink(spark, sf0001).collect()) == Counter(values)
    assert Counter(r.message for r in T.decode_message(spark, sf0001).collect()) >= Counter(values)


def _printed(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]


def _topic_with_a_long_message(spark, folder: str) -> tuple[Topic, list[str]]:
    """Messages made up for the test, one of them far longer than the others."""
    texts = [f"text {i}\tä" for i in range(200)] + ["long " * 4000]
    rows = [(None, json.dumps({"id": i, "text": t}).encode(), "made", 0, i, None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, S.RECORD_SCHEMA).coalesce(1).write.parquet(folder)
    return folder_topic(folder, "made"), texts


def test_an_archived_topic_is_printed_whole_and_without_padding(spark, scratch_dir, capsys):
    topic, texts = _topic_with_a_long_message(spark, f"{scratch_dir}/topic")
    runner.drain(*S.archive_job(spark, topic, f"{scratch_dir}/text", f"{scratch_dir}/checkpoint"))
    assert sorted(json.loads(r["value"])["text"] for r in _printed(capsys)) == sorted(texts)


def test_a_console_prints_each_message_once_without_padding(spark, scratch_dir, capsys):
    topic, texts = _topic_with_a_long_message(spark, f"{scratch_dir}/topic_records.parquet")
    S.console_sink(spark, scratch_dir, topic.name)
    assert sorted(json.loads(r["message"])["text"] for r in _printed(capsys)) == sorted(texts)


def test_a_console_stores_no_copy_of_the_messages(spark, scratch_dir, monkeypatch):
    topic, texts = _topic_with_a_long_message(spark, f"{scratch_dir}/topic_records.parquet")
    monkeypatch.setattr(S, "_folders", lambda spark, name: f"{scratch_dir}/{name}")
    assert S.console_sink(spark, scratch_dir, topic.name).count() == len(texts)
    assert os.listdir(f"{scratch_dir}/console") == ["checkpoint"]


def test_a_fanout_prints_its_scored_rows_without_padding(spark, scratch_dir, capsys):
    topic, texts = _topic_with_a_long_message(spark, f"{scratch_dir}/topic")
    model = lexicon_from_weights({"long": 1.0}, bias=-1.0, max_tokens=10)
    runner.drain(*S.fanout_job(spark, topic, model, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    printed = sorted(_printed(capsys), key=lambda r: r["id"])
    assert [r["text"] for r in printed] == texts
    assert [r["prediction"] for r in printed] == [0] * 200 + [1]
    assert all(name.endswith((".zstd.parquet", ".crc", "_spark_metadata")) for name in os.listdir(f"{scratch_dir}/out"))


def test_stream_fanout_equals_the_scored_stream(spark, sf0001):
    rows = lambda df: Counter(tuple(r) for r in df.select(*S.SCORED_ENVELOPE_COLUMNS).collect())
    scored, _ = S.score_envelopes(T.topic_records(spark, sf0001, S.ENVELOPE_TOPIC), P.lexicon(spark, sf0001, "lex-disaster-v2"))
    assert rows(S.stream_fanout(spark, sf0001)) == rows(scored)


def test_replay_is_paced_and_complete(spark, sf0001):
    records = T.topic_records(spark, sf0001, S.ENVELOPE_TOPIC).select("timestamp", "partition", "offset", "value")
    log = sorted(paced_topic_replay(spark, sf0001, pause_seconds=1.5).collect())
    ordered = sorted(records.collect(), key=lambda r: r[:3])
    size = math.ceil(len(ordered) / 10)
    parts = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    assert [(r.batch_id, r.n_records, r.first_timestamp, r.last_timestamp) for r in log] == [(i, len(p), p[0].timestamp, p[-1].timestamp) for i, p in enumerate(parts, 1)]
    assert all((b.started_at - a.started_at).total_seconds() >= 1.5 for a, b in zip(log, log[1:]))
    scored, rejects = S.score_envelopes(T.topic_records(spark, sf0001, S.ENVELOPE_TOPIC), P.lexicon(spark, sf0001, "lex-disaster-v2"))
    assert sum(r.n_positive for r in log) == scored.where("prediction = 1").count() and sum(r.n_rejected for r in log) == rejects.count()


def test_replay_of_an_empty_topic(spark, sf0001, scratch_dir):
    records = T.topic_records(spark, sf0001, "no such topic")
    assert replay(records, P.lexicon(spark, sf0001), scratch_dir).collect() == []


def test_latest_rows_stay_while_the_table_is_compacted(spark, scratch_dir):
    table = LatestRows(spark, scratch_dir, appends_per_version=3)
    want: dict[int, tuple[int, int]] = {}
    for step in [*range(8), *range(8)]:
        rows = [(i, i % 2, 10 * step + i, f"{step}") for i in range(step, step + 4)]
        table.append(spark.createDataFrame(rows, "id long, partition int, offset long, text string"))
        want |= {i: max(want.get(i, (0, 0)), (p, o)) for i, p, o, _ in rows}
        found = {r.id: (r.partition, r.offset) for r in LatestRows(spark, scratch_dir).read().collect()}
        assert found == want
        # A folder has the compacted rows, and those appended since.
        assert len([f for f in os.listdir(table.folder) if f.startswith("part-")]) <= 8 * 3 + 8
