"""Windowed keyword alert counts over a topic stream with a watermark."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textsignal.functions import scores as SC
from textsignal.operators import records as R
from textsignal.operators.lexicon import classify, lexicon_from_weights
from textsignal.plans import posts as P
from textsignal.plans import topics as T
from textsignal.sources.topics import folder_topic
from textsignal.streaming import runner
from textsignal.streaming import topics as S

TOPIC = "alerts-in"


def _at(hh: int, mm: int) -> datetime:
    return datetime(2024, 5, 1, hh, mm, tzinfo=timezone.utc)


def _record(partition, offset, ts, keyword, text, raw=None):
    value = raw if raw is not None else json.dumps(
        {"id": str(offset), "keyword": keyword, "location": "", "text": text}
    )
    return {
        "key": None,
        "value": value.encode("utf-8"),
        "topic": TOPIC,
        "partition": partition,
        "offset": offset,
        "timestamp": ts,
        "timestampType": 0,
    }


def _write_segment(folder, name, rows, mtime):
    schema = pa.schema(
        [
            ("key", pa.binary()),
            ("value", pa.binary()),
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("timestampType", pa.int32()),
        ]
    )
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (mtime, mtime))


def test_watermark_drops_late_records_and_counts_replays_once(spark, scratch_dir):
    # Made-up records in three micro-batches: replays, a malformed message, an
    # encoded keyword, and late records in the last batch.
    folder = os.path.join(scratch_dir, "topic")
    os.makedirs(folder)
    first = [
        _record(0, 0, _at(10, 5), "forest%20fire", "fire on the hill"),
        _record(0, 1, _at(10, 40), "forest fire", "big fire"),
        _record(0, 1, _at(10, 40), "forest fire", "big fire"),
        _record(0, 2, _at(12, 10), "", "fire"),
        _record(0, 3, _at(12, 20), "flood", "calm day"),
        _record(0, 4, _at(11, 0), "flood", "", raw="not json"),
    ]
    second = [
        _record(1, 0, _at(11, 50), "forest%20fire", "fire"),
        _record(0, 2, _at(12, 10), "", "fire"),
        _record(1, 1, _at(12, 15), "forest%20fire", "fire again"),
    ]
    third = [
        _record(0, 5, _at(9, 30), "storm", "fire"),
        _record(0, 1, _at(10, 40), "forest fire", "big fire"),
        _record(1, 2, _at(11, 40), "heat wave", "fire"),
    ]
    for i, rows in enumerate([first, second, third]):
        _write_segment(folder, f"seg-{i}.parquet", rows, 1_700_000_000 + 100 * i)
    topic = folder_topic(folder, TOPIC, segment_records=len(first))
    model = lexicon_from_weights({"fire": 6.0}, bias=-3.0, max_tokens=64)

    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    runner.finish(
        S.keyword_alerts_job(spark, topic, model, out, ckpt, delay="1 hour", max_records_per_trigger=len(first))
    )
    got = {(r.window_start.hour, r.keyword): r.alerts for r in S.read_keyword_alerts(spark, out).collect()}
    # The first batch sets the watermark to 11:20; records behind it that
    # arrive once it is in effect (09:30, and the 10:40 replay) are not counted.
    assert got == {
        (10, "forest fire"): 2,
        (12, ""): 1,
        (11, "forest fire"): 1,
        (12, "forest fire"): 1,
        (11, "heat wave"): 1,
    }
    assert spark.read.parquet(out).select("epoch").distinct().count() >= 3


def test_keyword_alert_stream_equals_batch(spark, sf001):
    got = S.stream_keyword_alert_counts(spark, sf001)
    model = P.lexicon(spark, sf001, "lex-disaster-v1")
    records = T.topic_records(spark, sf001, S.ROW_TOPIC).select("partition", "offset", "timestamp", "value").distinct()
    parsed = R.parse_row_messages(records, keep=("timestamp",)).filter(~F.col("corrupt") & F.col("text").isNotNull())
    confident = classify(parsed, model, "text").filter(SC.passes_threshold("prediction", "confidence", model.threshold))
    keyword = F.coalesce(F.try_url_decode("keyword"), F.col("keyword"), F.lit(""))
    want = confident.groupBy(F.window("timestamp", "1 hour").alias("w"), keyword.alias("keyword")).count()
    assert sorted((r.window_start, r.keyword, r.alerts) for r in got.collect()) == sorted(
        (r.w.start, r.keyword, r["count"]) for r in want.collect()
    )
