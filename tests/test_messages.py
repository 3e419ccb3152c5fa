"""Message decoding and encoding against a plain Python reading of the bytes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from textsignal.plans import topics as T


def _records(data_dir):
    return pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()


def _object(value):
    if value is None:
        return "null", None
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def expected_envelope(value):
    reason, obj = _object(value)
    if reason:
        return reason, None
    i = obj.get("id")
    if "id" not in obj or isinstance(i, bool) or not isinstance(i, int) or not -(2**63) <= i < 2**63:
        return "bad_field", None
    if "text" in obj and obj["text"] is not None and not isinstance(obj["text"], str):
        return "bad_field", None
    ts = obj.get("timestamp")
    ts = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    return None, (i, obj.get("text"), ts)


def expected_row(value, fields=("id", "keyword", "location", "text")):
    reason, obj = _object(value)
    if reason:
        return reason, None
    for f in fields:
        if f in obj and obj[f] is not None and not isinstance(obj[f], str):
            return "bad_field", None
    return None, tuple(obj.get(f) for f in fields)


def test_parse_message_matches_python(spark, sf001):
    got = sorted(
        (r.partition, r.offset, r.id, r.text, r.timestamp, r.corrupt)
        for r in T.parse_message(spark, sf001).collect()
    )
    want = []
    for rec in _records(sf001):
        if rec["topic"] != T.ENVELOPE_TOPIC:
            continue
        reason, vals = expected_envelope(rec["value"])
        vals = vals or (None, None, None)
        want.append((rec["partition"], rec["offset"], *vals, reason is not None))
    assert got == sorted(want)


def test_parse_row_message_matches_python(spark, sf001):
    got = sorted(
        (r.partition, r.offset, r.id, r.keyword, r.location, r.text, r.corrupt)
        for r in T.parse_row_message(spark, sf001).collect()
    )
    want = []
    for rec in _records(sf001):
        if rec["topic"] != T.ROW_TOPIC:
            continue
        reason, vals = expected_row(rec["value"])
        vals = vals or (None, None, None, None)
        want.append((rec["partition"], rec["offset"], *vals, reason is not None))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_quarantine_reasons_match_python(spark, sf001):
    got = sorted(
        (r.topic, r.partition, r.offset, bytes(r.value) if r.value is not None else None, r.reason)
        for r in T.quarantine_bad_messages(spark, sf001).collect()
    )
    want = []
    for rec in _records(sf001):
        check = {T.ENVELOPE_TOPIC: expected_envelope, T.ROW_TOPIC: expected_row}.get(rec["topic"])
        if check is None:
            continue
        reason, _ = check(rec["value"])
        if reason:
            want.append((rec["topic"], rec["partition"], rec["offset"], rec["value"], reason))
    assert got == sorted(want)
    assert {r[-1] for r in got} >= {"null", "not_object", "bad_field"}


def test_hand_made_envelopes(spark):
    from textsignal.operators.records import parse_envelopes

    # Made-up message bytes covering each rejection reason.
    vals = [
        b'{"id":1,"text":"\xc3\xa9","timestamp":1704067200.25}',
        b'{"id":2}',
        b"{bad",
        b'{"id":"7","text":"x"}',
        None,
        b"",
        b"\xff\xfe",
        b"[1,2]",
        b"5",
        b'{"id":3,"text":5}',
        b'{"id":4,"text":null,"timestamp":"12","lang":"en"}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "offset long, value binary")
    rows = {r.offset: r for r in parse_envelopes(df, keep=("offset",)).collect()}
    assert (rows[0].id, rows[0].text, rows[0].timestamp, rows[0].corrupt) == (1, "é", 1704067200.25, False)
    assert (rows[1].id, rows[1].text, rows[1].corrupt) == (2, None, False)
    assert [rows[i].reason for i in range(2, 10)] == [
        "not_object", "bad_field", "null", "not_object", "not_utf8", "not_object", "not_object", "bad_field",
    ]
    assert (rows[10].id, rows[10].text, rows[10].timestamp, rows[10].corrupt) == (4, None, None, False)


def test_encode_row_json_round_trips(spark, sf001):
    posts = {r["post_id"]: r for r in pq.read_table(os.path.join(sf001, "posts.parquet")).to_pylist()}
    rows = T.encode_row_json(spark, sf001).collect()
    assert len(rows) == len(posts)
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        src = posts[r.post_id]
        assert obj["post_id"] == str(src["post_id"])
        for f in ("handle", "text", "keyword", "location", "lang", "source"):
            assert obj[f] == (src[f] if src[f] is not None else "")
        back = dt.datetime.fromisoformat(obj["created_at"])
        assert back == src["created_at"]
    assert any("\\u" not in bytes(r.value).decode("utf-8") and any(ord(ch) > 127 for ch in bytes(r.value).decode("utf-8")) for r in rows)


def test_encode_envelope_numbers_before_dropping(spark, sf001):
    posts = sorted(pq.read_table(os.path.join(sf001, "posts.parquet")).to_pylist(), key=lambda r: r["post_id"])
    want = {
        p["post_id"]: (i, p["text"], p["created_at"])
        for i, p in enumerate(posts)
        if p["text"] is not None
    }
    rows = T.encode_envelope(spark, sf001).collect()
    assert len(rows) == len(want)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        i, text, created = want[r.post_id]
        assert obj["id"] == i and obj["text"] == text
        micros = (created - epoch) // dt.timedelta(microseconds=1)
        assert round(obj["timestamp"] * 1_000_000) == micros


def test_topic_quality_report_matches_python(spark, sf001):
    from collections import defaultdict

    got = {(r.topic, r.partition): tuple(r)[2:] for r in T.topic_quality_report(spark, sf001).collect()}
    deliveries = defaultdict(int)
    distinct = {}
    for rec in _records(sf001):
        deliveries[(rec["topic"], rec["partition"])] += 1
        distinct[(rec["topic"], rec["partition"], rec["offset"])] = rec
    want = {}
    for key, n in deliveries.items():
        recs = [r for (t, p, _), r in distinct.items() if (t, p) == key]
        check = {T.ENVELOPE_TOPIC: expected_envelope, T.ROW_TOPIC: expected_row}.get(key[0])
        rejected = sum(1 for r in recs if check and check(r["value"])[0])
        offs = [r["offset"] for r in recs]
        want[key] = (n, len(recs), n - len(recs), sum(r["value"] is None for r in recs), rejected,
                     min(offs), max(offs), max(offs) - min(offs) + 1 - len(recs))
    assert got == want
