"""Topic record hygiene against reference SQL."""

from __future__ import annotations

from textsignal.plans import topics as T
from textsignal.plans import topics_sql as Q
from tests.oracle import assert_same, duck


def test_dedupe_replayed_records(spark, sf001):
    assert_same(T.dedupe_replayed_records(spark, sf001), duck(sf001), Q.DEDUPE_REPLAYED_RECORDS_SQL)


def test_duplicate_messages(spark, sf001):
    assert_same(T.duplicate_messages(spark, sf001), duck(sf001), Q.DUPLICATE_MESSAGES_SQL)


def test_dedupe_on_odd_rows(spark):
    from textsignal.operators.records import dedupe_replayed, duplicate_messages

    rows = [
        (None, b"a", "t", 0, 1),
        (None, b"a", "t", 0, 1),  # replayed delivery
        (None, b"a", "t", 0, 5),  # resent message
        (b"k", b"a", "t", 0, 6),
        (None, None, "t", 0, 7),
        (None, None, "t", 0, 8),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert dedupe_replayed(df).count() == 5
    dup = [(r.key, bytes(r.value), r.copies, r.first_offset) for r in duplicate_messages(df).collect()]
    assert dup == [(None, b"a", 2, 1)]
