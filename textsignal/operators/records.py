"""Hygiene of topic records: replayed deliveries, resent messages, rejects.

Records follow the source schema of a Kafka topic (``key, value, topic,
partition, offset, timestamp, timestampType``).  A record is identified by
``(topic, partition, offset)``; a replayed delivery repeats a record in every
column, while a resent message is a new record with the same key and value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from textsignal.functions import messages as M

RECORD_ID = ["topic", "partition", "offset"]


def _groupable(t: DataType) -> bool:
    if isinstance(t, MapType):
        return False
    if isinstance(t, ArrayType):
        return _groupable(t.elementType)
    if isinstance(t, StructType):
        return all(_groupable(f.dataType) for f in t.fields)
    return True


def dedupe_replayed(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies are equal in every column, so a plain ``distinct`` is exact.  It
    groups on the columns themselves, so both aggregation steps are hash
    aggregates and a record replayed many times is folded on each executor
    before the shuffle.  Keeping one row per record id instead would carry
    the message bytes in the aggregation buffer, which forces sort-based
    aggregation; that form is used only when a column (a map) cannot be
    grouped on.
    """
    if all(_groupable(f.dataType) for f in records.schema.fields):
        return records.distinct()
    return records.dropDuplicates(RECORD_ID)


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Messages held by two or more distinct records of one topic.

    Grouped by topic, key and value (bytes compared exactly, null keys equal);
    null values are left out.  ``copies`` counts records and ``first_offset``
    is the smallest of their offsets.  Only the columns the count needs are
    de-duplicated, so the scan reads nothing else.
    """
    needed = records.filter(F.col("value").isNotNull()).select(*RECORD_ID, "key", "value")
    grouped = dedupe_replayed(needed).groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset")
    )
    return grouped.filter(F.col("copies") >= 2)


def _with_fields(records: DataFrame, message: Column, fields: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep``, the decoded fields, ``corrupt`` and ``reason``."""
    # Decoded in a projection of its own, so that it happens once for all fields.
    decoded = records.select(*keep, message.alias("_message"))
    reason = F.col("_message.reason")
    return decoded.select(*keep, *[F.col("_message")[f].alias(f) for f in fields], reason.isNotNull().alias("corrupt"), reason.alias("reason"))


def parse_envelopes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Envelope records decoded into ``id, text, timestamp`` and ``corrupt``.

    Also carries the ``reason`` of rejected rows.
    """
    return _with_fields(records, M.parse_envelope("value"), M.ENVELOPE_FIELDS, keep)


def parse_row_messages(
    records: DataFrame,
    fields: tuple[str, ...] = M.ROW_MESSAGE_FIELDS,
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Row-message records decoded into string fields and ``corrupt``."""
    return _with_fields(records, M.parse_row_message("value", fields), fields, keep)


def rejects(records: DataFrame, topic_kinds: dict[str, str]) -> DataFrame:
    """Records whose topic's schema rejects them, with the first reason.

    ``topic_kinds`` maps a topic to ``"envelope"`` or ``"row"``.  Records of
    other topics are ignored.
    """
    env = M.parse_envelope("value")["reason"]
    row = M.parse_row_message("value")["reason"]
    reason = None
    for topic, kind in topic_kinds.items():
        r = env if kind == "envelope" else row
        reason = F.when(F.col("topic") == topic, r) if reason is None else reason.when(F.col("topic") == topic, r)
    scoped = records.filter(F.col("topic").isin(list(topic_kinds)))
    return scoped.select("topic", "partition", "offset", "value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def partition_quality(records: DataFrame, topic_kinds: dict[str, str]) -> DataFrame:
    """Per topic and partition: deliveries, distinct records, replayed copies,
    null values, values the topic's schema rejects, and the offset range with
    the number of offsets missing from it.

    One pass over distinct records plus one over deliveries, both partial
    aggregates, so a partition holding most records is folded map-side.
    """
    env = M.parse_envelope("value")["reason"]
    row = M.parse_row_message("value")["reason"]
    reason = F.lit(None).cast("string")
    for topic, kind in topic_kinds.items():
        reason = F.when(F.col("topic") == topic, env if kind == "envelope" else row).otherwise(reason)
    deliveries = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("deliveries"))
    distinct = dedupe_replayed(records.select(*RECORD_ID, "value")).withColumn("_reason", reason)
    per_record = distinct.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
        F.count(F.when(F.col("_reason").isNotNull(), F.lit(1))).alias("rejected"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    out = per_record.join(deliveries, ["topic", "partition"])
    return out.select(
        "topic",
        "partition",
        "deliveries",
        "records",
        (F.col("deliveries") - F.col("records")).alias("replayed_copies"),
        "null_values",
        "rejected",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
    )
