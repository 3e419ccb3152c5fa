"""Batch jobs over topic records: decoding, parsing, de-duplication, encoding.

``data_dir`` holds ``topic_records`` (Kafka's record schema) and ``posts``.
Two topics are known: ``test-tweets`` carries row messages and
``disaster-text`` carries envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions import messages as M
from textsignal.operators import numbering, records as R
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import run_folder

ROW_TOPIC = "test-tweets"
ENVELOPE_TOPIC = "disaster-text"
PREDICTION_TOPIC = "disaster-predictions"
TOPIC_KINDS = {ENVELOPE_TOPIC: "envelope", ROW_TOPIC: "row"}


def topic_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "topic_records")
    return df if topic is None else df.filter(F.col("topic") == topic)


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value as a message string, unparsed."""
    return topic_records(spark, data_dir).select(
        "topic", "partition", "offset", M.decode_message("value").alias("message")
    )


def parse_message(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Envelope records of a topic parsed into id, text and timestamp."""
    parsed = R.parse_envelopes(topic_records(spark, data_dir, topic))
    return parsed.drop("reason")


def parse_row_message(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC) -> DataFrame:
    """Row-message records of a topic parsed into string fields."""
    return R.parse_row_messages(topic_records(spark, data_dir, topic)).drop("reason")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both topics that their schema rejects, with the reason.

    They are written to a quarantine table in the work space and read from it.
    """
    path = run_folder(spark, "quarantine")
    R.rejects(topic_records(spark, data_dir), TOPIC_KINDS).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return R.dedupe_replayed(topic_records(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once at different offsets of one topic."""
    return R.duplicate_messages(topic_records(spark, data_dir))


# -- encoding posts as messages ------------------------------------------------


def encode_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post as a JSON object of strings, as UTF-8 bytes."""
    p = read_table(spark, data_dir, "posts")
    cols = {
        "post_id": F.col("post_id"),
        "handle": F.col("handle"),
        "text": F.col("text"),
        "keyword": F.col("keyword"),
        "location": F.col("location"),
        "lang": F.col("lang"),
        "source": F.col("source"),
        "created_at": M.iso_timestamp("created_at"),
    }
    return p.select("post_id", M.encode_row_json(cols).alias("value"))


def encode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null post text as an envelope numbered by post_id order.

    Numbers are assigned before null texts are dropped, so ids have gaps.
    """
    p = read_table(spark, data_dir, "posts").select("post_id", "text", "created_at")
    numbered = numbering.dense_row_numbers(p, "post_id").filter(F.col("text").isNotNull())
    return numbered.select(
        "post_id",
        M.encode_envelope("row_no", "text", M.epoch_seconds("created_at")).alias("value"),
    )


# -- publishing ------------------------------------------------------------------


def _publish(spark: SparkSession, messages: DataFrame, topic: str, out_dir: str | None, name: str) -> DataFrame:
    from textsignal.sources.topics import folder_topic, publish, read_published
    sink = folder_topic(out_dir or run_folder(spark, name), topic)
    publish(messages, sink)
    return read_published(spark, sink)


def publish_row_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = ROW_TOPIC) -> DataFrame:
    """Every post as a keyless row message on the topic; returns its records."""
    msgs = encode_row_json(spark, data_dir).select(F.lit(None).cast("binary").alias("key"), "value")
    return _publish(spark, msgs, topic, out_dir, "publish-rows")


def topic_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = ROW_TOPIC) -> DataFrame:
    """The row messages of posts sent to a topic; returns the topic's content."""
    return publish_row_messages(spark, data_dir, out_dir, topic)


def publish_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Numbered envelopes of non-null post texts on the topic."""
    msgs = encode_envelope(spark, data_dir).select(F.lit(None).cast("binary").alias("key"), "value")
    return _publish(spark, msgs, topic, out_dir, "publish-envelopes")


def topic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and schema quality of every topic partition."""
    return R.partition_quality(topic_records(spark, data_dir), TOPIC_KINDS)
