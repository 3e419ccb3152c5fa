"""Message topics: Kafka, or a folder of records with Kafka's schema.

A topic is read as a stream of records ``key, value, topic, partition,
offset, timestamp, timestampType``.  With ``bootstrap_servers`` the Kafka
source is used (it needs the Kafka connector on the classpath).  Otherwise
the topic is a folder of Parquet files holding records of that schema, read
with Spark's file source; ``file_glob`` narrows which files of the folder
belong to it.  A folder topic always starts at its earliest record.

Publishing writes ``key, value, topic`` rows: to Kafka with the batch Kafka
sink, or appended to a topic folder.  Either way a failed write fails the
job; nothing is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives and how to read it."""

    name: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    starting_offsets: str = "earliest"
    # Records per file of a folder topic, when its writer bounded it; lets a
    # reader bound records per micro-batch by files per trigger.
    segment_records: int | None = None

    def with_name(self, name: str) -> "Topic":
        return replace(self, name=name)


def folder_topic(folder: str, name: str, file_glob: str | None = None, segment_records: int | None = None) -> Topic:
    return Topic(name=name, folder=folder, file_glob=file_glob, segment_records=segment_records)


def read_topic_stream(spark: SparkSession, topic: Topic, max_records_per_trigger: int | None = None) -> DataFrame:
    """The topic's records as a streaming DataFrame, from the earliest offset.

    ``max_records_per_trigger`` bounds each micro-batch: exactly, through
    ``maxOffsetsPerTrigger`` on Kafka; on a folder topic through files per
    trigger, which needs files of at most that many records.
    """
    if topic.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", topic.starting_offsets)
        )
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_trigger))
        return reader.load()
    if not topic.folder:
        raise ValueError("a topic needs bootstrap servers or a folder")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    if max_records_per_trigger:
        per_file = topic.segment_records
        if per_file is None or per_file > max_records_per_trigger:
            raise ValueError(
                "a folder topic can bound records per micro-batch only when its files hold "
                "at most that many records"
            )
        reader = reader.option("maxFilesPerTrigger", max(1, max_records_per_trigger // per_file))
    return reader.parquet(topic.folder).filter(F.col("topic") == topic.name)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    if topic.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = spark.read.schema(RECORD_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader.parquet(topic.folder).filter(F.col("topic") == topic.name)


def publish(messages: DataFrame, topic: Topic, *, records_per_file: int | None = None) -> None:
    """Send ``key, value`` rows to the topic; a failed delivery fails the job.

    On a folder topic the rows are appended as Parquet files, with
    ``records_per_file`` bounding file size when readers need it.
    """
    out = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
    )
    if topic.bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .save()
        )
        return
    writer = out.write.mode("append")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", int(records_per_file))
    writer.parquet(topic.folder)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """The ``key, value, topic`` rows published to a folder topic."""
    published = spark.read.schema("key binary, value binary, topic string").parquet(topic.folder)
    return published.filter(F.col("topic") == topic.name)
