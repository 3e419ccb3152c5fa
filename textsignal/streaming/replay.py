"""A recorded topic played again as a live stream, at a fixed pace.

The records are numbered once in the order of their timestamp, partition and
offset, and written in that order.  A ticking stream then starts one micro-batch
after another; each reads its own stretch of numbers, which the Parquet files'
statistics find without reading the rest.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators import records as R
from textsignal.operators.lexicon import LexiconModel, classify
from textsignal.operators.ordering import in_order, row_numbers
from textsignal.plans.posts import SECOND_MODEL, lexicon
from textsignal.sources.topics import read_topic
from textsignal.sources.workspace import run_folder, stored
from textsignal.streaming import runner
from textsignal.streaming.topics import ENVELOPE_TOPIC, records_topic

LOG_SCHEMA = (
    "batch_id bigint, n_records bigint, n_rejected bigint, n_positive bigint, "
    "first_timestamp timestamp, last_timestamp timestamp, started_at timestamp"
)


def replay(records: DataFrame, model: LexiconModel, folder: str, records_per_batch: int | None = None, pause_seconds: float = 2) -> DataFrame:
    """Scores ``records`` in paced micro-batches and returns a log with a row for each.

    A micro-batch takes ``records_per_batch`` records, by default a tenth of all,
    rounded up, and starts at least ``pause_seconds`` after the one before it.  The
    log and the checkpoint lie in ``folder``; a restart with the same records goes on
    after the last micro-batch that ended.  Without records the log is empty.
    """
    spark = records.sparkSession
    numbered = stored(row_numbers(in_order(records, ["timestamp", "partition", "offset"])), "replayed-records")
    total = numbered.count()
    if not total:
        return spark.createDataFrame([], LOG_SCHEMA)
    size = records_per_batch or math.ceil(total / 10)
    batches = math.ceil(total / size)
    parsed = R.parse_envelopes(numbered.withColumnRenamed("timestamp", "recorded_at"), keep=("row_no", "recorded_at"))
    scored = classify(parsed, model, "text")

    def run(batch: int) -> None:
        began = time.time_ns() // 1000
        own = scored.where((F.col("row_no") >= batch * size) & (F.col("row_no") < (batch + 1) * size))
        log = own.agg(
            F.count("*").alias("n_records"),
            F.count_if("corrupt").alias("n_rejected"),
            F.count_if(~F.col("corrupt") & (F.col("prediction") == 1)).alias("n_positive"),
            F.min("recorded_at").alias("first_timestamp"),
            F.max("recorded_at").alias("last_timestamp"),
            F.timestamp_micros(F.lit(began)).alias("started_at"),
        )
        log.write.mode("overwrite").parquet(f"{folder}/log/batch_id={batch + 1}")

    runner.run_steps(spark, batches, run, checkpoint=f"{folder}/checkpoint", pause_seconds=pause_seconds)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").select("batch_id", *[c.split()[0] for c in LOG_SCHEMA.split(", ")[1:]])


def paced_topic_replay(
    spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, records_per_batch: int | None = None, pause_seconds: float = 2, model_name: str = SECOND_MODEL
) -> DataFrame:
    """A recorded topic scored again as if it were live; returns the log of its micro-batches."""
    records = read_topic(spark, records_topic(data_dir, topic))
    return replay(records, lexicon(spark, data_dir, model_name), run_folder(spark, "replay"), records_per_batch, pause_seconds)
