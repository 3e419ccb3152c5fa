"""Structured Streaming jobs over message topics.

Each job builds its streaming plan from a :class:`~textsignal.sources.topics.Topic`
and writes to sinks that survive restarts: file sinks with a checkpoint
(exactly-once through their metadata log) or ``foreachBatch`` writers that
overwrite their own epoch.  Scoring is stateless and per record, so the plans
have no shuffle except for the running label counts and the windowed keyword
alert counts.

The ``*_job`` functions take folders for output and checkpoints and return
the started queries; the functions of ``(spark, data_dir)`` at the end run a
job over the ``topic_records`` table of a data folder until all its records
are processed and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textsignal.functions import messages as M
from textsignal.functions import scores as S
from textsignal.operators import records as R
from textsignal.operators.inference import ModelSpec, classify_with_model
from textsignal.operators.lexicon import LexiconModel, classify, classify_confident
from textsignal.sources.latest_rows import APPENDS_PER_VERSION, LatestRows
from textsignal.sources.topics import RECORD_SCHEMA, Topic, folder_topic, read_topic, read_topic_stream
from textsignal.streaming import runner
from textsignal.streaming.runner import overwrite_epoch

ROW_TOPIC = "test-tweets"
ENVELOPE_TOPIC = "disaster-text"
PREDICTION_TOPIC = "disaster-predictions"

SCORED_ENVELOPE_COLUMNS = ["id", "text", "prediction", "confidence", "disaster_label"]


# -- stream transformations ----------------------------------------------------


def decoded(records: DataFrame, name: str = "message") -> DataFrame:
    """Each record's value as an unparsed string."""
    return records.select(M.decode_message("value").alias(name))


def _score(df: DataFrame, model, raw_col: str | None = None) -> DataFrame:
    """Score with a lexicon model natively, or with a Python model spec."""
    if isinstance(model, ModelSpec):
        return classify_with_model(df, model, "text", raw_col=raw_col)
    return classify(df, model, "text", raw_col=raw_col)


def score_envelopes(records: DataFrame, model) -> tuple[DataFrame, DataFrame]:
    """Accepted envelopes scored, and rejected records set aside.

    ``model`` is a lexicon model or a Python model spec.  Accepted rows
    carry ``partition, offset, id, text, prediction, confidence,
    disaster_label, result``; a null or missing text scores as blank.
    Rejects carry ``partition, offset, value, reason``.
    """
    parsed = R.parse_envelopes(records, keep=("partition", "offset", "value"))
    accepted = parsed.filter(~F.col("corrupt")).drop("corrupt", "reason", "value", "timestamp")
    scored = _score(accepted, model, raw_col="_raw")
    scored = scored.withColumn(
        "result", S.format_result("disaster_label", "_raw", "text")
    ).drop("_raw", "status")
    rejects = parsed.filter(F.col("corrupt")).select("partition", "offset", "value", "reason")
    return scored, rejects


def score_row_messages(records: DataFrame, model: LexiconModel) -> tuple[DataFrame, DataFrame]:
    """Accepted row messages with text scored, and rejects set aside."""
    parsed = R.parse_row_messages(records, keep=("partition", "offset", "value"))
    accepted = parsed.filter(~F.col("corrupt") & F.col("text").isNotNull())
    scored = classify(accepted, model, "text").select(
        "partition", "offset", "id", "text", "prediction", "confidence", "disaster_label"
    )
    rejects = parsed.filter(F.col("corrupt")).select("partition", "offset", "value", "reason")
    return scored, rejects


def keyword_alert_counts(
    records: DataFrame,
    model: LexiconModel,
    window: str = "1 hour",
    delay: str = "4 days",
    threshold: float | None = None,
) -> DataFrame:
    """Confident positive row messages per event-time window and keyword.

    Event time is the record timestamp, with a watermark ``delay`` behind
    the latest one seen.  A record already behind the watermark when it
    arrives is not counted (with the de-duplication and the aggregation
    chained, Spark applies the watermark of the previous trigger to arriving
    records), and the state of windows the watermark has passed is dropped,
    so state stays bounded on an endless stream.  Replayed copies of a
    record (same partition and offset) count once.  Keywords are URL-decoded, so
    ``forest%20fire`` and ``forest fire`` count together; a message without
    a keyword counts under the empty string.

    Columns: ``window_start, window_end, keyword, alerts``.  The aggregation
    combines partial counts before its shuffle, so a hot keyword is not one
    large group in transit.
    """
    thr = model.threshold if threshold is None else threshold
    once = (
        records.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    parsed = R.parse_row_messages(once, keep=("timestamp",))
    accepted = parsed.filter(~F.col("corrupt") & F.col("text").isNotNull())
    confident = classify_confident(accepted, model, "text", threshold=thr)
    keyword = F.coalesce(F.try_url_decode(F.col("keyword")), F.col("keyword"), F.lit(""))
    counts = confident.groupBy(F.window("timestamp", window).alias("w"), keyword.alias("keyword")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "keyword", "alerts"
    )


# -- jobs ------------------------------------------------------------------------


def copy_topic_job(spark: SparkSession, topic: Topic, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Every record of the topic, all seven columns, to a Parquet folder."""
    return runner.start(read_topic_stream(spark, topic), checkpoint=checkpoint, fmt="parquet", path=out, available_now=available_now)


def archive_job(spark: SparkSession, topic: Topic, out: str, checkpoint: str, *, console: bool = True) -> list[StreamingQuery]:
    """Raw messages to checkpointed text files, and untruncated from there to the console.

    Two endless queries with their own checkpoints; waiting on one does not stop
    the other.
    """
    messages = decoded(read_topic_stream(spark, topic))
    queries = [runner.start(messages, checkpoint=checkpoint, fmt="text", path=out, options=runner.PRINTABLE, available_now=False)]
    if console:
        queries.append(runner.print_committed(spark, out, "value string", checkpoint=f"{checkpoint}-console", fmt="text"))
    return queries


def throttled_copy_job(
    spark: SparkSession, topic: Topic, out: str, checkpoint: str, max_records: int = 5, interval: str | None = None
) -> StreamingQuery:
    """``partition, offset, value`` of each record with at most ``max_records``
    records per micro-batch; each epoch lands in its own ``epoch=<n>``
    partition, so the bound can be checked afterwards.

    With an ``interval`` such as ``5 seconds`` micro-batches are triggered at this
    pace and the query runs until it is stopped; without, it ends with the topic.
    """
    stream = read_topic_stream(spark, topic, max_records_per_trigger=max_records).select("partition", "offset", "value")
    return runner.start(stream, checkpoint=checkpoint, foreach_batch=overwrite_epoch(out), available_now=not interval, processing_time=interval)


def score_topic_job(
    spark: SparkSession, topic: Topic, model, out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Scored envelopes and rejects to two checkpointed Parquet folders."""
    scored, rejects = score_envelopes(read_topic_stream(spark, topic), model)
    return [
        runner.start(scored, checkpoint=f"{checkpoint}/scored", fmt="parquet", path=out, available_now=available_now),
        runner.start(rejects, checkpoint=f"{checkpoint}/rejects", fmt="parquet", path=quarantine, available_now=available_now),
    ]


def fanout_job(spark: SparkSession, topic: Topic, model: LexiconModel | ModelSpec, out: str, checkpoint: str) -> list[StreamingQuery]:
    """One scored stream to a Parquet folder and to the console.

    The console follows what the folder has committed, so each record is scored
    once for both.  The two endless queries have their own checkpoints; waiting on
    one does not stop the other, and either can be restarted alone.
    """
    scored, _ = score_envelopes(read_topic_stream(spark, topic), model)
    scored = scored.select(*SCORED_ENVELOPE_COLUMNS)
    folder = runner.start(scored, checkpoint=f"{checkpoint}/folder", fmt="parquet", path=out, options=runner.PRINTABLE | {"compression": "zstd"}, available_now=False)
    return [folder, runner.print_committed(spark, out, scored.schema, checkpoint=f"{checkpoint}/console")]


def label_counts_job(
    spark: SparkSession, topic: Topic, model: LexiconModel, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running label counts of scored envelopes, the full table each trigger."""
    scored, _ = score_envelopes(read_topic_stream(spark, topic), model)
    counts = scored.groupBy("disaster_label").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return runner.start(counts, checkpoint=checkpoint, output_mode="complete", foreach_batch=write, available_now=available_now)


def upsert_job(
    spark: SparkSession,
    topic: Topic,
    model: LexiconModel,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    appends_per_version: int = APPENDS_PER_VERSION,
) -> StreamingQuery:
    """Merge scored envelopes into a table keyed by id, latest record winning.

    :func:`read_upserted` gives, per id, the row with the greatest ``(partition,
    offset)``.  Replays, resent messages, restarts and full re-reads leave the
    table unchanged.
    """
    scored, _ = score_envelopes(read_topic_stream(spark, topic), model)
    rows = scored.select(*SCORED_ENVELOPE_COLUMNS, "partition", "offset")
    table = LatestRows(spark, out, appends_per_version)
    return runner.start(rows, checkpoint=checkpoint, foreach_batch=lambda batch, _: table.append(batch), available_now=available_now)


def read_upserted(spark: SparkSession, out: str) -> DataFrame:
    """The predictions table of :func:`upsert_job`."""
    return LatestRows(spark, out).read()


def alerts_job(
    spark: SparkSession, topic: Topic, model: LexiconModel, out: str, checkpoint: str, threshold: float | None = None, available_now: bool = True
) -> StreamingQuery:
    """Confident positive envelopes appended to an alerts folder."""
    scored, _ = score_envelopes(read_topic_stream(spark, topic), model)
    thr = model.threshold if threshold is None else threshold
    alerts = scored.filter(S.passes_threshold("prediction", "confidence", thr)).select(
        "id", "text", "confidence", "result", "partition", "offset"
    )
    return runner.start(alerts, checkpoint=checkpoint, fmt="parquet", path=out, available_now=available_now)


def keyword_alerts_job(
    spark: SparkSession,
    topic: Topic,
    model: LexiconModel,
    out: str,
    checkpoint: str,
    window: str = "1 hour",
    delay: str = "4 days",
    max_records_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Windowed keyword alert counts, updated each trigger.

    Runs in update mode: each micro-batch writes the windows it changed, with
    their running totals, to its own epoch partition.  :func:`read_keyword_alerts`
    resolves the table to the latest total per window and keyword.
    """
    counts = keyword_alert_counts(read_topic_stream(spark, topic, max_records_per_trigger), model, window, delay)
    return runner.start(
        counts, checkpoint=checkpoint, output_mode="update", foreach_batch=overwrite_epoch(out), available_now=available_now
    )


def read_keyword_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The resolved table of :func:`keyword_alerts_job`: per window and
    keyword, the total of the latest epoch that updated it."""
    log = spark.read.parquet(out)
    best = log.groupBy("window_start", "window_end", "keyword").agg(
        F.max_by("alerts", "epoch").alias("alerts")
    )
    return best


def score_rows_job(
    spark: SparkSession, topic: Topic, model: LexiconModel, out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Scored row messages and rejects to two checkpointed Parquet folders."""
    scored, rejects = score_row_messages(read_topic_stream(spark, topic), model)
    return [
        runner.start(scored, checkpoint=f"{checkpoint}/scored", fmt="parquet", path=out, available_now=available_now),
        runner.start(rejects, checkpoint=f"{checkpoint}/rejects", fmt="parquet", path=quarantine, available_now=available_now),
    ]


def publish_predictions_job(
    spark: SparkSession, topic: Topic, model: LexiconModel, sink: Topic, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Scored envelopes as JSON messages on the predictions topic.

    The key is the message id; the value holds id, prediction, confidence,
    label and the source partition and offset.
    """
    scored, _ = score_envelopes(read_topic_stream(spark, topic), model)
    messages = scored.select(
        F.col("id").cast("string").cast("binary").alias("key"),
        F.to_json(
            F.struct("id", "prediction", "confidence", "disaster_label", "partition", "offset")
        ).cast("binary").alias("value"),
        F.lit(sink.name).alias("topic"),
    )
    if sink.bootstrap_servers:
        return runner.start(
            messages,
            checkpoint=checkpoint,
            fmt="kafka",
            options={"kafka.bootstrap.servers": sink.bootstrap_servers, "topic": sink.name},
            available_now=available_now,
        )
    return runner.start(messages, checkpoint=checkpoint, fmt="parquet", path=sink.folder, available_now=available_now)


# -- jobs over a data folder ------------------------------------------------------


def records_topic(data_dir: str, name: str) -> Topic:
    """The topic ``name`` of a data folder's ``topic_records`` table, a file or a folder of files."""
    return folder_topic(f"{data_dir.rstrip('/')}/topic_records.parquet*", name)


def _model(spark: SparkSession, data_dir: str, name: str) -> LexiconModel:
    from textsignal.plans.posts import lexicon

    return lexicon(spark, data_dir, name)


def _folders(spark: SparkSession, name: str) -> str:
    from textsignal.sources.workspace import run_folder

    return run_folder(spark, name)


def topic_source(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC) -> DataFrame:
    """Every record of a topic, streamed from the earliest offset."""
    base = _folders(spark, "topic-source")
    runner.finish(copy_topic_job(spark, records_topic(data_dir, topic), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{base}/out")


def archive_topic(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC) -> DataFrame:
    """Raw messages archived to text files (and the console); returns the
    committed lines."""
    base = _folders(spark, "archive")
    runner.drain(*archive_job(spark, records_topic(data_dir, topic), f"{base}/text", f"{base}/checkpoint"))
    return spark.read.text(f"{base}/text").select(F.col("value").alias("message"))


def text_sink(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC) -> DataFrame:
    """Messages appended to a text folder with a checkpoint; returns its lines."""
    base = _folders(spark, "text-sink")
    runner.drain(*archive_job(spark, records_topic(data_dir, topic), f"{base}/text", f"{base}/checkpoint", console=False))
    return spark.read.text(f"{base}/text")


def console_sink(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC) -> DataFrame:
    """Prints a topic's messages untruncated; returns the topic's messages."""
    source = records_topic(data_dir, topic)
    messages = decoded(read_topic_stream(spark, source))
    runner.finish(runner.start(messages, checkpoint=f"{_folders(spark, 'console')}/checkpoint", foreach_batch=runner.print_rows))
    return decoded(read_topic(spark, source))


def score_topic_stream(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """Envelopes parsed, scored and labelled as they arrive; rejects set aside."""
    base = _folders(spark, "score-topic")
    runner.finish(
        *score_topic_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/scored").select(*SCORED_ENVELOPE_COLUMNS, "result")


def stream_fanout(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """One scored stream feeding a folder and the console; returns the folder."""
    base = _folders(spark, "fanout")
    runner.drain(*fanout_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/scored", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/scored").select(*SCORED_ENVELOPE_COLUMNS)


def stream_label_counts(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """Running label counts over the scored stream, after all input."""
    base = _folders(spark, "label-counts")
    runner.finish(label_counts_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts")


def upsert_topic_predictions(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """Scored envelopes merged into a table keyed by id."""
    base = _folders(spark, "upsert")
    runner.finish(upsert_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/table", f"{base}/checkpoint"))
    return read_upserted(spark, f"{base}/table")


def stream_confident_alerts(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """Confident positive envelopes appended to an alerts folder."""
    base = _folders(spark, "alerts")
    runner.finish(alerts_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/alerts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/alerts")


def stream_keyword_alert_counts(
    spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC, model_name: str = "lex-disaster-v1"
) -> DataFrame:
    """Hourly confident-positive counts per keyword over the row-message
    stream, with a one-day watermark, after all input."""
    base = _folders(spark, "keyword-alerts")
    runner.finish(
        keyword_alerts_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/counts", f"{base}/checkpoint")
    )
    return read_keyword_alerts(spark, f"{base}/counts")


def score_row_messages_stream(spark: SparkSession, data_dir: str, topic: str = ROW_TOPIC, model_name: str = "lex-disaster-v1") -> DataFrame:
    """Row messages scored as a stream; unparsable ones set aside."""
    base = _folders(spark, "score-rows")
    runner.finish(
        *score_rows_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/scored")


def publish_predictions(spark: SparkSession, data_dir: str, topic: str = ENVELOPE_TOPIC, model_name: str = "lex-disaster-v2") -> DataFrame:
    """Scored envelopes published to the predictions topic; returns its records."""
    from textsignal.sources.topics import read_published

    base = _folders(spark, "predictions")
    sink = folder_topic(f"{base}/topic", PREDICTION_TOPIC)
    runner.finish(publish_predictions_job(spark, records_topic(data_dir, topic), _model(spark, data_dir, model_name), sink, f"{base}/checkpoint"))
    return read_published(spark, sink)


def classify_topic_transformer(
    spark: SparkSession, data_dir: str, bundle_folder: str, topic: str = ENVELOPE_TOPIC
) -> DataFrame:
    """Envelopes scored with a saved transformer bundle as they arrive.

    Needs a bundle folder and the transformer libraries on the workers.
    """
    from textsignal.operators.transformer import TransformerBundle, bundle_spec

    spec = bundle_spec(TransformerBundle(bundle_folder), negative_label="SAFE")
    base = _folders(spark, "transformer-topic")
    runner.finish(*score_topic_job(spark, records_topic(data_dir, topic), spec, f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/scored").select(*SCORED_ENVELOPE_COLUMNS, "result")
