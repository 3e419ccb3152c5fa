"""Jobs over the posts table: scoring, reports, ids, batches and pages.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.  ``data_dir`` holds the tables ``posts``,
``models`` and ``model_terms`` as Parquet.  Scoring uses the lexicon
backend, which runs entirely as native column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions import scores as S
from textsignal.functions.text import is_blank, snippet
from textsignal.operators import numbering, reports, setops
from textsignal.operators.lexicon import LexiconModel, classify, classify_confident, load_lexicon
from textsignal.sources.tables import read_table

DEFAULT_MODEL = "lex-disaster-v1"
SECOND_MODEL = "lex-disaster-v2"

POST_COLUMNS = ["post_id", "handle", "text", "keyword", "location", "lang", "source", "created_at"]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def lexicon(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> LexiconModel:
    """The named lexicon model from the data folder's model tables."""
    return load_lexicon(
        read_table(spark, data_dir, "models"),
        read_table(spark, data_dir, "model_terms"),
        model_name,
    )


def scored_posts(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    columns: tuple[str, ...] = ("post_id", "text"),
) -> DataFrame:
    """Posts with non-null text, scored; only ``columns`` are carried along."""
    model = lexicon(spark, data_dir, model_name)
    src = posts(spark, data_dir).select(*columns).filter(F.col("text").isNotNull())
    return classify(src, model, "text")


def confident_posts(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    threshold: float | None = None,
    columns: tuple[str, ...] = ("post_id", "text"),
) -> DataFrame:
    """Scored posts of class 1 with confidence strictly above the threshold."""
    model = lexicon(spark, data_dir, model_name)
    src = posts(spark, data_dir).select(*columns).filter(F.col("text").isNotNull())
    return classify_confident(src, model, "text", threshold=threshold)


# -- scoring -----------------------------------------------------------------


def classify_text(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Class, confidence, status and label for every post with text."""
    return scored_posts(spark, data_dir, model_name).select(
        "post_id", "text", "prediction", "confidence", "status", "disaster_label"
    )


def blank_text_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text is null or blank, with the default class and confidence."""
    p = posts(spark, data_dir).select("post_id", "text")
    return p.filter(is_blank("text")).select(
        "post_id",
        "text",
        F.col("text").isNull().alias("is_null"),
        F.lit(0).alias("prediction"),
        F.lit(0.0).alias("confidence"),
    )


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text is not null, every column unchanged."""
    return posts(spark, data_dir).filter(F.col("text").isNotNull())


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of posts, null and blank texts included."""
    return reports.row_count(posts(spark, data_dir).select("post_id"))


def label_counts(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per label."""
    return reports.label_counts(scored_posts(spark, data_dir, model_name))


def label_summary(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per label, largest count first, ties by label."""
    return reports.label_summary(scored_posts(spark, data_dir, model_name))


def filter_confident(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    threshold: float | None = None,
    cls: int = 1,
) -> DataFrame:
    """Posts of class ``cls`` with confidence strictly above the threshold.

    The threshold defaults to the model's own.
    """
    if cls == 1:
        confident = confident_posts(spark, data_dir, model_name, threshold)
    else:
        model = lexicon(spark, data_dir, model_name)
        thr = model.threshold if threshold is None else threshold
        confident = reports.filter_confident(scored_posts(spark, data_dir, model_name), thr, cls)
    return confident.select("post_id", "text", "confidence")


def top_confident(spark: SparkSession, data_dir: str, k: int = 10, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The ``k`` most confident positives, ties by post_id."""
    return reports.top_confident(filter_confident(spark, data_dir, model_name), "post_id", k)


def preview(spark: SparkSession, data_dir: str, n: int = 20, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The first ``n`` scored posts by post_id, text in full."""
    scored = scored_posts(spark, data_dir, model_name)
    return reports.preview(scored, "post_id", n).select(
        "post_id", "text", "disaster_label", "confidence"
    )


def project_columns(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Report columns of every scored post: post_id, text, label, confidence."""
    return scored_posts(spark, data_dir, model_name).select(
        "post_id", "text", "disaster_label", "confidence"
    )


def label_prediction(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    label_col: str = "disaster_label",
    positive_label: str | None = None,
    negative_label: str | None = None,
) -> DataFrame:
    """Each scored post's class and its name under the model's labels."""
    model = lexicon(spark, data_dir, model_name).with_labels(positive_label, negative_label)
    src = posts(spark, data_dir).select("post_id", "text").filter(F.col("text").isNotNull())
    scored = classify(src, model, "text", label_col=label_col)
    return scored.select("post_id", "prediction", label_col)


def text_snippet(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The first ``n`` code points of each post's text plus ``...``."""
    return posts(spark, data_dir).select("post_id", snippet("text", n).alias("snippet"))


def format_result(spark: SparkSession, data_dir: str, model_name: str = SECOND_MODEL, n: int = 60) -> DataFrame:
    """A one-line ``LABEL (0.123): snippet...`` per scored post.

    The line shows the unrounded confidence rounded to three places, so it is
    printed from the raw score rather than from the four-place column.
    """
    from textsignal.operators.lexicon import lexicon_score

    model = lexicon(spark, data_dir, model_name)
    src = posts(spark, data_dir).select("post_id", "text").filter(F.col("text").isNotNull())

    bound = src.withColumns({"_z": lexicon_score("text", model), "_blank": is_blank("text")})
    raw = F.when(F.col("_blank"), F.lit(0.0)).otherwise(S.binary_confidence("_z"))
    lbl = F.when(~F.col("_blank") & (F.col("_z") > 0), F.lit(model.positive_label)).otherwise(
        F.lit(model.negative_label)
    )
    return bound.select("post_id", S.format_result(lbl, raw, "text", n).alias("result"))


def unpack_prediction(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Round-trip of scores through packed ``class,confidence`` strings."""
    scored = scored_posts(spark, data_dir, model_name)
    packed = scored.select(
        "post_id", S.pack_prediction("prediction", "confidence", "status").alias("packed")
    )
    cls, conf = S.unpack_prediction("packed")
    return packed.select("post_id", cls.alias("prediction"), conf.alias("confidence"))


# -- grouped reports -----------------------------------------------------------


def label_counts_by_keyword(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per keyword (null as its own group) and label."""
    scored = scored_posts(spark, data_dir, model_name, ("post_id", "text", "keyword"))
    return reports.counts_by(scored, ["keyword", "disaster_label"])


def utc_day(ts: str) -> "F.Column":
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def daily_label_counts(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per UTC day of posting and label, with confident positives."""
    model = lexicon(spark, data_dir, model_name)
    scored = scored_posts(spark, data_dir, model_name, ("post_id", "text", "created_at"))
    confident = S.passes_threshold("prediction", "confidence", model.threshold)
    return (
        scored.withColumn("day", utc_day("created_at"))
        .groupBy("day", "disaster_label")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count(F.when(confident, F.lit(1))).alias("n_confident"),
        )
    )


def handle_label_counts(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Per author: posts, positives and the highest positive confidence.

    One author may write a large share of all posts; the partial aggregate
    folds its rows on each executor, so the shuffle carries one row per
    author and input partition.
    """
    scored = scored_posts(spark, data_dir, model_name, ("post_id", "text", "handle"))
    positive = F.col("prediction") == 1
    return scored.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(positive, F.lit(1))).alias("n_positive"),
        F.max(F.when(positive, F.col("confidence"))).alias("max_confidence"),
    )


def top_confident_per_keyword(
    spark: SparkSession, data_dir: str, k: int = 3, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """The ``k`` most confident positives per keyword, ranked from 1."""
    confident = confident_posts(spark, data_dir, model_name, columns=("post_id", "text", "keyword"))
    ranked = reports.top_k_per_group(
        confident, "keyword", [F.desc("confidence"), F.asc("post_id")], k
    )
    return ranked.select("keyword", "post_id", "text", "confidence", "rank")


def compare_models(
    spark: SparkSession, data_dir: str, first: str = DEFAULT_MODEL, second: str = SECOND_MODEL
) -> DataFrame:
    """Posts per pair of classes given by two lexicon models.

    Each text is tokenized once and both models score the same token array
    in one projection over one scan, so no join is needed to pair them up.
    """
    from textsignal.functions.text import letter_tokens
    from textsignal.operators.lexicon import score_tokens

    m1 = lexicon(spark, data_dir, first)
    m2 = lexicon(spark, data_dir, second)
    src = posts(spark, data_dir).select("text").filter(F.col("text").isNotNull())
    bound = src.select(is_blank("text").alias("_blank"), letter_tokens("text").alias("_tokens"))
    pairs = bound.select(
        F.when(F.col("_blank"), F.lit(0)).otherwise((score_tokens("_tokens", m1) > 0).cast("int")).alias("v1_prediction"),
        F.when(F.col("_blank"), F.lit(0)).otherwise((score_tokens("_tokens", m2) > 0).cast("int")).alias("v2_prediction"),
    )
    return pairs.groupBy("v1_prediction", "v2_prediction").agg(F.count(F.lit(1)).alias("posts"))


# -- ids, batches, pages -------------------------------------------------------


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 0-based row number per post in post_id order."""
    return numbering.dense_row_numbers(posts(spark, data_dir).select("post_id"), "post_id")


def assign_batches(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Posts cut into numbered batches of ``size`` in post_id order."""
    src = posts(spark, data_dir).select("post_id", "text")
    return numbering.assign_batches(src, "post_id", size).select("post_id", "text", "batch_id")


def nonempty_batches(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Non-null texts per batch, for batches that have any."""
    batches = assign_batches(spark, data_dir, size)
    counted = batches.groupBy("batch_id").agg(F.count("text").alias("n_texts"))
    return counted.filter(F.col("n_texts") > 0)


def batched_posts(spark: SparkSession, data_dir: str, size: int = 5, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts with their batch: numbered first, null texts dropped after."""
    model = lexicon(spark, data_dir, model_name)
    src = posts(spark, data_dir).select("post_id", "text")
    batches = numbering.assign_batches(src, "post_id", size).filter(F.col("text").isNotNull())
    scored = classify(batches, model, "text")
    return scored.select(
        "post_id",
        "text",
        "prediction",
        "confidence",
        F.col("batch_id").cast("int").alias("batch_id"),
        "disaster_label",
    )


def batch_label_counts(spark: SparkSession, data_dir: str, size: int = 5, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per batch and label."""
    return reports.counts_by(batched_posts(spark, data_dir, size, model_name), ["batch_id", "disaster_label"])


def page_rows(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5) -> DataFrame:
    """Posts at positions ``[offset, offset + size)`` in post_id order."""
    return numbering.page(posts(spark, data_dir).select("post_id", "text"), "post_id", offset, size)


def except_rows(spark: SparkSession, data_dir: str, longer: int = 10, shorter: int = 5) -> DataFrame:
    """Distinct texts of the first ``longer`` posts missing from the first ``shorter``."""
    return setops.except_rows(
        posts(spark, data_dir).select("post_id", "text"), "post_id", ["text"], longer, shorter
    )


def subtract_batches(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Batches as paging by set difference of growing prefixes returns them."""
    return setops.first_seen_batches(posts(spark, data_dir), "post_id", "text", size)


def hourly_label_counts(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per UTC hour of posting and label, to find bursts.

    ``hour`` is the start of the hour as a UTC timestamp; hours without
    posts are absent.
    """
    scored = scored_posts(spark, data_dir, model_name, ("post_id", "text", "created_at"))
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )
    return reports.counts_by(scored.withColumn("hour", hour), ["hour", "disaster_label"])


def decoded_keyword_label_counts(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Scored posts per URL-decoded keyword and label.

    Keywords arrive both plain and URL-encoded (``forest%20fire``); decoding
    first lets both spellings count together.  A keyword that does not
    decode is kept as written; a null keyword is a group of its own.
    """
    scored = scored_posts(spark, data_dir, model_name, ("post_id", "text", "keyword"))
    decoded = F.coalesce(F.try_url_decode(F.col("keyword")), F.col("keyword"))
    return reports.counts_by(scored.withColumn("keyword", decoded), ["keyword", "disaster_label"])
