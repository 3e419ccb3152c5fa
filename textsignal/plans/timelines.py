"""Jobs over posts in time: late arrivals, incidents and reposts.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame.  Besides ``posts`` and the model tables, late arrivals need
``post_arrivals``, which says when each post was received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators.lexicon import classify
from textsignal.operators.ordering import in_order, running_max
from textsignal.plans.posts import DEFAULT_MODEL, confident_posts, lexicon, posts, utc_day
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import stored

MICROS = 1_000_000


def late_posts(arrived: DataFrame, ranges: int | None = None) -> DataFrame:
    """``handle, day, n_posts, n_late, max_late_us`` of posts that arrived after newer ones.

    ``arrived`` has ``handle``, ``created_at`` and ``arrived_at``.  A post is late if
    any post that arrived strictly earlier was created later, and its lateness is
    measured from the latest of them.  Posts are first folded to one row per moment
    of arrival, whose running maximum gives what had been seen before each moment.
    """
    rows = stored(arrived.select("handle", "created_at", "arrived_at"), "arrivals")
    moments = rows.groupBy("arrived_at").agg(F.max("created_at").alias("newest"))
    seen = running_max(in_order(moments, ["arrived_at"], ranges), "newest", "newest_before", before=True)
    # Read from files, so that Spark can split a moment at which very many posts arrived.
    judged = rows.join(stored(seen.select("arrived_at", "newest_before"), "seen-before"), "arrived_at")
    lateness = F.unix_micros("newest_before") - F.unix_micros("created_at")
    counted = judged.withColumn("late", F.when(lateness > 0, lateness)).groupBy("handle", utc_day("created_at").alias("day"))
    return counted.agg(F.count("*").alias("n_posts"), F.count("late").alias("n_late"), F.max("late").alias("max_late_us")).where("n_late > 0")


def late_post_report(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Late posts per author and day, to choose how long streams must wait for them."""
    arrivals = read_table(spark, data_dir, "post_arrivals").select("post_id", "arrived_at")
    return late_posts(posts(spark, data_dir).select("post_id", "handle", "created_at").join(arrivals, "post_id"), ranges)


def incidents(found: DataFrame, gap_seconds: float = 3600, ranges: int | None = None) -> DataFrame:
    """``found`` grouped by keyword where each post follows by at most ``gap_seconds``.

    ``found`` has ``keyword`` (null is a group of its own), ``created_at``,
    ``handle``, ``post_id`` and ``confidence``.  Posts within one gap's length of
    time always belong together, so they are first folded to one row per keyword,
    such cell and author.  A cell starts an incident if the running maximum of the
    times before it lies too far back, and belongs to the latest start up to it.
    """
    gap = max(int(gap_seconds * MICROS), 0)
    micros = F.unix_micros("created_at")
    top = F.max(F.struct("confidence", (-F.col("post_id")).alias("rank"))).alias("top")
    cells = found.groupBy("keyword", F.floor(micros / max(gap, 1)).alias("cell"), "handle")
    folded = stored(cells.agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count("*").alias("n"), top), "incident-cells")
    placed = in_order(folded.groupBy("keyword", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last")), ["keyword", "cell"], ranges)
    before = running_max(placed, "last", "last_before", ["keyword"], before=True)
    starts = before.withColumn("start", F.when(F.col("last_before").isNull() | (F.col("first") - F.col("last_before") > gap), F.col("first")))
    begun = running_max(starts, "start", "incident", ["keyword"]).select(F.col("keyword").alias("of"), F.col("cell").alias("at"), "incident")
    joined = folded.join(stored(begun, "incident-starts"), F.col("keyword").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
    by_author = joined.groupBy("keyword", "incident", "handle").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.max("top").alias("top"))
    whole = by_author.groupBy("keyword", "incident").agg(
        F.max("last").alias("last"), F.sum("n").alias("n_posts"), F.count("*").alias("n_handles"), F.max("top").alias("top")
    )
    return whole.select(
        "keyword",
        F.timestamp_micros("incident").alias("started_at"),
        F.timestamp_micros("last").alias("ended_at"),
        "n_posts",
        "n_handles",
        (-F.col("top.rank")).alias("top_post_id"),
    )


def incident_report(
    spark: SparkSession, data_dir: str, gap_seconds: float = 3600, model_name: str = DEFAULT_MODEL, ranges: int | None = None
) -> DataFrame:
    """Confident positive posts grouped into incidents, so that a disaster is one row.

    ``%20`` in keywords counts as a space.
    """
    found = confident_posts(spark, data_dir, model_name, columns=("post_id", "text", "keyword", "handle", "created_at"))
    return incidents(found.withColumn("keyword", F.replace("keyword", F.lit("%20"), F.lit(" "))), gap_seconds, ranges)


def without_repost_marks(text: Column) -> Column:
    """The text without any leading ``RT ``, however often it stands there."""
    return F.regexp_replace(text, r"^(?:RT )++", "")


def repost_report(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """How disaster posts spread: for each text posted at least twice, who was first, how often and how long.

    Posts are folded by their text without repost marks before anything is
    scored, so each distinct text is scored once, however often it was posted.
    """
    rows = posts(spark, data_dir).where("text is not null")
    rows = rows.select(without_repost_marks(F.col("text")).alias("text"), "post_id", "handle", "created_at")
    origin = F.min(F.struct("created_at", "post_id", "handle")).alias("origin")
    by_author = rows.groupBy("text", "handle").agg(origin, F.max("created_at").alias("last_at"), F.count("*").alias("n"))
    texts = by_author.groupBy("text").agg(
        F.min("origin").alias("origin"), F.max("last_at").alias("last_at"), F.sum("n").alias("n_posts"), F.count("*").alias("n_handles")
    )
    scored = classify(texts.where("n_posts > 1"), lexicon(spark, data_dir, model_name), "text")
    return scored.where("prediction = 1").select(
        "text",
        F.col("origin.post_id").alias("first_post_id"),
        F.col("origin.handle").alias("first_handle"),
        "n_posts",
        "n_handles",
        F.col("origin.created_at").alias("first_at"),
        "last_at",
    )
