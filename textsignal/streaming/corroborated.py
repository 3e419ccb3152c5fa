"""One alert per disaster, once several authors have reported it.

Posts are taken in the order in which they arrived, in micro-batches.  What a
micro-batch must know of earlier ones is read back from the posts and alerts of
the last window's length, so nothing else is kept between them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators.ordering import in_order, row_numbers
from textsignal.plans.posts import DEFAULT_MODEL, confident_posts
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import make_folder, run_folder, ship_package, stored
from textsignal.streaming import runner

POSTS_PER_BATCH = 200_000
MICROS = 1_000_000
ALERT_COLUMNS = ["post_id", "keyword", "alerted_at", "n_handles"]
_ALERTS = "post_id bigint, keyword string, alerted_at timestamp, n_handles bigint, batch_id int"
_BEFORE = -1


def _raise_alerts(window: int, authors: int):
    """The alerts of one keyword, from its posts and what went before them."""

    def alerts(rows: pd.DataFrame) -> pd.DataFrame:
        raised, newest, found = -math.inf, {}, []
        for r in rows.sort_values("row_no").itertuples(index=False):
            if r.is_alert:
                raised = max(raised, r.arrived)
                continue
            newest[r.handle] = max(newest.get(r.handle, r.created), r.created)
            if r.row_no == _BEFORE or raised > r.arrived - window:
                continue
            # Without an alert only few authors are left here, so each is dropped once.
            newest = {handle: at for handle, at in newest.items() if at > r.arrived - window}
            if len(newest) >= authors:
                raised = r.arrived
                found.append((r.post_id, r.keyword, r.arrived, len(newest)))
        return pd.DataFrame(found, columns=["post_id", "keyword", "alerted", "n_handles"])

    return alerts


def corroborated(
    arrived: DataFrame, folder: str, window_seconds: float = 3600, authors: int = 3, posts_per_batch: int = POSTS_PER_BATCH, ranges: int | None = None
) -> DataFrame:
    """``post_id, keyword, alerted_at, n_handles`` of the posts that raise an alert.

    ``arrived`` has ``post_id``, ``keyword`` (null is one of its own), ``handle``,
    ``created_at`` and ``arrived_at``, which is never earlier.  A post raises an alert if
    posts of at least ``authors`` handles, created within the window before its
    arrival, are there and the keyword had no alert within that window.

    A task holds one keyword's posts of a micro-batch, at most ``posts_per_batch``,
    and a row per author of the window before.  Alerts and checkpoint lie in
    ``folder``; a restart with the same posts goes on where it stopped.
    """
    spark, window = arrived.sparkSession, int(window_seconds * MICROS)
    ship_package(spark)
    times = [F.unix_micros("created_at").alias("created"), F.unix_micros("arrived_at").alias("arrived")]
    rows = arrived.select("post_id", "keyword", "handle", *times)
    ordered = stored(row_numbers(in_order(rows, ["arrived", "post_id"], ranges)), "arrived-posts")
    out = f"{folder}/alerts"
    make_folder(spark, out)

    def run(batch: int) -> None:
        start = batch * posts_per_batch
        own = ordered.where((F.col("row_no") >= start) & (F.col("row_no") < start + posts_per_batch))
        since = own.agg(F.min("arrived")).first()[0] - window
        known = ordered.where((F.col("row_no") < start) & (F.col("arrived") > since)).groupBy("keyword", "handle").agg(F.max("created").alias("created"))
        raised = spark.read.schema(_ALERTS).parquet(out).where(F.col("batch_id") < batch).groupBy("keyword").agg(F.max(F.unix_micros("alerted_at")).alias("arrived"))
        nothing = F.lit(0).cast("long")
        given = own.withColumn("is_alert", F.lit(False))
        before = known.select(nothing.alias("post_id"), "keyword", "handle", "created", nothing.alias("arrived"), F.lit(False).alias("is_alert"))
        last = raised.select(nothing.alias("post_id"), "keyword", F.lit("").alias("handle"), nothing.alias("created"), "arrived", F.lit(True).alias("is_alert"))
        rows = given.unionByName(before.unionByName(last).withColumn("row_no", F.lit(_BEFORE).cast("long")))
        found = rows.groupBy("keyword").applyInPandas(_raise_alerts(window, authors), "post_id bigint, keyword string, alerted bigint, n_handles bigint")
        alerts = found.select("post_id", "keyword", F.timestamp_micros("alerted").alias("alerted_at"), "n_handles")
        alerts.write.mode("overwrite").parquet(f"{out}/batch_id={batch}")

    batches = math.ceil(ordered.count() / posts_per_batch)
    if batches:
        runner.run_steps(spark, batches, run, checkpoint=f"{folder}/checkpoint")
    return spark.read.schema(_ALERTS).parquet(out).select(*ALERT_COLUMNS)


def corroborated_alerts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: float = 3600,
    authors: int = 3,
    model_name: str = DEFAULT_MODEL,
    posts_per_batch: int = POSTS_PER_BATCH,
) -> DataFrame:
    """Alerts on confident disaster posts of several authors; ``%20`` in keywords counts as a space."""
    found = confident_posts(spark, data_dir, model_name, columns=("post_id", "text", "keyword", "handle", "created_at"))
    arrivals = read_table(spark, data_dir, "post_arrivals").select("post_id", "arrived_at")
    rows = found.withColumn("keyword", F.replace("keyword", F.lit("%20"), F.lit(" "))).join(arrivals, "post_id")
    return corroborated(rows, run_folder(spark, "corroborated"), window_seconds, authors, posts_per_batch)
