"""Jobs that turn logit pairs into probabilities, classes and confidences.

Logits are the first two elements of ``embeddings.embedding`` as doubles.
These are the shared steps behind every model backend, checked here on
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions import scores as S
from textsignal.sources.tables import read_table


def logits(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return emb.select("vec_id", S.logit_pair("embedding").alias("logits"))


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities per vec_id; null without two finite logits."""
    return logits(spark, data_dir).select("vec_id", S.softmax("logits").alias("probs"))


def pick_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class and its rounded probability; ``error`` if no logits."""
    probs = softmax_scores(spark, data_dir)
    cls, best = S.pick_class("probs")
    ok = F.col("probs").isNotNull()
    return probs.select(
        "vec_id",
        F.when(ok, cls).otherwise(F.lit(0)).alias("prediction"),
        F.when(ok, S.round_confidence(best)).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(ok, F.lit(S.STATUS_OK)).otherwise(F.lit(S.STATUS_ERROR)).alias("status"),
    )


def round_confidence(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Raw and rounded confidence, and whether it passes the threshold."""
    lg = logits(spark, data_dir).filter(F.col("logits").isNotNull())
    raw = S.binary_confidence(F.col("logits")[1] - F.col("logits")[0])
    out = lg.select("vec_id", raw.alias("raw")).withColumn("rounded", S.round_confidence("raw"))
    return out.withColumn("passes", F.col("rounded") > F.lit(float(threshold)))
