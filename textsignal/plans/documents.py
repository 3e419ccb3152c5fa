"""Jobs over the shared documents table, scored with a small fixed lexicon.

``document_label_summary`` counts documents per label and is the smallest job
from end to end; ``threshold_report`` measures the lexicon against known labels,
and ``calibrate_confidence`` turns its scores into probabilities that hold on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.functions.text import is_blank
from textsignal.operators import reports
from textsignal.operators.calibration import calibrated, fit_steps
from textsignal.operators.lexicon import classify, lexicon_from_weights, lexicon_score
from textsignal.sources.tables import read_table

# The fixed test lexicon: ten words and their weights (multiples of 1/16, so
# every sum is exact), a bias of -0.5 and the first 510 tokens.
TEST_LEXICON_WEIGHTS = {
    "scum": 0.75,
    "idiot": 0.625,
    "moron": 0.625,
    "worthless": 0.5625,
    "trash": 0.5,
    "stupid": 0.4375,
    "pathetic": 0.375,
    "disgusting": 0.3125,
    "loser": 0.25,
    "clown": 0.125,
}
TEST_LEXICON_BIAS = -0.5
TEST_LEXICON_MAX_TOKENS = 510

TEST_LEXICON = lexicon_from_weights(
    TEST_LEXICON_WEIGHTS,
    bias=TEST_LEXICON_BIAS,
    max_tokens=TEST_LEXICON_MAX_TOKENS,
    positive_label="DISASTER",
    negative_label="NOT_DISASTER",
    threshold=0.8,
    name="test-lexicon",
)


def document_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per label under the test lexicon, largest count first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = classify(docs.filter(F.col("text").isNotNull()), TEST_LEXICON, "text")
    return reports.label_summary(scored)


FIRST_PERCENT, LAST_PERCENT = 50, 99


def threshold_counts(scored: DataFrame, truth: str) -> DataFrame:
    """Precision and recall of class 1 at each threshold from 0.50 to 0.99.

    ``scored`` has ``prediction``, ``confidence`` of four decimals and ``truth``, 0 or
    1.  A row is flagged at every threshold strictly below its confidence.  Rows
    are counted by the last such threshold, in one pass, and the counts of higher
    ones are then added up.
    """
    spark = scored.sparkSession
    last = F.ceil(F.col("confidence").cast("decimal(5,4)") * 100) - 1
    last = F.when((F.col("prediction") == 1) & (last >= FIRST_PERCENT), F.least(last, F.lit(LAST_PERCENT))).cast("int")
    counted = scored.groupBy(last.alias("last")).agg(F.count("*").alias("n"), F.sum(truth).cast("long").alias("n_true"))
    steps = spark.range(FIRST_PERCENT, LAST_PERCENT + 1, 1, 1).select(F.col("id").cast("int").alias("last"))
    # The unflagged rows, too, count as true ones that were missed.
    bins = steps.unionByName(counted, allowMissingColumns=True).groupBy("last").agg(F.sum("n").alias("n"), F.sum("n_true").alias("n_true"))
    higher = Window.orderBy(F.desc_nulls_last("last")).rowsBetween(Window.unboundedPreceding, 0)
    added = lambda c: F.coalesce(F.sum(c).over(higher), F.lit(0))
    every = F.sum("n_true").over(Window.partitionBy())
    sums = bins.select("last", added("n").alias("n_flagged"), added("n_true").alias("n_correct"), every.alias("every"))
    return sums.where("last is not null").select(
        (F.col("last") / F.lit(100)).cast("decimal(3,2)").alias("threshold"),
        "n_flagged",
        "n_correct",
        F.try_divide("n_correct", "n_flagged").alias("precision"),
        F.try_divide("n_correct", "every").alias("recall"),
    )


def _toxic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where("toxic in (0, 1)").select("doc_id", "toxic")


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test lexicon against known toxic documents at every threshold."""
    labels = _toxic_labels(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where("text is not null")
    return threshold_counts(classify(docs.join(labels, "doc_id"), TEST_LEXICON, "text"), "toxic")


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the test lexicon's score for class 1 and the share of toxic ones that it stands for.

    The share is fitted to the labelled documents and never falls as the score
    rises; it is null if no document has a label.  Blank texts are left out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where(~is_blank("text"))
    scored = docs.select("doc_id", lexicon_score("text", TEST_LEXICON).alias("z"))
    steps = fit_steps(scored.join(_toxic_labels(spark, data_dir), "doc_id"), "z", "toxic")
    return scored.select("doc_id", (1 / (1 + F.exp(-F.col("z")))).alias("score"), calibrated(F.col("z"), steps).alias("calibrated"))
