"""A text classifier learned from labelled texts and kept in a model folder.

Letter tokens are hashed to features and weighed by logistic regression.  The
gradients are summed by partition and then on the cluster, so the driver holds
one weight per feature, however many texts there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.text import LETTER_RUN_PATTERN, is_blank
from textsignal.sources.versions import new_folder, publish, versions

FEATURES = 1 << 18
PENALTY = 1e-4
STEPS = 100


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> PipelineModel:
    """A classifier from texts and their labels, 0 or 1; blank texts teach nothing."""
    stages = [
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=LETTER_RUN_PATTERN, gaps=False),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES),
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=PENALTY, maxIter=STEPS, rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_class"),
    ]
    return Pipeline(stages=stages).fit(labelled.where(~is_blank(text)).select(text, F.col(label).cast("double").alias(label)))


def save(spark: SparkSession, model: PipelineModel, path: str) -> int:
    """Writes the model as the newest version of the model folder and returns its number."""
    folder = new_folder(path)
    model.save(folder)
    return publish(spark, path, folder)


def load(spark: SparkSession, path: str, version: int | None = None) -> PipelineModel:
    """The given version of a model folder, by default the latest."""
    listed = versions(spark, path)
    if version not in listed and (version or not listed):
        raise ValueError(f"{path} has no such model; its versions are {[*listed]}")
    return PipelineModel.load(listed[version or max(listed)])


def predict(df: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """``df`` with ``prediction`` and ``confidence``, the probability of that class.

    Null and blank texts get class 0 with confidence 0.0.
    """
    given = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias(text))
    positive = vector_to_array("_probability")[1]
    blank = is_blank(text)
    scored = model.transform(given).select(
        "row.*",
        F.when(blank, 0).otherwise((positive > 0.5).cast("int")).alias("prediction"),
        F.when(blank, 0.0).otherwise(F.greatest(positive, 1 - positive)).alias("confidence"),
    )
    return scored
