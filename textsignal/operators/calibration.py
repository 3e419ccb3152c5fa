"""Probabilities from classifier scores, fitted to known labels.

The fit is the rising step function that is closest to the labels.  Rows are
first counted by score, so what is fitted grows with the number of different
scores and not with the rows.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_steps(labelled: DataFrame, score: str, truth: str) -> list[tuple[float, float]]:
    """Where each step of the fit begins, and its value; none without rows.

    ``truth`` is 0 or 1.  Rows without a score or a label teach nothing.
    """
    known = labelled.where(F.col(score).isNotNull() & F.col(truth).isNotNull())
    counted = known.groupBy(F.col(score).cast("double").alias("score")).agg(F.avg(truth).alias("share"), F.count("*").cast("double").alias("n"))
    if counted.isEmpty():
        return []
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n").fit(counted)
    steps: list[tuple[float, float]] = []
    for start, value in zip(model.boundaries.tolist(), model.predictions.tolist()):
        if not steps or value != steps[-1][1]:
            steps.append((start, value))
    return steps


def calibrated(score: Column, steps: list[tuple[float, float]]) -> Column:
    """The value of the last step that begins at or below the score, or of the first; null without steps."""
    if not steps:
        return F.lit(None).cast("double")
    starts, values = (F.lit([float(x) for x in column]) for column in zip(*steps))
    reached = F.size(F.filter(starts, lambda start: start <= score))
    return F.get(values, F.greatest(reached - 1, F.lit(0)))
