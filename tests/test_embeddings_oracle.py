"""Logit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from textsignal.plans import embeddings as E
from textsignal.plans import embeddings_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    ("softmax_scores", Q.SOFTMAX_SCORES_SQL),
    ("pick_class", Q.PICK_CLASS_SQL),
    ("round_confidence", Q.ROUND_CONFIDENCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_logit_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(E, name)(spark, sf001), duck(sf001), sql)


def test_rounding_boundaries(spark):
    from pyspark.sql import functions as F

    from textsignal.functions.scores import round_confidence

    df = spark.createDataFrame([(0.53125,), (0.90625,), (0.80004,), (0.80006,)], "c double")
    got = [r[0] for r in df.select(round_confidence("c")).collect()]
    assert got == [0.5312, 0.9062, 0.8, 0.8001]
    passes = [r[0] for r in df.select(round_confidence("c") > F.lit(0.8)).collect()]
    assert passes == [False, True, False, True]
