"""Scoring of headed CSV files that come without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators.lexicon import DEFAULT_LABEL_COLUMN, LexiconModel, classify
from textsignal.sources.unknown_csv import read_unknown_csv

RESULTS = ("prediction", "confidence", DEFAULT_LABEL_COLUMN)


def score_unknown_csv(spark: SparkSession, path: str, model: LexiconModel, text: str = "text") -> DataFrame:
    """Every record with text, with all columns of the file, and its class, confidence and label.

    A column of the file that is named like a result gets ``csv_`` before its name.
    """
    records = read_unknown_csv(spark, path, (text,))
    if text not in records.columns:
        raise ValueError(f"no column {text!r} in {path}; it has {records.columns}")
    plain = records.toDF(*[f"c{i}" for i in range(len(records.columns))])
    source = f"c{records.columns.index(text)}"
    scored = classify(plain.where(F.col(source).isNotNull()), model, source)
    names = [f"csv_{n}" if n in RESULTS else n for n in records.columns]
    return scored.select(*[F.col(c).alias(n) for c, n in zip(plain.columns, names)], *RESULTS)
