"""Toxicity by a linear classifier of character n-grams.

A text's features are the hashed letter sequences of 4, 6 and 8 characters
that occur in it.  Each is scaled by its naive Bayes log-count ratio, how much
more often it occurs in toxic texts than in others, and a logistic regression
on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from textsignal.llm.tables import map_texts
from textsignal.sources.workspace import ship_package

LENGTHS = (4, 6, 8)
BUCKET_BITS = 18
SMOOTHING = 1.0
LEAST_RATIO = 1.5
LEAST_TEXTS = 5
MAX_TRAINING_ROWS = 10_000
STEPS = 100
PENALTY = 1e-4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _plain_letters() -> np.ndarray:
    """Code points with letters in lower case and all else as a space."""
    lower = [ord(c) if len(c := chr(i).lower()) == 1 and c.isalpha() else 32 for i in range(0x10000)]
    return np.array(lower, np.uint64)


def features(text: str | None) -> np.ndarray:
    """The distinct buckets of the text's letter sequences."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _plain_letters()[np.minimum(codes, 0xFFFF)]
    codes = codes[(codes != 32) | np.concatenate([[True], codes[:-1] != 32])]
    found, rolled = [], codes
    for length in range(2, max(LENGTHS) + 1):
        rolled = rolled[:-1] * _MULTIPLIER + codes[length - 1:]
        if length in LENGTHS:
            found.append((rolled ^ rolled >> np.uint64(29)) * _MULTIPLIER >> np.uint64(64 - BUCKET_BITS))
    buckets = np.concatenate(found).astype(np.int32)
    last = _scratch()
    last[buckets] = np.arange(len(buckets), dtype=np.int32)
    return buckets[last[buckets] == np.arange(len(buckets))]


@lru_cache(maxsize=1)
def _scratch() -> np.ndarray:
    return np.zeros(1 << BUCKET_BITS, np.int32)


@dataclass
class ToxicityModel:
    """One weight per bucket, the ratio included, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features(text)].sum(dtype=np.float64) + self.constant, -500, 500))))


def fit_texts(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """A model from texts and their labels, 0 to 1."""
    labels = np.asarray(labels, np.float32)
    size = 1 << BUCKET_BITS
    toxic, other = np.full((2, size), SMOOTHING)
    for text, label in zip(texts, labels):
        found = features(text)
        toxic[found] += label
        other[found] += 1 - label
    ratio = np.log(toxic / (labels.sum() + 2 * SMOOTHING)) - np.log(other / ((1 - labels).sum() + 2 * SMOOTHING))
    ratio[(np.abs(ratio) < LEAST_RATIO) | (toxic + other < LEAST_TEXTS + 2 * SMOOTHING)] = 0
    # Few of a text's features are telling; only these are held for all texts at once.
    rows = [found[ratio[found] != 0] for found in map(features, texts)]
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    buckets = np.concatenate([*rows, np.empty(0, np.int32)])
    scaled = ratio[buckets].astype(np.float32)
    constant = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    weights, mean, square = np.zeros((3, size))
    for step in range(1, STEPS + 1):
        margin = np.bincount(owner, scaled * weights[buckets], len(labels)) + constant
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(buckets, scaled * error[owner], size) / max(len(labels), 1) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        constant -= 0.5 * float(error.mean()) if len(labels) else 0.0
    return ToxicityModel((weights * ratio).astype(np.float32), constant)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Null labels and ids are left out; labels of a repeated id are averaged.  The
    chosen labels are few enough to be broadcast, and one task fits the model.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.avg(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    sample = docs.select(id_col, F.col(text).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        model = fit_texts(rows["text"].tolist(), rows["label"].to_numpy())
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "constant": [model.constant]})

    found = sample.repartition(1).sortWithinPartitions("label", "text").mapInPandas(train, "weights binary, constant double").collect()
    if not found:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(found[0]["weights"], np.float32), found[0]["constant"])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the ``score`` of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text, [StructField("score", DoubleType(), False)], lambda: lambda t: (shared.value.score(t),))
