"""Text quality from document statistics, by a kernel method that scales.

Each text is reduced to a few statistics.  Random Fourier features of them
approximate a Gaussian kernel, so that ridge regression needs only sums: every
task adds up the normal equations of its rows, and the driver solves one small
system.  Isotonic calibration turns the regression's output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from textsignal.llm.tables import map_texts
from textsignal.sources.workspace import ship_package

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
FOLDS = 4
SEED = 11
_SPACE, _UPPER, _LETTER, _DIGIT, _SIGN = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    def of(c: str) -> int:
        if c.isspace():
            return _SPACE
        if c.isalpha():
            return _UPPER if c.isupper() else _LETTER
        return _DIGIT if c.isdigit() else _SIGN

    return np.array([of(chr(i)) for i in range(0x10000)], np.uint8)


def statistics(text: str | None) -> list[float]:
    """The statistics of a whole text; an empty or null one has all zeros but the last."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 13 + [1.0]
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = np.bincount(_classes()[np.minimum(codes, 0xFFFF)], minlength=5)
    seen = len(text) - classes[_SPACE]
    counts = Counter(words)
    lines = text.split("\n")
    size = len(words)
    return [
        np.log1p(size),
        seen / size,
        len(counts) / size,
        max(counts.values()) / size,
        len(set(zip(words, words[1:]))) / size,
        sum(a == b for a, b in zip(words, words[1:])) / size,
        classes[_UPPER] / seen,
        classes[_DIGIT] / seen,
        classes[_SIGN] / seen,
        sum(n for w, n in counts.items() if not any(map(str.isalnum, w))) / size,
        sum(n for w, n in counts.items() if len(w) <= 3) / size,
        np.log1p(max(map(len, counts))),
        np.log1p(size / len(lines)),
        len(set(lines)) / len(lines),
    ]


def text_statistics(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the ``statistics`` of each whole text."""
    field = StructField("statistics", ArrayType(DoubleType(), False), False)
    return map_texts(docs, keep, text, [field], lambda: lambda t: (statistics(t),))


@dataclass
class QualityModel:
    """A fitted classifier: scaling, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of statistics."""
        return np.interp(_fourier(rows, self.mean, self.scale) @ self.weights, self.raw, self.probability)


def _fourier(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of scaled statistics, and a constant."""
    random = np.random.default_rng(SEED)
    directions = random.normal(0, 1 / KERNEL_WIDTH, (rows.shape[1], FEATURES))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / scale, -6, 6)
    waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(rows), 1))])


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _solve(sums: np.ndarray) -> np.ndarray:
    size = sums.shape[0]
    return np.linalg.solve(sums[:, :size] + RIDGE * max(sums[-1, size - 1], 1.0) * np.eye(size), sums[:, size])


def fit(labelled: DataFrame) -> QualityModel:
    """A model from rows of ``statistics``, ``label`` (0 to 1) and ``fold`` (below 4).

    All rows count.  Normal equations are summed by task and fold, then on the
    cluster; the driver gets sums of a fixed size.  The calibration uses for each
    row the weights learned without its fold, in steps of a thousandth.  Without
    rows, every text scores 0.5.
    """
    ship_package(labelled.sparkSession)
    width = len(statistics(None))
    one = lambda f, i: f(F.col("statistics")[i])
    moments = labelled.agg(*[one(F.avg, i).alias(f"m{i}") for i in range(width)], *[one(F.stddev_pop, i).alias(f"s{i}") for i in range(width)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-3)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = _fourier(np.stack(batch["statistics"]), mean, scale)
            for fold in range(FOLDS):
                rows = waves[batch["fold"] == fold]
                sums[fold] += rows.T @ np.column_stack([rows, batch["label"][batch["fold"] == fold]])
        for fold in range(FOLDS):
            yield pd.DataFrame({"fold": fold, "line": range(FEATURES + 1), "sums": list(sums[fold])})

    parts = labelled.mapInPandas(add_up, "fold int, line int, sums array<double>")
    cells = parts.select("fold", "line", F.posexplode("sums").alias("at", "value")).groupBy("fold", "line", "at").agg(F.sum("value").alias("value"))
    table = cells.toPandas()
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    sums[table["fold"], table["line"], table["at"]] = table["value"]
    weights = _solve(sums.sum(axis=0))
    without = np.stack([_solve(sums.sum(axis=0) - sums[fold]) for fold in range(FOLDS)])

    def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waves = _fourier(np.stack(batch["statistics"]), mean, scale)
            raw = (waves * without[batch["fold"]]).sum(axis=1)
            yield pd.DataFrame({"step": np.clip(np.round(raw * 1000), -1000, 2000).astype(int), "label": batch["label"]})

    steps = labelled.mapInPandas(held_out, "step int, label double").groupBy("step").agg(F.avg("label").alias("label"), F.count("*").alias("n"))
    steps = steps.orderBy("step").toPandas()
    return QualityModel(mean, scale, weights, steps["step"].to_numpy() / 1000, _isotonic(steps["label"], steps["n"]))


def score(stats: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``stats`` with the probability of label 1 in place of ``statistics``."""
    ship_package(stats.sparkSession)

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return stats.withColumn(name, probability("statistics")).drop("statistics")
