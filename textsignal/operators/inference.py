"""Scoring with a Python model, batched through Arrow, with row-level fallback.

A model here is any object with ``predict_logits(texts) -> array[n, classes]``.
It is described by a :class:`ModelSpec` whose ``factory`` builds it; the
spec is pickled to the executors and each Python worker builds the model
once and keeps it in a module-level cache keyed by ``spec.key``.

Scoring runs in an iterator pandas UDF: Arrow batches of texts go to the
model in chunks of ``batch_size``, texts of similar length together.  When a
chunk raises, its rows are retried one at a time and only the rows that
still raise get status ``error`` (class 0, confidence 0.0); with
``on_error="fail"`` the first such row fails the job.  A model that cannot be
*built* always fails the job.  Blank texts never reach the model.

Everything after the logits -- softmax, class, confidence, rounding, label
-- is native Spark expressions shared with the lexicon backend.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from textsignal.functions import scores as S
from textsignal.functions.text import is_blank

_MODELS: dict[str, Any] = {}

_RESULT = StructType(
    [StructField("logits", ArrayType(DoubleType())), StructField("failed", StringType())]
)


@dataclass(frozen=True)
class ModelSpec:
    """How to build a model on a worker, and how to label its classes."""

    key: str
    factory: Callable[[], Any] = field(compare=False)
    batch_size: int = 64
    positive_label: str = "DISASTER"
    negative_label: str = "NOT_DISASTER"
    threshold: float = 0.8


def get_model(spec: ModelSpec) -> Any:
    """The worker's cached model for ``spec``; built on first use."""
    model = _MODELS.get(spec.key)
    if model is None:
        model = spec.factory()
        _MODELS[spec.key] = model
    return model


def _as_lists(logits: np.ndarray) -> list[list[float] | None]:
    out: list[list[float] | None] = []
    for row in np.asarray(logits, dtype=float):
        out.append([float(x) for x in row])
    return out


def _score_batch(model: Any, texts: list[str], batch_size: int, fail: bool) -> tuple[list, list]:
    n = len(texts)
    logits: list = [None] * n
    failed: list = [None] * n
    todo = [i for i, t in enumerate(texts) if t is not None]
    todo.sort(key=lambda i: len(texts[i]))
    for start in range(0, len(todo), batch_size):
        chunk = todo[start : start + batch_size]
        try:
            rows = _as_lists(model.predict_logits([texts[i] for i in chunk]))
            if len(rows) != len(chunk):
                raise ValueError("model returned a wrong number of rows")
            for i, r in zip(chunk, rows):
                logits[i] = r
            continue
        except Exception:
            if fail and len(chunk) == 1:
                raise
        for i in chunk:
            try:
                logits[i] = _as_lists(model.predict_logits([texts[i]]))[0]
            except Exception as exc:
                if fail:
                    raise
                failed[i] = f"{type(exc).__name__}: {exc}"[:200]
    return logits, failed


def logits_udf(spec: ModelSpec, on_error: str = "default"):
    """An iterator pandas UDF from texts to ``struct<logits, failed>``."""
    if on_error not in ("default", "fail"):
        raise ValueError("on_error must be 'default' or 'fail'")
    fail = on_error == "fail"

    @F.pandas_udf(_RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = get_model(spec)
        for texts in batches:
            values = [None if pd.isna(t) else str(t) for t in texts]
            logits, failed = _score_batch(model, values, spec.batch_size, fail)
            yield pd.DataFrame({"logits": logits, "failed": failed})

    return run


def classify_with_model(
    df: DataFrame,
    spec: ModelSpec,
    text_col: str = "text",
    *,
    on_error: str = "default",
    label_col: str = "disaster_label",
    raw_col: str | None = None,
) -> DataFrame:
    """Score every row's text with a Python model.

    Adds ``prediction``, ``confidence``, ``status`` (``ok``, ``blank`` or
    ``error``) and the label column, keeping the input columns.  Logits that
    are missing or not finite count as an error.
    """
    from textsignal.sources.workspace import ship_package

    ship_package(df.sparkSession)
    text = F.col(text_col).cast("string")
    blank = is_blank(text)
    raw = df.withColumn("_blank", blank).withColumn(
        "_r", logits_udf(spec, on_error)(F.when(~F.col("_blank"), text))
    )
    lg = F.col("_r.logits")
    finite = F.forall(lg, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    ok = ~F.col("_blank") & F.col("_r.failed").isNull() & lg.isNotNull() & (F.size(lg) >= 1) & F.coalesce(finite, F.lit(False))
    probs = S.softmax(lg)
    cls, best = S.pick_class(probs)
    status = (
        F.when(F.col("_blank"), F.lit(S.STATUS_BLANK))
        .when(ok, F.lit(S.STATUS_OK))
        .otherwise(F.lit(S.STATUS_ERROR))
    )
    if on_error == "fail":
        status = F.when(~F.col("_blank") & ~ok, F.raise_error(F.lit("model returned no finite logits"))).otherwise(status)
    extra = [F.when(ok, best).otherwise(F.lit(0.0)).alias(raw_col)] if raw_col else []
    out = raw.select(
        *df.columns,
        F.when(ok, cls).otherwise(F.lit(0)).alias("prediction"),
        F.when(ok, S.round_confidence(best)).otherwise(F.lit(0.0)).alias("confidence"),
        status.alias("status"),
        *extra,
    )
    return out.withColumn(label_col, S.label("prediction", spec.positive_label, spec.negative_label))


class PythonLexicon:
    """A lexicon model evaluated in Python, with an optional failure word.

    Gives the logit pair ``[0, z]`` with ``z = bias + sum of term weights``
    over the first ``max_tokens`` letter runs of the lower-cased text.  A
    text holding the token ``fail_word`` raises, which lets a job show how
    row errors are isolated.
    """

    def __init__(self, weights: dict[str, float], bias: float, max_tokens: int, fail_word: str | None = None):
        import regex

        self._letters = regex.compile(r"\p{L}+")
        self.weights = dict(weights)
        self.bias = float(bias)
        self.max_tokens = int(max_tokens)
        self.fail_word = fail_word

    def score(self, text: str) -> float:
        tokens = self._letters.findall(text.lower())[: self.max_tokens]
        if self.fail_word is not None and self.fail_word in tokens:
            raise ValueError(f"cannot score a text containing {self.fail_word!r}")
        z = self.bias
        for t in tokens:
            z += self.weights.get(t, 0.0)
        return z

    def predict_logits(self, texts: list[str]) -> np.ndarray:
        return np.array([[0.0, self.score(t)] for t in texts], dtype=float).reshape(len(texts), 2)
