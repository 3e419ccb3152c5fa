"""Lexicon scoring: the native backend of text classification.

A lexicon model gives every text a single score

    z = bias + sum of the weights of its first ``max_tokens`` letter tokens

(repeats counted, unknown tokens adding 0).  ``z`` is the logit of class 1
against a fixed logit 0 for class 0, so the class is 1 when ``z > 0`` and the
confidence of the winning class is ``1 / (1 + exp(-|z|))``, rounded
half-to-even to four places.  Blank texts are not scored: they take class 0,
confidence 0.0 and status ``blank``.

The model lives in two tables, ``models`` (one row of settings per model)
and ``model_terms`` (term weights).  A model is a fixed artefact whose size
does not grow with the data.  Its terms are compiled into small literal maps
inside the projection, found by a hash of the term, so scoring is one pass
with no shuffle for a lexicon of any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.functions import scores as S
from textsignal.functions.binding import bound
from textsignal.functions.text import is_blank, letter_tokens

# A map lookup scans its keys, so the terms are dealt over maps of about this many.
TERMS_PER_MAP = 64

DEFAULT_LABEL_COLUMN = "disaster_label"


@dataclass(frozen=True)
class LexiconModel:
    """Settings and term weights of one lexicon model."""

    name: str
    bias: float
    max_tokens: int
    positive_label: str
    negative_label: str
    threshold: float
    terms: tuple[tuple[str, float], ...] = field(default=())

    def with_labels(self, positive: str | None = None, negative: str | None = None) -> "LexiconModel":
        from dataclasses import replace

        return replace(
            self,
            positive_label=positive if positive is not None else self.positive_label,
            negative_label=negative if negative is not None else self.negative_label,
        )


def load_lexicon(models: DataFrame, model_terms: DataFrame, name: str) -> LexiconModel:
    """Read one model's settings and terms from the model tables.

    The settings row and the terms reach the driver: a model is a fixed
    artefact.
    """
    rows = (
        models.filter(F.col("model_name") == name)
        .select("model_name", "bias", "max_tokens", "positive_label", "negative_label", "threshold")
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"model {name!r} is not in the models table")
    if len(rows) > 1 and any(r != rows[0] for r in rows[1:]):
        raise ValueError(f"model {name!r} has conflicting settings rows")
    m = rows[0]
    terms = (
        model_terms.filter(F.col("model_name") == name)
        .select("term", "weight")
        .dropDuplicates(["term"])
    )
    pairs = tuple(sorted((r["term"], float(r["weight"])) for r in terms.collect()))
    return LexiconModel(
        name=m["model_name"],
        bias=float(m["bias"]),
        max_tokens=int(m["max_tokens"]),
        positive_label=m["positive_label"],
        negative_label=m["negative_label"],
        threshold=float(m["threshold"]),
        terms=pairs,
    )


def lexicon_from_weights(
    weights: dict[str, float],
    *,
    bias: float,
    max_tokens: int,
    positive_label: str = "DISASTER",
    negative_label: str = "NOT_DISASTER",
    threshold: float = 0.8,
    name: str = "lexicon",
) -> LexiconModel:
    """A lexicon model given directly as a term -> weight mapping."""
    return LexiconModel(
        name=name,
        bias=float(bias),
        max_tokens=int(max_tokens),
        positive_label=positive_label,
        negative_label=negative_label,
        threshold=float(threshold),
        terms=tuple(sorted((t, float(w)) for t, w in weights.items())),
    )


def lexicon_score(text: str | Column, model: LexiconModel) -> Column:
    """The score ``z`` of a text under a lexicon, as one expression."""
    return score_tokens(letter_tokens(text), model)


def _weight_lookup(terms: tuple[tuple[str, float], ...]) -> Callable[[Column], Column]:
    """The function from a token to its weight, null for an unknown one."""
    count = -(-len(terms) // TERMS_PER_MAP)
    dealt: list[list[Column]] = [[F.lit(""), F.lit(0.0)] for _ in range(count)]
    for term, weight in terms:
        dealt[zlib.crc32(term.encode()) % count] += [F.lit(term), F.lit(float(weight))] if term else []
    maps = [F.create_map(*pairs) for pairs in dealt]
    if count == 1:
        return lambda token: F.try_element_at(maps[0], token)
    return lambda token: F.try_element_at(F.get(F.array(*maps), (F.crc32(token.cast("binary")) % count).cast("int")), token)


def score_tokens(all_tokens: str | Column, model: LexiconModel) -> Column:
    """The score ``z`` from a text's full token array (the model keeps its
    leading ``max_tokens``).  Lets several models share one tokenization."""
    toks = F.col(all_tokens) if isinstance(all_tokens, str) else all_tokens
    tokens = F.slice(toks, 1, int(model.max_tokens))
    bias = F.lit(float(model.bias))
    if not model.terms:
        return bias
    weight = _weight_lookup(model.terms)
    total = F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(weight(t), F.lit(0.0)))
    return bias + total


def term_hits(all_tokens: str | Column, model: LexiconModel) -> Column:
    """The model's terms among the tokens that count, as ``term, weight, n``."""
    toks = F.col(all_tokens) if isinstance(all_tokens, str) else all_tokens
    weight = _weight_lookup(model.terms or (("", 0.0),))
    known = F.filter(F.slice(toks, 1, int(model.max_tokens)), lambda t: weight(t).isNotNull())
    return bound(
        known,
        lambda found: F.transform(
            F.array_distinct(found),
            lambda t: F.struct(t.alias("term"), weight(t).alias("weight"), F.size(F.filter(found, lambda other: other == t)).alias("n")),
        ),
    )


def finish_scores(
    df: DataFrame,
    z_col: str,
    blank_col: str,
    model: LexiconModel,
    label_col: str = DEFAULT_LABEL_COLUMN,
    error_col: str | None = None,
    raw_col: str | None = None,
) -> DataFrame:
    """Turn a bound score column into prediction, confidence, status and label.

    Blank rows take class 0 and confidence 0.0.  Rows flagged in ``error_col``
    and rows whose score is not finite take the same defaults with status
    ``error``.  With ``raw_col`` the unrounded confidence is kept as well.
    """
    return score_finisher(z_col, blank_col, model, label_col, error_col, raw_col)(df)


def score_finisher(
    z_col: str,
    blank_col: str,
    model: LexiconModel,
    label_col: str = DEFAULT_LABEL_COLUMN,
    error_col: str | None = None,
    raw_col: str | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """:func:`finish_scores` for many DataFrames, with its expressions declared once."""
    z = F.col(z_col)
    finite = z.isNotNull() & ~F.isnan(z) & (F.abs(z) != F.lit(float("inf")))
    failed = ~finite if error_col is None else (F.col(error_col) | ~finite)
    blank = F.col(blank_col)
    status = (
        F.when(blank, F.lit(S.STATUS_BLANK))
        .when(failed, F.lit(S.STATUS_ERROR))
        .otherwise(F.lit(S.STATUS_OK))
    )
    scored = blank | failed
    prediction = F.when(scored, F.lit(0)).otherwise((z > 0).cast("int"))
    confidence = F.when(scored, F.lit(0.0)).otherwise(
        S.round_confidence(S.binary_confidence(z))
    )
    extra = []
    if raw_col:
        extra.append(F.when(scored, F.lit(0.0)).otherwise(S.binary_confidence(z)).alias(raw_col))
    outputs = [prediction.alias("prediction"), confidence.alias("confidence"), status.alias("status"), *extra]
    label = S.label("prediction", model.positive_label, model.negative_label)

    def finish(df: DataFrame) -> DataFrame:
        kept = [c for c in df.columns if c not in (z_col, blank_col, error_col)]
        return df.select(*kept, *outputs).withColumn(label_col, label)

    return finish


def classify(
    df: DataFrame,
    model: LexiconModel,
    text_col: str = "text",
    *,
    label_col: str = DEFAULT_LABEL_COLUMN,
    raw_col: str | None = None,
) -> DataFrame:
    """Score every row's text under a lexicon model.

    Keeps all input columns and adds ``prediction`` (int), ``confidence``
    (double), ``status`` (``ok`` or ``blank``) and the label column.  Works on
    batch and streaming DataFrames alike.  The score is bound to a column in
    its own projection, so it is computed once per row and read by the four
    outputs.
    """
    return classifier(model, text_col, label_col=label_col, raw_col=raw_col)(df)


def classifier(
    model: LexiconModel, text_col: str = "text", *, label_col: str = DEFAULT_LABEL_COLUMN, raw_col: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """:func:`classify` for many DataFrames, with its expressions declared once.

    Declaring them takes far longer than scoring a small file.
    """
    text = F.col(text_col).cast("string")
    bound = {"_z": lexicon_score(text, model), "_blank": is_blank(text)}
    finish = score_finisher("_z", "_blank", model, label_col, raw_col=raw_col)
    return lambda df: finish(df.withColumns(bound))


def classify_confident(
    df: DataFrame,
    model: LexiconModel,
    text_col: str = "text",
    *,
    threshold: float | None = None,
    label_col: str = DEFAULT_LABEL_COLUMN,
) -> DataFrame:
    """Rows of class 1 whose rounded confidence is strictly above the threshold.

    The same rows as filtering :func:`classify`'s output, but the condition
    is applied to the bound score before the outputs are derived.  A filter
    on derived columns is pushed below the projection with the score inlined
    at every reference; here it reads the score once.  For a threshold of at
    least 0.5 class 1 needs no test of its own: the rounded sigmoid of a
    non-positive score is at most 0.5.
    """
    thr = model.threshold if threshold is None else float(threshold)
    if thr < 0.5:
        scored = classify(df, model, text_col, label_col=label_col)
        return scored.filter((F.col("prediction") == 1) & (F.col("confidence") > F.lit(thr)))
    text = F.col(text_col).cast("string")
    bound = df.withColumns({"_z": lexicon_score(text, model), "_blank": is_blank(text)})
    sigmoid = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))
    finite = F.abs(F.col("_z")) < F.lit(float("inf"))
    passing = bound.filter(~F.col("_blank") & finite & (S.round_confidence(sigmoid) > F.lit(thr)))
    return finish_scores(passing, "_z", "_blank", model, label_col)
