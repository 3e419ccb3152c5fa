"""Column expressions that turn logits into classes, confidences and labels.

The model side only has to produce logits (or, for a lexicon, a single score
``z`` that stands for the logit pair ``[0, z]``).  Everything after that is
shared here as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of the stored confidence, and of the printed one.
CONFIDENCE_DECIMALS = 4
RESULT_DECIMALS = 3

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_ERROR = "error"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def logit_pair(array_col: str | Column) -> Column:
    """The first two elements of a numeric array as double logits.

    Null when the array is null, shorter than two, or either logit is null or
    not finite.
    """
    a = _col(array_col)
    x0 = F.try_element_at(a, F.lit(1)).cast("double")
    x1 = F.try_element_at(a, F.lit(2)).cast("double")
    ok = a.isNotNull() & (F.size(a) >= 2) & _finite(x0) & _finite(x1)
    return F.when(ok, F.array(x0, x1))


def softmax(logits: str | Column) -> Column:
    """Softmax of an array of logits, shifted by the largest for stability."""
    a = _col(logits)
    m = F.array_max(a)
    exps = F.transform(a, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def binary_confidence(z: str | Column) -> Column:
    """Probability of the winning class for the logit pair ``[0, z]``.

    Equal to the larger softmax probability, ``1 / (1 + exp(-|z|))``.
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(_col(z))))


def round_confidence(c: str | Column, decimals: int = CONFIDENCE_DECIMALS) -> Column:
    """Round half-to-even, as formatting a float with ``.4f`` does.

    ``bround`` works on the decimal value of the double, so 0.53125 gives
    0.5312 where ``round`` would give 0.5313.
    """
    return F.bround(_col(c), decimals)


def pick_class(probs: str | Column) -> tuple[Column, Column]:
    """Index of the largest probability (ties go to the first) and its value."""
    p = _col(probs)
    best = F.array_max(p)
    return (F.array_position(p, best) - 1).cast("int"), best


def label(prediction: str | Column, positive: str, negative: str) -> Column:
    """The positive label for class 1, the negative label for anything else."""
    return F.when(_col(prediction) == 1, F.lit(positive)).otherwise(F.lit(negative))


def passes_threshold(
    prediction: str | Column, confidence: str | Column, threshold: float, cls: int = 1
) -> Column:
    """Class ``cls`` with a rounded confidence strictly above ``threshold``."""
    return (_col(prediction) == cls) & (_col(confidence) > F.lit(float(threshold)))


def pack_prediction(prediction: str | Column, confidence: str | Column, status: str | Column) -> Column:
    """Pack a result as ``class,confidence``: four decimals, ``0,0.0`` if blank."""
    packed = F.concat(
        _col(prediction).cast("string"),
        F.lit(","),
        F.format_string("%.4f", _col(confidence)),
    )
    return F.when(_col(status) == STATUS_BLANK, F.lit("0,0.0")).otherwise(packed)


def unpack_prediction(packed: str | Column) -> tuple[Column, Column]:
    """Split ``class,confidence`` into an int and a double; nulls if malformed."""
    parts = F.split(_col(packed), ",")
    ok = F.size(parts) == 2
    cls = F.when(ok, F.try_element_at(parts, F.lit(1)).try_cast("int"))
    conf = F.when(ok, F.try_element_at(parts, F.lit(2)).try_cast("double"))
    return cls, conf


def format_result(label_col: str | Column, confidence: str | Column, text: str | Column, n: int = 60) -> Column:
    """``LABEL (0.123): first n code points...`` for logs and reports.

    The confidence is rounded half-to-even to three places before printing,
    since ``format_string`` itself rounds half up.
    """
    from textsignal.functions.text import snippet

    shown = F.format_string(
        "%.3f", round_confidence(_col(confidence), RESULT_DECIMALS)
    )
    return F.concat(
        _col(label_col), F.lit(" ("), shown, F.lit("): "), snippet(text, n)
    )
