"""Set differences of key-ordered prefixes, as used by prefix paging.

Paging a table by ``prefix(k * size) - prefix((k - 1) * size)`` with set
semantics keeps each distinct value only in the batch where it first occurs.
:func:`first_seen_batches` computes every such batch in one pass: a value's
batch is set by its smallest row number, found by a partial aggregate on the
value, so the growing prefixes are never materialised and a value repeated
in a third of the rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.operators.numbering import batch_number, dense_row_numbers, prefix


def except_rows(df: DataFrame, key: str, cols: list[str], longer: int, shorter: int) -> DataFrame:
    """Distinct values of ``cols`` in the first ``longer`` rows that are not in
    the first ``shorter`` rows (``EXCEPT DISTINCT``, null equal to null)."""
    if longer <= shorter:
        raise ValueError("the longer prefix must be longer than the shorter one")
    a = prefix(df, key, longer).select(*cols)
    b = prefix(df, key, shorter).select(*cols)
    return a.subtract(b)


def first_seen_batches(df: DataFrame, key: str, value: str, size: int = 5) -> DataFrame:
    """For each distinct value, the batch in which prefix paging returns it.

    One row per value with ``batch_id``; a value seen in an earlier batch
    never appears again, and repeats within a batch collapse to one row.
    """
    numbered = dense_row_numbers(df.select(key, value), key)
    first = numbered.groupBy(value).agg(F.min("row_no").alias("_first"))
    return first.select(batch_number("_first", size).alias("batch_id"), value)
