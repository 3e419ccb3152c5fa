"""Passages that repeat across a corpus, removed by windows of three lines.

Every run of three consecutive lines is hashed.  Where a run occurs more than
once in the corpus, the first occurrence stays and the lines that any later
one covers go; overlapping runs merge, so that a long passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.functions.binding import bound
from textsignal.llm.tables import numbered, written

WINDOW_LINES = 3


def _windows(text: Column, width: int) -> Column:
    """``(at, low, high)`` for each run of lines: position and 128-bit hash."""

    def hashed(lines: Column) -> Column:
        run = lambda i: F.slice(lines, i + 1, width)
        each = lambda i: F.struct(i.alias("at"), F.xxhash64(run(i)).alias("low"), F.xxhash64(F.lit("high"), run(i)).alias("high"))
        return F.when(F.size(lines) >= width, F.transform(F.sequence(F.lit(0), F.size(lines) - width), each))

    return bound(F.split(text, "\n"), hashed)


def _without(text: Column, starts: Column, width: int) -> Column:
    """The lines outside the runs of ``width`` that begin at the sorted ``starts``."""
    gap = lambda a, b: F.struct((a + width + 1).alias("first"), F.greatest(b - a - width, F.lit(0)).alias("size"))

    def left(lines: Column) -> Column:
        gaps = F.zip_with(F.concat(F.array(F.lit(-width)), starts), F.concat(starts, F.array(F.size(lines))), gap)
        return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["first"], g["size"])))

    return bound(F.split(text, "\n"), left)


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = WINDOW_LINES, removed: str | None = None
) -> DataFrame:
    """The documents, their texts without repeated passages.

    A passage of at least ``width`` lines stays where it occurs first: in the
    document with the smallest id (null before all), there at the first line.
    Every document stays, also one left empty; a null text stays null, and texts
    of fewer lines are not changed.  All columns are kept; ``removed`` names one
    to add with the number of lines taken out.
    """
    rows = numbered(docs, "line-texts")
    whole = F.col("doc")[text]
    windows = rows.select(F.col("doc")[id_col].alias("id"), "row", F.inline(_windows(whole, width)))
    windows = written(windows, "line-windows")
    place = F.struct("id", "row", "at")
    repeated = windows.groupBy("low", "high").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Read from files, so that Spark can split the windows of a passage that very many documents have.
    later = windows.join(written(repeated, "repeated-windows"), ["low", "high"]).where(~place.eqNullSafe(F.col("first")))
    starts = later.groupBy("row").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    left = F.when(F.col("starts").isNotNull(), _without(whole, F.col("starts"), width))
    joined = rows.join(starts, "row", "left").select("doc", left.alias("left"))
    new = F.when(F.col("left").isNull(), whole).otherwise(F.array_join("left", "\n"))
    taken = F.when(F.col("left").isNull(), 0).otherwise(F.size(F.split(whole, "\n")) - F.size("left"))
    columns = [(new if c == text else F.col("doc")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, *([taken.cast("long").alias(removed)] if removed else []))
