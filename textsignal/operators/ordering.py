"""Positions and running maxima in an order that spans the whole table.

A window over all rows sorts them in one task.  Here the rows are dealt out by
ranges of the order, so that each task has its own stretch of it, and what a
range needs from those before it is carried over from one row per range.  A
group that holds much of the table is spread over many ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.sources.workspace import stored

RANGE, POSITION = "_range", "_position"
_ID_BITS = 33


def in_order(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` dealt out by ranges of ``order`` and written once.

    Adds the number of the row's range and its position there, from 0.  ``ranges``
    defaults to the session's number of shuffle partitions.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The id is the partition's number, then the row's position in it.
    placed = stored(dealt.withColumn("_id", F.monotonically_increasing_id()), "in-order")
    position = F.col("_id").bitwiseAND((1 << _ID_BITS) - 1)
    return placed.withColumns({RANGE: F.shiftright("_id", _ID_BITS), POSITION: position}).drop("_id")


def row_numbers(placed: DataFrame, out_col: str = "row_no") -> DataFrame:
    """The rows of :func:`in_order` with their position in the whole table, from 0."""
    counts = placed.groupBy(RANGE).agg(F.count("*").alias("_rows"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(RANGE, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(offsets), RANGE)
    return numbered.withColumn(out_col, F.col("_before") + F.col(POSITION)).drop("_before", RANGE, POSITION)


def running_max(placed: DataFrame, value: str, out_col: str, by: list[str] | None = None, before: bool = False) -> DataFrame:
    """The rows of :func:`in_order` with the greatest ``value`` up to each, or before it.

    With ``by``, the first columns of the order, only rows of the same group count;
    null is a group of its own.  ``out_col`` is null where there is no such value.
    """
    by = by or []
    here = Window.partitionBy(RANGE, *by).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    totals = placed.groupBy(RANGE, *by).agg(F.max(value).alias("_most"))
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col(RANGE).alias("_to"), *[F.col(c).alias(f"_of_{c}") for c in by], F.max("_most").over(earlier).alias("_carried"))
    # Only the first group of a range can have begun before it, so there is at most one row per range.
    carried = F.broadcast(carried.where("_carried is not null"))
    same = F.col(RANGE) == F.col("_to")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    found = placed.withColumn("_here", F.max(value).over(here)).join(carried, same, "left")
    return found.withColumn(out_col, F.greatest("_here", "_carried")).select(*placed.columns, out_col)
