"""Reports over scored rows: counts, summaries, confident rows, previews.

Counts are hash aggregates with a partial (map-side) step, so a hot key such
as one very active author is combined on every executor before the shuffle
and never gathers its rows in one task.  Top-k reports are planned as
``TakeOrderedAndProject`` (a bounded heap per partition) or, per group, as a
window with a rank filter that Spark turns into a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.scores import passes_threshold


def row_count(df: DataFrame, out_col: str = "n") -> DataFrame:
    """One row with the number of input rows, null texts included."""
    return df.agg(F.count(F.lit(1)).alias(out_col))


def label_counts(df: DataFrame, label_col: str = "disaster_label") -> DataFrame:
    """Rows per label; a label with no rows is absent."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def label_summary(df: DataFrame, label_col: str = "disaster_label") -> DataFrame:
    """Label counts, largest first, ties by label."""
    return label_counts(df, label_col).orderBy(F.desc("count"), F.asc(label_col))


def filter_confident(
    df: DataFrame, threshold: float = 0.8, cls: int = 1
) -> DataFrame:
    """Rows of class ``cls`` whose rounded confidence is strictly above ``threshold``."""
    return df.filter(passes_threshold("prediction", "confidence", threshold, cls))


def top_confident(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most confident rows, ties by key ascending, in that order."""
    return df.orderBy(F.desc("confidence"), F.asc(key)).limit(int(k))


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order, cells untruncated."""
    return df.orderBy(F.asc(key)).limit(int(n))


def top_k_per_group(
    df: DataFrame, group: str | list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= k`` over a partitioned window is planned with a
    partial group limit before the shuffle, so each group sends at most
    ``k`` rows per input partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= int(k))
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def counts_by(
    df: DataFrame, keys: list[str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """Rows per key combination, plus any extra aggregates."""
    aggs = [F.count(F.lit(1)).alias("count")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.groupBy(*keys).agg(*aggs)
