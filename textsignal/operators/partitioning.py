"""Spreading a narrow input over the cluster before per-row work.

A scan yields one task per file split, and a small table stored as one or
two Parquet row groups yields one or two tasks, leaving the other cores idle
while Python UDFs run.  Native expressions are cheap enough per row that a
shuffle to spread them costs about what it saves, so this is used before
Python work only.  :func:`spread` adds a round-robin repartition only when the
input has fewer partitions than the cluster's default parallelism; a large
input, already split into many tasks, is left alone, so no shuffle is added
where the data is big.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df``, repartitioned round-robin if it has too few partitions."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def spread_by_range(df: DataFrame, col: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``col`` if it has too few partitions.

    Used before a partitioned write, so each output folder is written by
    one task and the folders are written by many tasks in parallel.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartitionByRange(target, col)
