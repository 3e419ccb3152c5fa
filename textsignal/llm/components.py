"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest neighbour, until only stars remain.  The number of rounds grows
with the logarithm of the longest chain, the link table never grows, and the
minimum per node is pre-aggregated, so a node with very many links is no
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.llm.tables import written


def _pointed(links: DataFrame, larger: bool) -> DataFrame:
    """Each node's chosen neighbours (and itself), linked to the smallest."""
    if larger:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    # Read from files, so that Spark can split the links of a node that has very many.
    lowest = written(lowest, "lowest-neighbours")
    if larger:
        chosen = near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        chosen = near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
    return chosen.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the links ``(a, b)`` but the roots.

    ``root`` is the smallest node reachable.  Links of a node with itself and
    repeated links change nothing; no links give no rows.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        links = written(_pointed(_pointed(links, larger=True), larger=False), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
