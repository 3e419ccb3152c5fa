"""A table that keeps the latest record of each id, fed by appending.

Changes are appended and sorted out when the table is read, so a record that is
written twice, or after a newer one, changes nothing.  Now and then the table is
compacted: what a reader would see becomes a new version, and later changes go
there.  Reading so costs the same after any number of changes.  One query at a
time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.sources.versions import new_folder, publish, versions

APPENDS_PER_VERSION = 50


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the greatest (partition, offset)."""
    cols = [c for c in rows.columns if c != "id"]
    order = F.struct("partition", "offset")
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return best.select("id", *[F.col(f"_row.{c}").alias(c) for c in cols])


class LatestRows:
    """The table under ``path``, with an ``id``, ``partition`` and ``offset`` among its columns."""

    def __init__(self, spark: SparkSession, path: str, appends_per_version: int = APPENDS_PER_VERSION):
        self.spark, self.path, self.limit = spark, path, appends_per_version
        self.folder = next(reversed(versions(spark, path).values()), None)
        self.appends = 0

    def _switch_to(self, rows: DataFrame) -> None:
        folder = new_folder(self.path)
        rows.write.parquet(folder)
        publish(self.spark, self.path, folder)
        self.folder, self.appends = folder, 0

    def append(self, rows: DataFrame) -> None:
        """Adds records, and compacts the table if it is time to."""
        if not self.folder:
            self._switch_to(rows.limit(0))
        latest_per_id(rows).write.mode("append").parquet(self.folder)
        self.appends += 1
        if self.appends >= self.limit:
            self._switch_to(self.read())

    def read(self) -> DataFrame:
        """The latest record of each id."""
        if not self.folder:
            raise ValueError(f"nothing was written to {self.path} yet")
        return latest_per_id(self.spark.read.parquet(self.folder))
