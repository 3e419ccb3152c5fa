"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct
text seen so far.  New documents are reduced to their digests, compared with
the index by a sort-merge anti-join that leaves the index where it lies, and
the digests not yet known are appended.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.tables import written


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


class DigestIndex:
    """The texts seen so far: a table ``name`` of ``(digest, keep_id)``.

    The files lie in ``path``, or else in the warehouse.  Opening a path again
    continues its index, with the number of buckets it was made with; that is
    the session's number of shuffle partitions unless given.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, buckets: int | None = None):
        self.spark, self.name = spark, name
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        place = f"LOCATION '{path}'" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet {place} "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )

    def add(self, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
        """Adds the documents' texts; one row per document with what becomes of it.

        Returns ``id_col``, ``keep_id`` (id of the document that stays),
        ``group_size`` (documents of this call with the text), ``kept`` and the
        SHA-256 ``digest``.  Of equal texts the index's document stays, also where
        it is delivered again, else the one with the largest id; a null id is the
        smallest.  Of rows that repeat both id and text exactly one is kept.  Null
        texts count as empty.
        """
        rows = written(
            docs.select(
                F.col(id_col).cast("long").alias("id"),
                F.unhex(F.sha2(normalized(F.col(text)), 256)).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            ),
            "digests",
        )
        last = F.max(F.struct("id", "row"))
        groups = written(rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size")), "groups")
        index = self.spark.table(self.name)
        known = groups.hint("merge").join(index.hint("merge"), "digest").select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
        known = written(known, "known")
        # The index's own document may come again, as in a rerun of a job that failed later on.
        own = rows.join(known, "digest").where(F.col("id").eqNullSafe(F.col("known_id"))).groupBy("digest").agg(F.max("row").alias("own_row"))
        fresh = groups.hint("merge").join(index.hint("merge"), "digest", "left_anti")
        fresh = fresh.select("digest", F.col("last.id").alias("keep_id"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)
        decided = groups.join(known, "digest", "left").join(own, "digest", "left").select(
            "digest",
            "group_size",
            F.when(F.col("known"), F.col("known_id")).otherwise(F.col("last.id")).alias("keep_id"),
            F.when(F.col("known"), F.col("own_row")).otherwise(F.col("last.row")).alias("keep_row"),
        )
        # Read from files, so that Spark can split the rows of a text that very many documents have.
        return rows.join(written(decided, "decided"), "digest").select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            "digest",
        )
