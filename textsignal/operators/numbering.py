"""Dense row numbers, fixed-size batches, pages and prefixes over an order key.

A global ``row_number()`` window sorts the whole table in one task.  Here the
key range is cut into buckets at approximate quantiles, rows are numbered
inside their bucket (one window task per bucket), and each bucket's offset
is the running sum of the bucket counts before it.  The bucket count table
has one row per bucket, so its size is bounded and it is broadcast.

The result does not depend on file order or partitioning, because numbers
follow the order key only.  The key should be unique; ties get numbers in an
unspecified order.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one window task.
ROWS_PER_BUCKET = 100_000
# Upper bound on buckets, which also bounds the broadcast offset table.
MAX_BUCKETS = 100_000
# Prefixes and pages up to this many rows use a top-k sort instead of
# numbering the whole table.
TOP_K_LIMIT = 100_000


# Bucket column of an input small enough for one bucket.
_ONE_BUCKET = "_single_bucket"


def _bucketed(df: DataFrame, key: str, rows_per_bucket: int) -> tuple[DataFrame, str]:
    n = df.select(key).count()
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))
    if buckets == 1:
        return df.withColumn(_ONE_BUCKET, F.lit(0.0)), _ONE_BUCKET
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key, probs, 1.0 / (4 * buckets))
    splits = [-math.inf] + sorted({float(c) for c in cuts if c is not None}) + [math.inf]
    keyed = df.withColumn(
        "_bucket_key", F.coalesce(F.col(key).cast("double"), F.lit(-math.inf))
    )
    out = Bucketizer(
        splits=splits, inputCol="_bucket_key", outputCol="_bucket", handleInvalid="keep"
    ).transform(keyed)
    return out.drop("_bucket_key"), "_bucket"


def dense_row_numbers(
    df: DataFrame,
    key: str,
    out_col: str = "row_no",
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``key`` order.

    Numbers run from 0 to n-1 with no gaps or repeats.  An input of at most
    ``rows_per_bucket`` rows is one bucket, numbered by one window task with
    no offsets to add, so no join is planned.
    """
    bucketed, bcol = _bucketed(df, key, rows_per_bucket)
    in_bucket = F.row_number().over(Window.partitionBy(bcol).orderBy(F.col(key).asc_nulls_first())) - 1
    if bcol == _ONE_BUCKET:
        return bucketed.withColumn(out_col, in_bucket.cast("bigint")).drop(bcol)
    counts = bucketed.groupBy(bcol).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bcol,
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = bucketed.withColumn("_in_bucket", in_bucket)
    out = numbered.join(F.broadcast(offsets), bcol).withColumn(
        out_col, (F.col("_offset") + F.col("_in_bucket")).cast("bigint")
    )
    return out.drop(bcol, "_offset", "_in_bucket")


def batch_number(row_no: str | Column, size: int) -> Column:
    """1-based batch of a 0-based row number: ``floor(row_no / size) + 1``."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    r = F.col(row_no) if isinstance(row_no, str) else row_no
    return (F.floor(r / F.lit(int(size))) + 1).cast("bigint")


def assign_batches(df: DataFrame, key: str, size: int = 5, out_col: str = "batch_id") -> DataFrame:
    """Cut rows into batches of ``size`` in key order, numbered from 1.

    Every row is numbered before anything is dropped, so rows that a later
    filter removes still use up their slot.  Keeps ``row_no``.
    """
    numbered = dense_row_numbers(df, key)
    return numbered.withColumn(out_col, batch_number("row_no", size))


def prefix(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest key.

    Small prefixes are a top-k sort; larger ones filter dense row numbers so
    no single task holds the prefix.
    """
    if n <= 0:
        return df.limit(0)
    if n <= TOP_K_LIMIT:
        return df.orderBy(F.col(key).asc_nulls_first()).limit(int(n))
    return dense_row_numbers(df, key, "_row_no").filter(F.col("_row_no") < n).drop("_row_no")


def page(df: DataFrame, key: str, offset: int, size: int) -> DataFrame:
    """Rows at positions ``[offset, offset + size)`` in key order, in key order."""
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    if size == 0:
        return df.limit(0)
    if offset + size <= TOP_K_LIMIT:
        return df.orderBy(F.col(key).asc_nulls_first()).offset(int(offset)).limit(int(size))
    numbered = dense_row_numbers(df, key, "_row_no")
    return (
        numbered.filter((F.col("_row_no") >= offset) & (F.col("_row_no") < offset + size))
        .orderBy("_row_no")
        .drop("_row_no")
    )
