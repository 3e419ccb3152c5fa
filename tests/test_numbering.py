"""Dense row numbers and batches, on one bucket and on many.

Inputs of up to a million rows are one bucket, so the many-bucket path is
forced here with a tiny bucket size and compared with numbering in Python.
"""

from __future__ import annotations

import pytest

from textsignal.operators import numbering as N
from tests.oracle import duck


def _nulls_first(k):
    return (k is not None, k if k is not None else 0)


def _numbers(df, key, **kw):
    rows = [(r[key], r["row_no"]) for r in N.dense_row_numbers(df, key, **kw).collect()]
    return sorted(rows, key=lambda kv: _nulls_first(kv[0]))


def _expected(keys):
    return [(k, i) for i, k in enumerate(sorted(keys, key=_nulls_first))]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1_000_000])
def test_dense_numbers_small_rows(spark, rows_per_bucket):
    # A null key, negative and very large keys, and gaps in the key range.
    keys = [None, 7, -3, 10**12, 0, 5, 6, 100, 2, -10**9, 41, 42, 43]
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "k bigint, t string").repartition(4)
    assert _numbers(df, "k", rows_per_bucket=rows_per_bucket) == _expected(keys)


def test_single_bucket_plans_no_join(spark):
    df = spark.createDataFrame([(i,) for i in range(20)], "k bigint")
    plan = N.dense_row_numbers(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_many_buckets_over_posts_match_sql(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("post_id")
    got = sorted(tuple(r) for r in N.assign_batches(posts, "post_id", 5).select("post_id", "row_no", "batch_id").collect())
    got_many = sorted(
        tuple(r)
        for r in N.dense_row_numbers(posts, "post_id", rows_per_bucket=500)
        .withColumn("batch_id", N.batch_number("row_no", 5))
        .select("post_id", "row_no", "batch_id")
        .collect()
    )
    want = duck(sf001).execute(
        "SELECT post_id, row_number() OVER (ORDER BY post_id) - 1 AS row_no, "
        "(row_number() OVER (ORDER BY post_id) - 1) // 5 + 1 AS batch_id FROM posts ORDER BY post_id"
    ).fetchall()
    assert got == [tuple(r) for r in want]
    assert got_many == got
