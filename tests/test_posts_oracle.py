"""Posts jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from textsignal.plans import posts as P
from textsignal.plans import posts_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    ("classify_text", Q.CLASSIFY_TEXT_SQL, False),
    ("label_counts", Q.LABEL_COUNTS_SQL, False),
    ("label_summary", Q.LABEL_SUMMARY_SQL, True),
    ("blank_text_default", Q.BLANK_TEXT_DEFAULT_SQL, False),
    ("drop_null_text", Q.DROP_NULL_TEXT_SQL, False),
    ("row_count", Q.ROW_COUNT_SQL, False),
    ("filter_confident", Q.FILTER_CONFIDENT_SQL, False),
    ("top_confident", Q.TOP_CONFIDENT_SQL, True),
    ("preview", Q.PREVIEW_SQL, True),
    ("project_columns", Q.PROJECT_COLUMNS_SQL, False),
    ("label_prediction", Q.LABEL_PREDICTION_SQL, False),
    ("unpack_prediction", Q.UNPACK_PREDICTION_SQL, False),
    ("text_snippet", Q.TEXT_SNIPPET_SQL, False),
    ("format_result", Q.FORMAT_RESULT_SQL, False),
    ("label_counts_by_keyword", Q.LABEL_COUNTS_BY_KEYWORD_SQL, False),
    ("daily_label_counts", Q.DAILY_LABEL_COUNTS_SQL, False),
    ("handle_label_counts", Q.HANDLE_LABEL_COUNTS_SQL, False),
    ("top_confident_per_keyword", Q.TOP_CONFIDENT_PER_KEYWORD_SQL, False),
    ("compare_models", Q.COMPARE_MODELS_SQL, False),
    ("assign_row_id", Q.ASSIGN_ROW_ID_SQL, False),
    ("assign_batches", Q.ASSIGN_BATCHES_SQL, False),
    ("nonempty_batches", Q.NONEMPTY_BATCHES_SQL, False),
    ("batch_label_counts", Q.BATCH_LABEL_COUNTS_SQL, False),
    ("page_rows", Q.PAGE_ROWS_SQL, True),
    ("except_rows", Q.EXCEPT_ROWS_SQL, False),
    ("subtract_batches", Q.SUBTRACT_BATCHES_SQL, False),
    ("hourly_label_counts", Q.HOURLY_LABEL_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_posts_job_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(P, name)(spark, sf001)
    assert_same(df, duck(sf001), sql, ordered)


def test_decoded_keyword_counts_merge_spellings(spark, sf001):
    from urllib.parse import unquote

    con = duck(sf001)
    want = {}
    for kw, lbl, n in con.execute(f"SELECT keyword, disaster_label, count(*) FROM ({Q.SCORED_POSTS_V1_SQL}) GROUP BY 1, 2").fetchall():
        key = (unquote(kw) if kw is not None else None, lbl)
        want[key] = want.get(key, 0) + n
    got = {(r.keyword, r.disaster_label): r["count"] for r in P.decoded_keyword_label_counts(spark, sf001).collect()}
    assert got == want
    assert not any(k and "%20" in k for k, _ in got)
