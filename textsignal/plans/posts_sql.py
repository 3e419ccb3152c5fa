"""Reference SQL for the posts jobs, as plain SQL over views named after the
tables (``posts``, ``models``, ``model_terms``).

These statements state what each job returns in a second engine, so tests can
compare the Spark jobs against them row for row.  Scoring is written the
straightforward way: tokens are unnested, joined to the term table and summed
per post.
"""

from __future__ import annotations

# Non-blank: any code point outside U+0009..U+000D, U+001C..U+001F, U+0085 and class Z.
_NON_BLANK = r"[^\x09-\x0d\x1c-\x1f\x85\p{Z}]"


def _scored(model: str) -> str:
    return rf"""
    WITH m AS (
        SELECT bias, max_tokens, positive_label, negative_label, threshold
        FROM models WHERE model_name = '{model}'
    ),
    t AS (SELECT DISTINCT term, weight FROM model_terms WHERE model_name = '{model}'),
    p AS (SELECT post_id, text, keyword, handle, created_at FROM posts WHERE text IS NOT NULL),
    tok AS (
        SELECT post_id,
               unnest((regexp_extract_all(lower(text), '\p{{L}}+'))[1:(SELECT max_tokens FROM m)]) AS term
        FROM p
    ),
    w AS (
        SELECT tok.post_id, sum(t.weight) AS w
        FROM tok JOIN t ON tok.term = t.term GROUP BY tok.post_id
    ),
    z AS (
        SELECT p.*, (SELECT bias FROM m) + coalesce(w.w, 0) AS z,
               NOT regexp_matches(p.text, '{_NON_BLANK}') AS blank
        FROM p LEFT JOIN w ON p.post_id = w.post_id
    )
    SELECT post_id, text, keyword, handle, created_at,
           CAST(CASE WHEN blank THEN 0 WHEN z > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
           CASE WHEN blank THEN 0.0 ELSE round_even(1 / (1 + exp(-abs(z))), 4) END AS confidence,
           CASE WHEN blank THEN 0.0 ELSE 1 / (1 + exp(-abs(z))) END AS raw_confidence,
           CASE WHEN blank THEN 'blank' ELSE 'ok' END AS status,
           CASE WHEN NOT blank AND z > 0 THEN (SELECT positive_label FROM m)
                ELSE (SELECT negative_label FROM m) END AS disaster_label,
           (SELECT threshold FROM m) AS threshold, z
    FROM z
    """


SCORED_POSTS_V1_SQL = _scored("lex-disaster-v1")
SCORED_POSTS_V2_SQL = _scored("lex-disaster-v2")

CLASSIFY_TEXT_SQL = f"""
SELECT post_id, text, prediction, confidence, status, disaster_label
FROM ({SCORED_POSTS_V1_SQL})
"""

LABEL_COUNTS_SQL = f"""
SELECT disaster_label, count(*) AS count FROM ({SCORED_POSTS_V1_SQL}) GROUP BY disaster_label
"""

LABEL_SUMMARY_SQL = f"""
SELECT disaster_label, count(*) AS count FROM ({SCORED_POSTS_V1_SQL})
GROUP BY disaster_label ORDER BY count DESC, disaster_label
"""

BLANK_TEXT_DEFAULT_SQL = f"""
SELECT post_id, text, text IS NULL AS is_null, CAST(0 AS INTEGER) AS prediction, 0.0::DOUBLE AS confidence
FROM posts WHERE text IS NULL OR NOT regexp_matches(text, '{_NON_BLANK}')
"""

DROP_NULL_TEXT_SQL = """
SELECT post_id, handle, text, keyword, location, lang, source, created_at
FROM posts WHERE text IS NOT NULL
"""

ROW_COUNT_SQL = "SELECT count(*) AS n FROM posts"

FILTER_CONFIDENT_SQL = f"""
SELECT post_id, text, confidence FROM ({SCORED_POSTS_V1_SQL})
WHERE prediction = 1 AND confidence > threshold
"""

TOP_CONFIDENT_SQL = f"""
SELECT post_id, text, confidence FROM ({FILTER_CONFIDENT_SQL})
ORDER BY confidence DESC, post_id LIMIT 10
"""

PREVIEW_SQL = f"""
SELECT post_id, text, disaster_label, confidence FROM ({SCORED_POSTS_V1_SQL})
ORDER BY post_id LIMIT 20
"""

PROJECT_COLUMNS_SQL = f"""
SELECT post_id, text, disaster_label, confidence FROM ({SCORED_POSTS_V1_SQL})
"""

LABEL_PREDICTION_SQL = f"""
SELECT post_id, prediction, disaster_label FROM ({SCORED_POSTS_V1_SQL})
"""

UNPACK_PREDICTION_SQL = f"""
SELECT post_id, prediction, confidence FROM ({SCORED_POSTS_V1_SQL})
"""

TEXT_SNIPPET_SQL = """
SELECT post_id, coalesce(substring(text, 1, 60), '') || '...' AS snippet FROM posts
"""

FORMAT_RESULT_SQL = f"""
SELECT post_id,
       disaster_label || ' (' || printf('%.3f', round_even(raw_confidence, 3)) || '): '
       || substring(text, 1, 60) || '...' AS result
FROM ({SCORED_POSTS_V2_SQL})
"""

LABEL_COUNTS_BY_KEYWORD_SQL = f"""
SELECT keyword, disaster_label, count(*) AS count FROM ({SCORED_POSTS_V1_SQL})
GROUP BY keyword, disaster_label
"""

DAILY_LABEL_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, disaster_label, count(*) AS count,
       count(*) FILTER (WHERE prediction = 1 AND confidence > threshold) AS n_confident
FROM ({SCORED_POSTS_V1_SQL})
GROUP BY 1, 2
"""

HANDLE_LABEL_COUNTS_SQL = f"""
SELECT handle, count(*) AS n_posts,
       count(*) FILTER (WHERE prediction = 1) AS n_positive,
       max(confidence) FILTER (WHERE prediction = 1) AS max_confidence
FROM ({SCORED_POSTS_V1_SQL})
GROUP BY handle
"""

TOP_CONFIDENT_PER_KEYWORD_SQL = f"""
SELECT keyword, post_id, text, confidence, CAST(rank AS INTEGER) AS rank FROM (
    SELECT keyword, post_id, text, confidence,
           row_number() OVER (PARTITION BY keyword ORDER BY confidence DESC, post_id) AS rank
    FROM ({SCORED_POSTS_V1_SQL})
    WHERE prediction = 1 AND confidence > threshold
) WHERE rank <= 3
"""

COMPARE_MODELS_SQL = f"""
SELECT a.prediction AS v1_prediction, b.prediction AS v2_prediction, count(*) AS posts
FROM ({SCORED_POSTS_V1_SQL}) a JOIN ({SCORED_POSTS_V2_SQL}) b ON a.post_id = b.post_id
GROUP BY 1, 2
"""

ASSIGN_ROW_ID_SQL = """
SELECT post_id, row_number() OVER (ORDER BY post_id) - 1 AS row_no FROM posts
"""

ASSIGN_BATCHES_SQL = """
SELECT post_id, text, (row_number() OVER (ORDER BY post_id) - 1) // 5 + 1 AS batch_id FROM posts
"""

NONEMPTY_BATCHES_SQL = f"""
SELECT batch_id, count(text) AS n_texts FROM ({ASSIGN_BATCHES_SQL})
GROUP BY batch_id HAVING count(text) > 0
"""

BATCHED_SCORING_SQL = f"""
SELECT s.post_id, s.text, s.prediction, s.confidence, CAST(b.batch_id AS INTEGER) AS batch_id, s.disaster_label
FROM ({SCORED_POSTS_V1_SQL}) s JOIN ({ASSIGN_BATCHES_SQL}) b ON s.post_id = b.post_id
"""

BATCH_LABEL_COUNTS_SQL = f"""
SELECT batch_id, disaster_label, count(*) AS count FROM ({BATCHED_SCORING_SQL})
GROUP BY batch_id, disaster_label
"""

PAGE_ROWS_SQL = """
SELECT post_id, text FROM posts ORDER BY post_id LIMIT 5 OFFSET 0
"""

EXCEPT_ROWS_SQL = """
SELECT text FROM (SELECT text FROM posts ORDER BY post_id LIMIT 10)
EXCEPT
SELECT text FROM (SELECT text FROM posts ORDER BY post_id LIMIT 5)
"""

SUBTRACT_BATCHES_SQL = """
SELECT (min(row_no) // 5) + 1 AS batch_id, text FROM (
    SELECT text, row_number() OVER (ORDER BY post_id) - 1 AS row_no FROM posts
) GROUP BY text
"""

HOURLY_LABEL_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, disaster_label, count(*) AS count
FROM ({SCORED_POSTS_V1_SQL})
GROUP BY 1, 2
"""
