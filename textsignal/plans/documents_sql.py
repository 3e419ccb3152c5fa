"""Reference SQL for the jobs over documents, over views named after the tables."""

from __future__ import annotations

from textsignal.functions.text import NON_BLANK_PATTERN
from textsignal.plans.documents import TEST_LEXICON_BIAS, TEST_LEXICON_MAX_TOKENS, TEST_LEXICON_WEIGHTS

_TERMS = ", ".join(f"('{term}', {weight})" for term, weight in TEST_LEXICON_WEIGHTS.items())

# Every value of the fit is the greatest, over where a step may begin, of the least share from there on.
CALIBRATE_CONFIDENCE_SQL = rf"""
WITH terms(term, weight) AS (VALUES {_TERMS}),
docs AS (SELECT doc_id, text FROM documents WHERE regexp_matches(text, '{NON_BLANK_PATTERN}')),
tokens AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{{L}}+')[1:{TEST_LEXICON_MAX_TOKENS}]) AS term FROM docs),
sums AS (SELECT doc_id, sum(weight) AS weight FROM tokens JOIN terms USING (term) GROUP BY doc_id),
scored AS (SELECT doc_id, {TEST_LEXICON_BIAS} + coalesce(weight, 0) AS z FROM docs LEFT JOIN sums USING (doc_id)),
levels AS (SELECT z, count(*) AS n, sum(toxic) AS n_true FROM scored JOIN labels USING (doc_id) WHERE toxic IN (0, 1) GROUP BY z),
ends AS (SELECT z, sum(n) OVER (ORDER BY z) AS n, sum(n_true) OVER (ORDER BY z) AS n_true, n AS own, n_true AS own_true FROM levels),
shares AS (
    SELECT a.z AS first, b.z AS last, (b.n_true - a.n_true + a.own_true) / (b.n - a.n + a.own) AS share FROM ends a JOIN ends b ON a.z <= b.z
),
least AS (SELECT first, levels.z, min(share) AS share FROM shares JOIN levels ON levels.z BETWEEN first AND last GROUP BY ALL),
fitted AS (SELECT z, max(share) AS value FROM least GROUP BY z)
SELECT doc_id, 1 / (1 + exp(-scored.z)) AS score, coalesce(fitted.value, (SELECT min(value) FROM fitted)) AS calibrated
FROM scored ASOF LEFT JOIN fitted ON scored.z >= fitted.z
"""

THRESHOLD_REPORT_SQL = rf"""
WITH terms(term, weight) AS (VALUES {_TERMS}),
known AS (SELECT doc_id, text, toxic FROM documents JOIN labels USING (doc_id) WHERE text IS NOT NULL AND toxic IN (0, 1)),
tokens AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{{L}}+')[1:{TEST_LEXICON_MAX_TOKENS}]) AS term FROM known),
sums AS (SELECT doc_id, sum(weight) AS weight FROM tokens JOIN terms USING (term) GROUP BY doc_id),
scored AS (
    SELECT toxic, {TEST_LEXICON_BIAS} + coalesce(weight, 0) AS z FROM known LEFT JOIN sums USING (doc_id)
),
flagged AS (
    SELECT toxic, CASE WHEN z > 0 THEN CAST(round_even(1 / (1 + exp(-z)), 4) AS DECIMAL(5, 4)) ELSE 0 END AS confidence FROM scored
),
steps AS (SELECT CAST(i / 100 AS DECIMAL(3, 2)) AS threshold FROM range(50, 100) r(i))
SELECT threshold, count(*) FILTER (confidence > threshold) AS n_flagged,
       count(*) FILTER (confidence > threshold AND toxic = 1) AS n_correct,
       count(*) FILTER (confidence > threshold AND toxic = 1) / nullif(count(*) FILTER (confidence > threshold), 0) AS precision,
       count(*) FILTER (confidence > threshold AND toxic = 1) / nullif(count(*) FILTER (toxic = 1), 0) AS recall
FROM steps LEFT JOIN flagged ON true GROUP BY threshold
"""
