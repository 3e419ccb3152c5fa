"""Reference SQL for the jobs that check a model, over views named after the tables."""

from __future__ import annotations

from textsignal.plans.posts_sql import SCORED_POSTS_V1_SQL

DRIFT_REPORT_SQL = f"""
WITH scored AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, prediction, z FROM ({SCORED_POSTS_V1_SQL}) WHERE status = 'ok'
),
months AS (SELECT month, count(*) AS n_posts, avg(prediction) AS positive_share FROM scored GROUP BY month),
levels AS (SELECT DISTINCT z AS x FROM scored),
shares AS (SELECT month, x, avg(CAST(z <= x AS INTEGER)) AS share FROM scored, levels GROUP BY ALL),
base AS (SELECT x, share AS base_share FROM shares WHERE month = (SELECT min(month) FROM scored))
SELECT month, n_posts, positive_share, max(abs(share - base_share)) AS shift
FROM months JOIN shares USING (month) JOIN base USING (x) GROUP BY ALL
"""

TERM_INFLUENCE_SQL = r"""
WITH kept AS (
    SELECT model_name, bias, post_id, unnest(regexp_extract_all(lower(text), '\p{L}+')[1:max_tokens]) AS term
    FROM posts, models WHERE text IS NOT NULL
),
uses AS (SELECT model_name, bias, post_id, term, weight, count(*) AS n FROM kept JOIN model_terms USING (model_name, term) GROUP BY ALL),
scored AS (SELECT *, bias + sum(weight * n) OVER (PARTITION BY model_name, post_id) AS z FROM uses)
SELECT model_name, term, t.weight, count(post_id) AS n_posts, count(*) FILTER (z > 0) AS n_positive,
       count(*) FILTER ((z > 0) <> (z - s.weight * n > 0)) AS n_decisive
FROM model_terms t LEFT JOIN scored s USING (model_name, term)
WHERE model_name IN (SELECT model_name FROM models) GROUP BY ALL
"""
