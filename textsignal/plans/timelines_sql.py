"""Reference SQL for the jobs over posts in time, over views named after the tables."""

from __future__ import annotations

from textsignal.plans.posts_sql import SCORED_POSTS_V1_SQL

LATE_POST_REPORT_SQL = """
WITH arrived AS (SELECT handle, created_at, arrived_at FROM posts JOIN post_arrivals USING (post_id)),
moments AS (SELECT arrived_at, max(created_at) AS newest FROM arrived GROUP BY arrived_at),
seen AS (
    SELECT arrived_at, max(newest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM moments
)
SELECT handle, CAST(created_at AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (before > created_at) AS n_late,
       max(epoch_us(before) - epoch_us(created_at)) FILTER (before > created_at) AS max_late_us
FROM arrived JOIN seen USING (arrived_at)
GROUP BY ALL HAVING count(*) FILTER (before > created_at) > 0
"""

INCIDENT_REPORT_SQL = f"""
WITH confident AS (
    SELECT post_id, replace(keyword, '%20', ' ') AS keyword, handle, created_at, confidence
    FROM ({SCORED_POSTS_V1_SQL}) WHERE prediction = 1 AND confidence > threshold
),
marked AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY keyword ORDER BY created_at, post_id) <= INTERVAL 1 HOUR AS follows
    FROM confident
),
numbered AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY keyword ORDER BY created_at, post_id) AS incident
    FROM marked
)
SELECT keyword, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_posts,
       count(DISTINCT handle) AS n_handles, first(post_id ORDER BY confidence DESC, post_id) AS top_post_id
FROM numbered GROUP BY keyword, incident
"""

REPOST_REPORT_SQL = f"""
WITH based AS (SELECT post_id, regexp_replace(text, '^(RT )+', '') AS text, handle, created_at FROM posts WHERE text IS NOT NULL),
shared AS (
    SELECT text, first(post_id ORDER BY created_at, post_id) AS first_post_id, first(handle ORDER BY created_at, post_id) AS first_handle,
           count(*) AS n_posts, count(DISTINCT handle) AS n_handles, min(created_at) AS first_at, max(created_at) AS last_at
    FROM based GROUP BY text HAVING count(*) > 1
),
scored AS ({SCORED_POSTS_V1_SQL.replace("FROM posts WHERE text IS NOT NULL", "FROM (SELECT first_post_id AS post_id, text, NULL AS keyword, first_handle AS handle, first_at AS created_at FROM shared)")})
SELECT shared.* FROM shared JOIN scored ON scored.post_id = shared.first_post_id WHERE scored.prediction = 1
"""
