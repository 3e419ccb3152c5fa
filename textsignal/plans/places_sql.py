"""Reference SQL for the report of places, over views named after the tables."""

from __future__ import annotations

from textsignal.plans.posts_sql import SCORED_POSTS_V1_SQL

_SPACE = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]"
_TRIMMED = rf"regexp_replace(location, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_NO_WORD = r"[^\p{L}\p{N}]"

PLACE_REPORT_SQL = rf"""
WITH places AS (SELECT DISTINCT {_TRIMMED} AS place FROM posts WHERE regexp_matches({_TRIMMED}, '^\p{{Lu}}')),
found AS (
    SELECT s.post_id, s.text, s.created_at, {_TRIMMED} AS own
    FROM ({SCORED_POSTS_V1_SQL}) s JOIN posts USING (post_id) WHERE prediction = 1 AND confidence > threshold
),
mentions AS (
    SELECT post_id, place FROM found JOIN places ON contains(text, place)
    WHERE regexp_matches(text, '(^|{_NO_WORD})' || regexp_escape(place) || '($|{_NO_WORD})')
),
located AS (SELECT post_id, own AS place FROM found SEMI JOIN places ON own = place),
hits AS (
    SELECT coalesce(l.place, m.place) AS place, coalesce(l.post_id, m.post_id) AS post_id, l.place IS NOT NULL AS located, m.place IS NOT NULL AS mentioned
    FROM located l FULL JOIN mentions m ON l.place = m.place AND l.post_id = m.post_id
)
SELECT place, count(*) AS n_posts, count(*) FILTER (located) AS n_located, count(*) FILTER (mentioned) AS n_mentioned,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM hits JOIN found USING (post_id) GROUP BY place
"""
