"""Reference SQL for the topic-record jobs, over a view named ``topic_records``."""

from __future__ import annotations

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, key, value, count(*) AS copies, min("offset") AS first_offset
FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records WHERE value IS NOT NULL)
GROUP BY topic, key, value HAVING count(*) >= 2
"""
