"""Reference SQL for the logit jobs, over a view named ``embeddings``."""

from __future__ import annotations

LOGITS_SQL = """
SELECT vec_id, x0, x1,
       embedding IS NOT NULL AND len(embedding) >= 2 AND x0 IS NOT NULL AND x1 IS NOT NULL
       AND isfinite(x0) AND isfinite(x1) AS ok
FROM (SELECT vec_id, embedding, CAST(embedding[1] AS DOUBLE) AS x0, CAST(embedding[2] AS DOUBLE) AS x1
      FROM embeddings)
"""

SOFTMAX_SCORES_SQL = f"""
SELECT vec_id,
       CASE WHEN ok THEN [exp(x0 - greatest(x0, x1)) / (exp(x0 - greatest(x0, x1)) + exp(x1 - greatest(x0, x1))),
                          exp(x1 - greatest(x0, x1)) / (exp(x0 - greatest(x0, x1)) + exp(x1 - greatest(x0, x1)))]
       END AS probs
FROM ({LOGITS_SQL})
"""

PICK_CLASS_SQL = f"""
SELECT vec_id,
       CAST(CASE WHEN probs IS NULL THEN 0 WHEN probs[2] > probs[1] THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN probs IS NULL THEN 0.0 ELSE round_even(greatest(probs[1], probs[2]), 4) END AS confidence,
       CASE WHEN probs IS NULL THEN 'error' ELSE 'ok' END AS status
FROM ({SOFTMAX_SCORES_SQL})
"""

ROUND_CONFIDENCE_SQL = f"""
SELECT vec_id, raw, round_even(raw, 4) AS rounded, round_even(raw, 4) > 0.8 AS passes
FROM (SELECT vec_id, 1 / (1 + exp(-abs(x1 - x0))) AS raw FROM ({LOGITS_SQL}) WHERE ok)
"""
