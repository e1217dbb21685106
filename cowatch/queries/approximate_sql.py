"""Reference SQL for the approximate queries that produce exact results."""

from cowatch.queries.dataset_sql import AUDIENCES, RANKED, VALID_RATINGS

APPROX_SCORE_QUANTILES = f"""WITH {RANKED},
sorted AS (
    SELECT movie_id, count(*) AS candidates, list(score ORDER BY score) AS scores
    FROM ranked GROUP BY 1)
SELECT movie_id, candidates, scores[(50 * candidates + 99) // 100] AS p50,
    scores[(90 * candidates + 99) // 100] AS p90, scores[(99 * candidates + 99) // 100] AS p99
FROM sorted"""

APPROX_LOOKALIKE_ACCOUNTS = f"""WITH {VALID_RATINGS}, {AUDIENCES},
long AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM viewings QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common,
    common / (a.size + b.size - common) AS jaccard
FROM long a JOIN long b USING (movie_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.9"""
