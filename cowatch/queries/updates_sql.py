"""SQL equivalents of the maintenance jobs, written as full rebuilds."""

from cowatch.queries.dataset_sql import (
    CELLS,
    EVENTS,
    UPDATED_RATINGS,
    LATEST,
    RANKED,
    TITLES,
    VALID_RATINGS,
    matrix,
    ranked,
)

UPSERT_RATINGS = f"""WITH {VALID_RATINGS}, {LATEST}, {EVENTS}
SELECT user_id, movie_id, coalesce(e.rating, b.rating) AS rating,
    coalesce(rated_at::DATE, rated_on) AS rated_on,
    CASE WHEN kind IS NULL THEN 'kept' WHEN b.rating IS NULL THEN 'inserted' ELSE 'updated' END
        AS origin
FROM latest b FULL JOIN deciding e USING (user_id, movie_id) WHERE kind IS DISTINCT FROM 'remove'"""

UPDATE_COOCCURRENCE = f"""WITH {CELLS}, {EVENTS}, {UPDATED_RATINGS}, {matrix("grown", "later")}
SELECT movie_a, movie_b, coalesce(cells.n, 0) AS n_before, later.n AS n_after
FROM later LEFT JOIN cells USING (movie_a, movie_b)"""

ERASE_CLOSED_ACCOUNTS = f"""WITH {CELLS},
remaining AS (SELECT * FROM used ANTI JOIN closed_accounts USING (user_id)),
{matrix("remaining", "later")}
SELECT movie_a, movie_b, cells.n AS n_before, coalesce(later.n, 0) AS n_after
FROM cells LEFT JOIN later USING (movie_a, movie_b) WHERE n_before <> n_after"""

REFRESH_RECOMMENDATIONS = f"""
WITH {RANKED}, {EVENTS}, {UPDATED_RATINGS}, {matrix("grown", "later")}, {ranked("grown", "later", "fresh")}
SELECT user_id, movie_id, a.rank AS old_rank, b.rank AS new_rank,
    CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'dropped' ELSE 'moved' END
        AS change
FROM (SELECT * FROM ranked WHERE rank <= 5) a
    FULL JOIN (SELECT * FROM fresh WHERE rank <= 5) b USING (user_id, movie_id)
WHERE a.rank IS DISTINCT FROM b.rank"""

RECOMMEND_FROM_SAVED_MODEL = f"""WITH {VALID_RATINGS}, {EVENTS}, {UPDATED_RATINGS}, {TITLES},
remaining AS (SELECT * FROM grown ANTI JOIN closed_accounts USING (user_id)),
{matrix("remaining")}, {ranked("remaining")}
SELECT user_id, rank, movie_id, title, score
FROM ranked LEFT JOIN titles USING (movie_id) WHERE rank <= 5"""
