"""SQL equivalents of the model and recommendation queries."""

from cowatch.queries.dataset_sql import (
    AUDIENCES,
    CELLS,
    CENTS,
    LATEST,
    LINKS,
    RANKED,
    TITLES,
    UNROUNDED,
    VALID_RATINGS,
    matrix,
    near_tie_ranks,
    pruned,
    ranked,
)

MOVIE_NEIGHBOR_LISTS = f"""WITH {CELLS}
SELECT movie_a AS movie_id, count(*)::INT AS degree,
    list(struct_pack(movie_id := movie_b, n := n) ORDER BY movie_b) AS neighbors
FROM cells GROUP BY 1"""

MOVIE_TOTALS = f"""WITH {CELLS}
SELECT movie_b AS movie_id, total, n AS diagonal FROM cells WHERE movie_a = movie_b"""

NORMALIZED_MATRIX = f"WITH {CELLS} SELECT *, n / total AS weight FROM cells"

RECOMMEND_TOP_N = f"""WITH {RANKED}, {TITLES}
SELECT user_id, rank, movie_id, title, score
FROM ranked LEFT JOIN titles USING (movie_id) WHERE rank <= 5"""

RECOMMEND_UNROUNDED = f"""WITH {CELLS}, {ranked(score=UNROUNDED)}
SELECT * FROM ranked WHERE rank <= 5"""

EXPLAIN_RECOMMENDATIONS = f"""WITH {RANKED}
SELECT user_id, movie_b AS movie_id, movie_a AS via_movie_id, rating, n, total,
    rating * n / total AS term, {CENTS} AS cents
FROM ranked JOIN used USING (user_id)
    JOIN cells ON movie_a = used.movie_id AND movie_b = ranked.movie_id
WHERE rank = 1"""

RECOMMENDATION_LISTS = f"""WITH {RANKED}, {TITLES},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS candidates FROM ranked)
SELECT user_id, candidates, list(struct_pack(movie_id, title, score) ORDER BY rank) AS movies
FROM counted LEFT JOIN titles USING (movie_id) WHERE rank <= 3 OR candidates <= 5 GROUP BY 1, 2"""

ANSWER_LIST_REQUESTS = f"""WITH {RANKED}, {TITLES}
SELECT request_id, rank, user_id, movie_id, title, score
FROM list_requests JOIN ranked USING (user_id) LEFT JOIN titles USING (movie_id)
WHERE rank <= coalesce(list_size, 5)"""

BEST_AUDIENCES = f"""WITH {RANKED},
turned AS (
    SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INT
        AS rank, user_id, score
    FROM ranked)
SELECT * FROM turned WHERE rank <= 100"""

RECOMMEND_PRUNED_MATRIX = (
    f"WITH {CELLS}, {pruned(20)} SELECT * FROM pruned20 WHERE rank <= 5"
)

RECOMMEND_RECENT_HISTORIES = f"""WITH {VALID_RATINGS}, {LATEST},
recent AS (
    SELECT * FROM latest QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY rated_on DESC NULLS LAST, movie_id) <= 20),
{matrix("recent")}, {ranked("recent", seen="used")}
SELECT * FROM ranked WHERE rank <= 5"""

RECOMMEND_WITH_FALLBACK = f"""WITH {RANKED}, {AUDIENCES},
personal AS (SELECT * FROM ranked WHERE rank <= 5 AND score > 0),
chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY raters DESC, movie_id) AS place FROM audiences),
people AS (
    SELECT user_id, count(movie_id) AS movies
    FROM (SELECT user_id, movie_id FROM viewings UNION ALL SELECT user_id, NULL FROM list_requests)
    WHERE user_id IS NOT NULL GROUP BY 1),
offers AS (
    SELECT user_id, movie_id, 'personal' AS source, score, rank AS place FROM personal
    UNION ALL
    SELECT user_id, movie_id, 'popular', NULL, place
    FROM (SELECT * FROM people JOIN chart ON place <= movies + 10)
        ANTI JOIN used USING (user_id, movie_id) ANTI JOIN personal USING (user_id, movie_id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY source, place))::INT AS rank,
    movie_id, source, score
FROM offers QUALIFY rank <= 5"""

_WALK_STEPS = ",".join(f"""
walk{step} AS (
    SELECT user_id, movie_id, sum(score) AS score FROM (
        SELECT user_id, movie_id, 0.15 * score AS score FROM walk0
        UNION ALL
        SELECT user_id, movie_b, 0.85 * score * share
        FROM walk{step - 1} JOIN moves ON movie_id = movie_a)
    GROUP BY 1, 2)""" for step in (1, 2, 3))

RANDOM_WALK_RECOMMENDATIONS = f"""WITH {CELLS}, {LINKS},
walk0 AS (
    SELECT user_id, movie_id, sum(rating) / sum(sum(rating)) OVER (PARTITION BY user_id) AS score
    FROM used GROUP BY 1, 2),
{_WALK_STEPS},
reached AS (SELECT * FROM walk3 ANTI JOIN used USING (user_id, movie_id) WHERE score > 0),
{near_tie_ranks("reached", "user_id", "score", "movie_id")}
SELECT user_id, rank, movie_id, score FROM tied WHERE rank <= 5"""

_SELECTION_STEPS = ",".join(f"""
gains{step} AS (
    SELECT p.user_id, p.rank, p.movie_id, p.score,
        p.score * (1 - coalesce(max(jaccard), 0)) AS gain
    FROM (SELECT * FROM pool ANTI JOIN picked{step - 1} USING (user_id, movie_id)) p
        JOIN picked{step - 1} q USING (user_id)
        LEFT JOIN overlap ON movie_a = p.movie_id AND movie_b = q.movie_id
    GROUP BY 1, 2, 3, 4),
picked{step} AS MATERIALIZED (
    SELECT * FROM picked{step - 1}
    UNION ALL
    SELECT user_id, {step}, movie_id, score, gain
    FROM (SELECT * FROM gains{step} QUALIFY gain >= max(gain) OVER (PARTITION BY user_id) - 1e-12)
    QUALIFY rank = min(rank) OVER (PARTITION BY user_id))""" for step in (2, 3, 4, 5))

DIVERSIFIED_RECOMMENDATIONS = f"""WITH {RANKED}, {AUDIENCES},
pool AS MATERIALIZED (SELECT * FROM ranked WHERE rank <= 20),
picked1 AS (SELECT *, score AS gain FROM pool WHERE rank = 1),
{_SELECTION_STEPS}
SELECT * FROM picked5"""
