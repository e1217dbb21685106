"""Reference SQL for the rating predictions and evaluation metrics."""

from cowatch.queries.dataset_sql import (
    AUDIENCES,
    CELLS,
    EVENTS,
    RANKED,
    ROUNDED,
    UNROUNDED,
    VALID_RATINGS,
    band,
    matrix,
    pruned,
    ranked,
)

_LISTS = f"{RANKED}, top AS (SELECT * FROM ranked WHERE rank <= 5)"
_BANDS = f"bands AS (SELECT user_id, {band('count(*)')} AS band FROM used GROUP BY 1)"
_TARGETS = """
targets AS (
    SELECT DISTINCT user_id, movie_id AS movie_b
    FROM rated ANTI JOIN used USING (user_id, movie_id))"""
_PREDICTIONS = f"""{CELLS}, {EVENTS}, {_TARGETS},
weighted AS (
    SELECT user_id, t.movie_b, sum(rating * n) / sum(n) AS neighbors
    FROM targets t JOIN used USING (user_id)
        JOIN cells ON movie_a = movie_id AND cells.movie_b = t.movie_b
    GROUP BY 1, 2),
means AS (SELECT movie_id AS movie_b, avg(rating) AS movie FROM used GROUP BY 1),
predictions AS (
    SELECT user_id, movie_b AS movie_id, neighbors, movie, (SELECT avg(rating) FROM used) AS overall
    FROM targets LEFT JOIN weighted USING (user_id, movie_b) LEFT JOIN means USING (movie_b))"""

PREDICT_RATINGS = f"""WITH {_PREDICTIONS}
SELECT user_id, movie_id, coalesce(neighbors, movie, overall) AS predicted,
    CASE WHEN neighbors IS NOT NULL THEN 'neighbors' WHEN movie IS NOT NULL THEN 'movie'
        ELSE 'overall' END AS basis
FROM predictions"""

SLOPE_ONE_PREDICTIONS = f"""WITH {VALID_RATINGS}, {AUDIENCES}, {EVENTS}, {_TARGETS},
differences AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n,
        avg(b.rating - a.rating) AS d
    FROM viewings a JOIN viewings b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT user_id, t.movie_b AS movie_id,
    least(greatest(sum((rating + d) * n) / sum(n), 1), 5) AS predicted, sum(n)::BIGINT AS support
FROM targets t JOIN viewings USING (user_id)
    JOIN differences ON movie_a = movie_id AND differences.movie_b = t.movie_b
GROUP BY 1, 2"""

EVALUATE_RATING_ERROR = f"""WITH {_PREDICTIONS}, {_BANDS},
errors AS (
    SELECT coalesce(band, 0) AS band, unnest(['neighbors', 'movie_mean', 'overall_mean']) AS method,
        unnest([coalesce(neighbors, movie, overall), coalesce(movie, overall), overall]) - rating
            AS miss
    FROM rated JOIN predictions USING (user_id, movie_id) LEFT JOIN bands USING (user_id))
SELECT method, band, count(*) AS cases, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY 1, 2"""

EVALUATE_LEAVE_LAST_OUT = f"""WITH {VALID_RATINGS},
hidden AS (
    SELECT user_id, first(movie_id ORDER BY rated_on DESC NULLS LAST, movie_id DESC) AS movie_id
    FROM used GROUP BY 1 HAVING count(DISTINCT used.movie_id) > 1),
rest AS (SELECT * FROM used ANTI JOIN hidden USING (user_id, movie_id)),
{matrix("rest")}, {ranked("rest")}, {ranked("rest", name="exact", score=UNROUNDED)},
chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, movie_id) AS place
    FROM rest GROUP BY 1),
popular AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rank, movie_id
    FROM (
        SELECT * FROM (SELECT user_id, count(*) AS size FROM rest GROUP BY 1)
        JOIN chart ON place <= size + 10) ANTI JOIN rest USING (user_id, movie_id)),
found AS (
    SELECT * FROM (
        SELECT 'rounded' AS method, user_id, rank, movie_id FROM ranked
        UNION ALL SELECT 'unrounded', user_id, rank, movie_id FROM exact
        UNION ALL SELECT 'popular', user_id, rank, movie_id FROM popular)
    SEMI JOIN hidden USING (user_id, movie_id)),
trials AS (
    SELECT method, unnest([1, 5, 10]) AS k, (SELECT count(*) FROM hidden) AS users
    FROM unnest(['rounded', 'unrounded', 'popular']) AS methods(method))
SELECT trials.method, k, users, count(rank) AS hits,
    coalesce(sum(1 / rank), 0) / nullif(users, 0) AS mrr,
    coalesce(sum(1 / log2(rank + 1)), 0) / nullif(users, 0) AS ndcg
FROM trials LEFT JOIN found ON trials.method = found.method AND rank <= k GROUP BY 1, 2, 3"""

EVALUATE_ON_FEED = f"""WITH {_LISTS}, {EVENTS},
liked AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id) AS ideal
    FROM rated ANTI JOIN used USING (user_id, movie_id) WHERE rating >= 4 GROUP BY 1, 2)
SELECT user_id, count(*) AS relevant, count(rank) AS hits, hits / 5 AS precision_at_5,
    hits / relevant AS recall_at_5,
    coalesce(sum(1 / log2(rank + 1)), 0) / sum(1 / log2(ideal + 1)) FILTER (ideal <= 5) AS ndcg_at_5
FROM liked LEFT JOIN top USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM top) GROUP BY 1"""

_NEIGHBOR_COUNTS = (5, 10, 20, 50)
_TRIALS = " UNION ALL ".join(
    f"""
    SELECT {k} AS k, (SELECT count(*) FROM kept{k}) AS cells, count(DISTINCT user_id) AS users,
        count(*) AS listed, count(later.movie_id) AS hits
    FROM pruned{k} LEFT JOIN later USING (user_id, movie_id)
    WHERE rank <= 5 AND user_id IN (SELECT user_id FROM rated)"""
    for k in _NEIGHBOR_COUNTS
)

TUNE_NEIGHBOR_COUNT = f"""WITH {CELLS}, {EVENTS}, {", ".join(map(pruned, _NEIGHBOR_COUNTS))},
later AS (SELECT DISTINCT user_id, movie_id FROM rated),
trials AS ({_TRIALS})
SELECT *, row_number() OVER (ORDER BY hits DESC, k) = 1 AS best FROM trials"""

RECOMMENDATION_EXPOSURE = f"""WITH {_LISTS}, {AUDIENCES},
shown AS (
    SELECT movie_id, raters, count(rank) AS lists, count(*) FILTER (rank = 1) AS first_places,
        nullif((SELECT count(*) FROM top), 0) AS entries
    FROM audiences LEFT JOIN top USING (movie_id) GROUP BY 1, 2)
SELECT movie_id, raters, lists, first_places, lists / entries AS share,
    (sum(lists) OVER (ORDER BY lists DESC, movie_id))::BIGINT / entries AS cumulative_share
FROM shown"""

ROUNDING_LOSS = f"""WITH {_LISTS}, {ranked(name="exact", score=UNROUNDED)}, {_BANDS},
one AS (SELECT user_id, list(movie_id ORDER BY rank) AS a FROM top GROUP BY 1),
other AS (SELECT user_id, list(movie_id ORDER BY rank) AS b FROM exact WHERE rank <= 5 GROUP BY 1)
SELECT band, count(*) AS users, count(*) FILTER (a[1] = b[1]) AS same_first,
    count(*) FILTER (a = b) AS same_order, sum(len(a))::BIGINT AS entries,
    sum(len(list_intersect(a, b)))::BIGINT AS shared_entries
FROM one JOIN other USING (user_id) JOIN bands USING (user_id) GROUP BY 1"""

LIST_NOVELTY_DIVERSITY = f"""WITH {_LISTS}, {AUDIENCES},
novel AS (
    SELECT user_id, count(*)::INT AS entries,
        avg(log2((SELECT count(DISTINCT user_id) FROM used) / raters)) AS novelty
    FROM top JOIN audiences USING (movie_id) GROUP BY 1),
diverse AS (
    SELECT user_id, avg(1 - coalesce(jaccard, 0)) AS diversity
    FROM top a JOIN top b USING (user_id)
        LEFT JOIN overlap ON movie_a = a.movie_id AND movie_b = b.movie_id
    WHERE a.rank < b.rank GROUP BY 1)
SELECT * FROM novel LEFT JOIN diverse USING (user_id)"""

BACKTEST_MATRIX_AGE = f"""WITH {VALID_RATINGS},
dated AS (
    SELECT *, date_trunc('quarter', rated_on)::DATE AS quarter
    FROM used WHERE rated_on IS NOT NULL),
tested AS (
    SELECT DISTINCT user_id, quarter AS quarter_start, age_months,
        (quarter - to_months(age_months))::DATE AS cutoff
    FROM (FROM dated QUALIFY quarter > min(quarter) OVER (PARTITION BY user_id)),
        (VALUES (0), (12)) ages(age_months)),
counts AS (
    SELECT cutoff, user_id, movie_id, count(*) AS m
    FROM dated JOIN (SELECT DISTINCT cutoff FROM tested) ON rated_on < cutoff GROUP BY 1, 2, 3
    QUALIFY sum(count(*)) OVER (PARTITION BY cutoff, user_id) > 1),
cells AS (
    SELECT cutoff, a.movie_id, b.movie_id AS movie_b, sum(a.m * b.m)::BIGINT AS n,
        (sum(sum(a.m * b.m)) OVER (PARTITION BY cutoff, b.movie_id))::BIGINT AS total
    FROM counts a JOIN counts b USING (cutoff, user_id) GROUP BY 1, 2, 3),
known AS (FROM tested JOIN dated USING (user_id) WHERE rated_on < quarter_start),
scores AS (
    SELECT quarter_start, age_months, user_id, movie_b AS movie_id, {ROUNDED} AS score
    FROM known JOIN cells USING (cutoff, movie_id) GROUP BY 1, 2, 3, 4),
lists AS (
    FROM scores ANTI JOIN known USING (quarter_start, user_id, movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start, age_months, user_id ORDER BY score DESC, movie_id) <= 5),
later AS (SELECT DISTINCT quarter AS quarter_start, user_id, movie_id, 1 AS hit FROM dated),
outcomes AS (
    SELECT quarter_start, age_months, count(*) AS listed, count(hit) AS hits
    FROM lists LEFT JOIN later USING (quarter_start, user_id, movie_id) GROUP BY 1, 2)
SELECT quarter_start, age_months, coalesce(size, 0) AS cells, users,
    coalesce(listed, 0) AS listed, coalesce(hits, 0) AS hits
FROM (SELECT quarter_start, age_months, cutoff, count(*) AS users FROM tested GROUP BY 1, 2, 3)
    LEFT JOIN outcomes USING (quarter_start, age_months)
    LEFT JOIN (SELECT cutoff, count(*) AS size FROM cells GROUP BY 1) USING (cutoff)"""
