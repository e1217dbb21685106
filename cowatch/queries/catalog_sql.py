"""Reference SQL for the data quality audits and movie relationship queries."""

from cowatch.queries.dataset_sql import (
    AUDIENCES,
    CELLS,
    LINKS,
    TITLES,
    VALID_RATINGS,
    band,
    near_tie_ranks,
)

AUDIT_RATINGS = f"""WITH {VALID_RATINGS},
repeats AS (SELECT user_id, movie_id, count(*) AS times FROM used GROUP BY 1, 2)
SELECT date_trunc('month', rated_on)::DATE AS month, count(*) AS n_rows,
    count(*) - count(user_id) AS null_users, count(*) - count(movie_id) AS null_movies,
    count(*) - count(rating) AS null_ratings,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS out_of_range,
    count(times) FILTER (rating BETWEEN 1 AND 5) AS usable,
    count(*) - count(DISTINCT (user_id, movie_id, rating, rated_on)) AS exact_copies,
    count(*) FILTER (rating BETWEEN 1 AND 5 AND times > 1) AS in_repeated_pairs
FROM ratings LEFT JOIN repeats USING (user_id, movie_id) GROUP BY 1"""

AUDIT_CATALOG = f"""WITH {CELLS}, {AUDIENCES}, {TITLES},
named AS (SELECT movie_id, title, count(*) OVER (PARTITION BY title) - 1 AS others FROM titles)
SELECT movie_id, title, coalesce(others, 0) AS namesakes, coalesce(audiences.raters, 0) AS raters,
    CASE
        WHEN audiences.raters IS NULL THEN 'unrated'
        WHEN movie_id NOT IN (SELECT movie_a FROM cells) THEN 'outside_matrix'
        WHEN movie_id NOT IN (SELECT movie_a FROM shared) THEN 'isolated'
        ELSE 'linked' END AS status
FROM audiences FULL JOIN named USING (movie_id)"""

HISTORY_LENGTH_PROFILE = f"""WITH {CELLS},
degrees AS (SELECT movie_a AS movie_id, count(*) AS degree FROM cells GROUP BY 1),
people AS (
    SELECT count(*) AS size, coalesce(sum(degree), 0) AS terms
    FROM used LEFT JOIN degrees USING (movie_id) GROUP BY user_id)
SELECT {band("size")} AS band, count(*) AS users, sum(size)::BIGINT AS n_ratings,
    sum(if(size > 1, size * size, 0))::BIGINT AS pairs, sum(terms)::BIGINT AS terms
FROM people GROUP BY 1"""

MOVIE_RATING_SUMMARY = f"""WITH {VALID_RATINGS}, {TITLES}
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS raters,
    [{", ".join(f"count(*) FILTER (floor(rating) = {stars})" for stars in range(1, 6))}] AS stars,
    avg(rating) AS mean_rating,
    (sum(rating) + 25 * (SELECT avg(rating) FROM used)) / (count(*) + 25) AS damped_mean,
    min(rated_on) AS first_on, max(rated_on) AS last_on
FROM used LEFT JOIN titles USING (movie_id) GROUP BY 1, 2"""

SEEN_TOGETHER = f"""WITH {CELLS}, {LINKS}, {TITLES}
SELECT movie_a AS movie_id, rank, movie_b AS neighbor_id, title, n
FROM links LEFT JOIN titles ON titles.movie_id = movie_b"""

JACCARD_SIMILAR_MOVIES = f"""WITH {VALID_RATINGS}, {AUDIENCES}
SELECT movie_a AS movie_id,
    (row_number() OVER (PARTITION BY movie_a ORDER BY jaccard DESC, movie_b))::INT AS rank,
    movie_b AS neighbor_id, common, jaccard
FROM overlap WHERE common >= 2 QUALIFY rank <= 10"""

RATING_SIMILAR_MOVIES = f"""WITH {VALID_RATINGS}, {AUDIENCES},
centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM viewings),
alike AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS common,
        sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)) AS similarity
    FROM centred a JOIN centred b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2
    HAVING common >= 5 AND least(sum(a.d * a.d), sum(b.d * b.d)) >= 1e-12 AND similarity >= 0.001),
{near_tie_ranks("alike", "movie_id", "similarity", "neighbor_id")}
SELECT movie_id, rank, neighbor_id, common, similarity FROM tied WHERE rank <= 10"""

SIGNIFICANT_MOVIE_PAIRS = f"""WITH {VALID_RATINGS}, {AUDIENCES},
tables AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM used) AS u
    FROM overlap WHERE movie_a < movie_b AND common >= 2),
quarters AS (
    SELECT movie_a, movie_b, common, common * u / (raters_a * raters_b) AS lift,
        unnest([common, raters_a - common, raters_b - common, u - raters_a - raters_b + common])
            AS observed,
        unnest([raters_a, raters_a, u - raters_a, u - raters_a])
            * unnest([raters_b, u - raters_b, raters_b, u - raters_b]) / u AS expected
    FROM tables)
SELECT movie_a, movie_b, common, lift, 2 * sum(observed * ln(observed / expected)) AS llr
FROM quarters WHERE observed > 0 AND lift > 1 GROUP BY 1, 2, 3, 4 HAVING llr >= 10.83"""

DECAYED_COOCCURRENCE = f"""WITH {VALID_RATINGS},
aged AS (
    SELECT *, pow(0.5, (max(rated_on) OVER () - rated_on) / 365) AS w
    FROM used WHERE rated_on IS NOT NULL QUALIFY count(*) OVER (PARTITION BY user_id) > 1)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n, sum(a.w * b.w) AS weight
FROM aged a JOIN aged b USING (user_id) GROUP BY 1, 2"""

MOVIE_ASSOCIATION_RULES = f"""WITH {VALID_RATINGS},
likes AS (SELECT DISTINCT user_id, movie_id FROM used WHERE rating >= 4),
premises AS (
    SELECT user_id, [movie_id] AS antecedent FROM likes
    UNION ALL
    SELECT user_id, [a.movie_id, b.movie_id]
    FROM likes a JOIN likes b USING (user_id) WHERE a.movie_id < b.movie_id),
supported AS (
    SELECT *, count(*) OVER (PARTITION BY antecedent) AS holders FROM premises
    QUALIFY holders >= 5),
liked AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes)
SELECT antecedent, movie_id AS consequent, count(*) AS users, users / holders AS confidence,
    confidence / (fans / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM supported JOIN liked USING (user_id) WHERE NOT list_contains(antecedent, movie_id)
GROUP BY antecedent, movie_id, holders, fans
HAVING users >= 5 AND users * 500 >= (SELECT count(DISTINCT user_id) FROM likes)
    AND confidence >= 0.25"""

FREQUENT_MOVIE_SETS = f"""WITH RECURSIVE {VALID_RATINGS}, {AUDIENCES},
needed AS (SELECT greatest(10, count(DISTINCT user_id) / 200) FROM used),
holders AS (
    SELECT DISTINCT user_id, []::BIGINT[] AS movies FROM viewings
    UNION ALL
    SELECT user_id, list_append(movies, movie_id)
    FROM holders JOIN viewings USING (user_id) WHERE len(movies) = 0 OR movie_id > movies[-1]
    QUALIFY count(*) OVER (PARTITION BY movies, movie_id) >= (FROM needed))
SELECT movies, len(movies)::INT AS set_size, count(*) AS users
FROM holders WHERE len(movies) > 1 GROUP BY 1"""

RATED_NEXT = f"""WITH {VALID_RATINGS},
visits AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY rated_on) AS visit
    FROM used WHERE rated_on IS NOT NULL),
steps AS (
    SELECT a.movie_id, b.movie_id AS next_id, count(DISTINCT a.user_id) AS users
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.visit = a.visit + 1
    WHERE a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, next_id))::INT
    AS rank, next_id, users
FROM steps QUALIFY rank <= 5"""

MOVIE_COMPONENTS = f"""WITH RECURSIVE {VALID_RATINGS}, {AUDIENCES},
reach AS (
    SELECT movie_id AS source, movie_id FROM audiences
    WHERE movie_id NOT IN (SELECT movie_a FROM shared WHERE movie_b < movie_a)
    UNION
    SELECT source, movie_b FROM reach JOIN shared ON movie_id = movie_a WHERE movie_b > source),
members AS (SELECT movie_id, min(source) AS component FROM reach GROUP BY 1),
islands AS (
    SELECT component, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users
    FROM members JOIN viewings USING (movie_id) GROUP BY 1)
SELECT movie_id, component, movies, users FROM members JOIN islands USING (component)"""

_RANK_STEPS = ",".join(
    f"""
ranks{step} AS MATERIALIZED (
    SELECT movie_id, 0.15 * start + 0.85 * coalesce(inflow, 0) AS page_rank
    FROM nodes LEFT JOIN (
        SELECT movie_b AS movie_id, sum(page_rank * share) AS inflow
        FROM ranks{step - 1} JOIN moves ON movie_id = movie_a GROUP BY 1) USING (movie_id))"""
    for step in range(1, 21)
)

MOVIE_PAGE_RANK = f"""WITH {CELLS}, {LINKS},
nodes AS MATERIALIZED (
    SELECT movie_a AS movie_id, 1 / count(*) OVER () AS start FROM links GROUP BY 1),
ranks0 AS (SELECT movie_id, start AS page_rank FROM nodes),
{_RANK_STEPS}
SELECT movie_id, page_rank, count(movie_a) AS in_links
FROM ranks20 LEFT JOIN links ON movie_id = movie_b GROUP BY 1, 2"""

_LABEL_PROPAGATION_STEPS = ",".join(
    f"""
labels{step} AS MATERIALIZED (
    SELECT movie_a AS movie_id, community
    FROM ballots JOIN labels{step - 1} ON movie_id = movie_b GROUP BY movie_a, community
    QUALIFY row_number() OVER (PARTITION BY movie_a ORDER BY sum(n) DESC, community) = 1)"""
    for step in range(1, 11)
)

MOVIE_COMMUNITIES = f"""WITH {CELLS},
ballots AS MATERIALIZED (
    SELECT movie_a, movie_b, n FROM cells WHERE movie_a <> movie_b
    UNION ALL SELECT movie_a, movie_a, max(n) FROM cells WHERE movie_a <> movie_b GROUP BY 1),
labels0 AS (SELECT DISTINCT movie_a AS movie_id, movie_a AS community FROM ballots),
{_LABEL_PROPAGATION_STEPS}
SELECT *, count(*) OVER (PARTITION BY community) AS movies FROM labels10"""

DENSE_RATING_CORE = f"""WITH RECURSIVE {VALID_RATINGS}, {AUDIENCES},
passes AS (
    SELECT *, false AS settled FROM viewings
    UNION ALL
    SELECT user_id, movie_id, rating, bool_and(strong) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
            AND count(*) OVER (PARTITION BY movie_id) >= 5 AS strong
        FROM passes WHERE NOT settled)
    QUALIFY strong)
SELECT user_id, movie_id, rating FROM passes WHERE settled"""
