"""Reference SQL for the user and movie baselines, the only deterministic learned model."""

from cowatch.queries.dataset_sql import VALID_RATINGS

_BIAS_STEPS = ",".join(
    f"""
movies{step} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(excess - other.bias) / (count(*) + 25) AS bias
    FROM centred JOIN users{step - 1} other USING (user_id) GROUP BY 1),
users{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(excess - other.bias) / (count(*) + 10) AS bias
    FROM centred JOIN movies{step} other USING (movie_id) GROUP BY 1)"""
    for step in range(1, 11)
)

USER_MOVIE_BASELINES = f"""WITH {VALID_RATINGS},
overall AS (SELECT avg(rating) FROM used),
centred AS MATERIALIZED (SELECT *, rating - (FROM overall) AS excess FROM used),
users0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM used),
{_BIAS_STEPS}
SELECT 'user' AS kind, user_id AS id, n AS n_ratings, (FROM overall) + bias AS baseline FROM users10
UNION ALL SELECT 'movie', movie_id, n, (FROM overall) + bias FROM movies10"""
