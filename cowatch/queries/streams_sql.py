"""Batch SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from cowatch.queries.dataset_sql import (
    CELLS,
    EVENTS,
    UPDATED_RATINGS,
    RANKED,
    RATING_FILES,
    matrix,
    ranked,
)

STREAM_USER_HISTORIES = f"""WITH {RATING_FILES}
SELECT user_id, count(*) AS entries,
    list(struct_pack(movie_id, rating) ORDER BY movie_id, rating) AS history
FROM delivered GROUP BY 1"""

STREAM_INGEST_FEED = """
SELECT DISTINCT event_id,
    CASE
        WHEN user_id IS NULL OR movie_id IS NULL OR rated_at IS NULL THEN 'missing_field'
        WHEN kind IS NULL OR kind NOT IN ('rate', 'remove') THEN 'bad_kind'
        WHEN kind = 'rate' AND (rating BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_rating'
        WHEN received_at > rated_at + INTERVAL 24 HOURS THEN 'late'
        ELSE 'ok' END AS status,
    user_id, movie_id, kind, rating, rated_at::DATE AS rated_on
FROM rating_feed"""

STREAM_CURRENT_RATINGS = f"""WITH {EVENTS}
SELECT user_id, movie_id, rating, event_id, events FROM deciding WHERE kind = 'rate'"""

STREAM_COOCCURRENCE = (
    f"WITH {EVENTS}, {matrix('rated')} SELECT movie_a, movie_b, n FROM cells"
)

STREAM_RECOMMENDATIONS = f"""WITH {CELLS}, {EVENTS}, {UPDATED_RATINGS}, {ranked("grown")}
SELECT * FROM ranked SEMI JOIN rated USING (user_id) WHERE rank <= 5"""

STREAM_BECAUSE_YOU_LIKED = f"""WITH {CELLS}, {EVENTS},
nearby AS (
    SELECT event_id, user_id, movie_b AS movie_id, n FROM rated JOIN cells ON movie_id = movie_a
    WHERE rating >= 4 AND movie_a <> movie_b)
SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY n DESC, movie_id))::INT AS rank,
    user_id, movie_id, n
FROM nearby ANTI JOIN used USING (user_id, movie_id) QUALIFY rank <= 3"""

STREAM_TRENDING_MOVIES = f"""WITH {EVENTS},
weeks AS (
    SELECT rated_at::DATE - unnest(range(7))::INT AS window_start, movie_id, rating
    FROM rated WHERE received_at <= rated_at + INTERVAL 24 HOURS)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS rank,
    movie_id, count(*) AS events, avg(rating) AS mean_rating
FROM weeks GROUP BY window_start, movie_id QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""WITH {EVENTS},
pauses AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at, event_id)
        + INTERVAL 30 MINUTES AS after_pause
    FROM rated),
sittings AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY rated_at, event_id)
        AS sitting
    FROM pauses)
SELECT first(event_id ORDER BY rated_at, event_id) AS first_event_id, user_id,
    list(movie_id ORDER BY rated_at, event_id) AS movies,
    epoch_us(max(rated_at)) - epoch_us(min(rated_at)) AS length_us
FROM sittings GROUP BY user_id, sitting"""

STREAM_LIST_CONVERSIONS = f"""WITH {RANKED}, {EVENTS},
answers AS (
    SELECT request_id, list(movie_id) AS offered FROM list_requests JOIN ranked USING (user_id)
    WHERE rank <= coalesce(list_size, 5) GROUP BY 1),
reactions AS (
    SELECT request_id, list(movie_id) AS taken FROM list_requests JOIN rated USING (user_id)
    WHERE rated_at >= requested_at AND rated_at < requested_at + INTERVAL 24 HOURS GROUP BY 1)
SELECT request_id, user_id, coalesce(len(offered), 0) AS served, coalesce(len(taken), 0) AS events,
    coalesce(len(list_intersect(offered, taken)), 0) AS converted
FROM list_requests LEFT JOIN answers USING (request_id) LEFT JOIN reactions USING (request_id)
WHERE user_id IS NOT NULL"""
