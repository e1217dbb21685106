"""SQL equivalents of the text-file jobs."""

from cowatch.queries.dataset_sql import (
    BLOCK_FILES,
    HISTORY_FILES,
    RATING_FILES,
    TITLES,
    VALID_RATINGS,
    as_id,
    as_number,
    matrix,
    ranked,
    scores,
    trimmed,
)

_HISTORY_LINE = """user_id || chr(9) || string_agg(
    movie_id || ':' || regexp_replace(rating::VARCHAR, '[.]0$', ''), ','
    ORDER BY movie_id, rating)"""

_SAVED_MATRIX = f"{HISTORY_FILES}, {matrix('listed', by='history')}"
_SAVED_SCORES = f"{_SAVED_MATRIX}, {RATING_FILES}, {scores('delivered')}"
_TITLED = f"""{TITLES},
titled AS (
    SELECT user_id, movie_id, title, score, coalesce(title, 'null') AS shown,
        shown || ':' || regexp_replace(printf('%.2f', score), '0$', '') AS entry
    FROM scores ANTI JOIN delivered USING (user_id, movie_id) LEFT JOIN titles USING (movie_id))"""
_REPORT = f"""{_TITLED},
best AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, shown) AS rank
    FROM titled QUALIFY rank <= 5)
SELECT user_id, count(*)::INT AS entries,
    user_id || ' = [' || string_agg(entry, ', ' ORDER BY rank) || ']' AS line
FROM best GROUP BY 1"""

PREPROCESS_RATING_BLOCKS = f"WITH {BLOCK_FILES} SELECT * FROM blocks"

USER_HISTORIES_JOB = f"""WITH {RATING_FILES}
SELECT user_id, count(*) AS entries, {_HISTORY_LINE} AS line FROM delivered GROUP BY 1"""

COOCCURRENCE_JOB = f"""WITH {_SAVED_MATRIX}
SELECT movie_a, movie_b, n, movie_a || ':' || movie_b || chr(9) || n AS line FROM cells"""

SCORING_JOB = f"WITH {_SAVED_SCORES} SELECT * FROM scores"

TITLED_CANDIDATES_JOB = f"""WITH {_SAVED_SCORES}, {_TITLED}
SELECT user_id, movie_id, title, score, user_id || chr(9) || entry AS line FROM titled"""

RECOMMENDATION_REPORT_JOB = f"WITH {_SAVED_SCORES}, {_REPORT}"

REPORT_FROM_RATING_FILES = f"""
WITH {RATING_FILES}, {matrix("delivered")}, {scores("delivered")}, {_REPORT}"""

RECOMMEND_FROM_RAW_BLOCKS = f"""
WITH {BLOCK_FILES}, {matrix("blocks")}, {ranked("blocks")}, {TITLES}
SELECT user_id, rank, movie_id, title, score
FROM ranked LEFT JOIN titles USING (movie_id) WHERE rank <= 5"""

INGEST_RATING_FILES = f"""WITH {RATING_FILES},
checked AS (
    SELECT *, CASE
        WHEN {trimmed("line")} = '' THEN 'blank'
        WHEN fields < 3 THEN 'short'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN movie_id IS NULL THEN 'bad_movie'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
        ELSE 'ok' END AS status
    FROM rating_fields)
SELECT line, status, if(status = 'ok', user_id, NULL) AS user_id,
    if(status = 'ok', movie_id, NULL) AS movie_id, if(status = 'ok', rating, NULL) AS rating
FROM checked"""

LOAD_TITLES = f"""WITH {TITLES}
SELECT movie_id, title, split_part(title, ',', 1) AS short_title, versions FROM titles"""

LOAD_SEEN_MOVIES = f"WITH {HISTORY_FILES} SELECT * FROM seen"

SPLIT_KNOWN_USERS = f"""WITH {_SAVED_SCORES},
checked AS (
    SELECT user_id, score, user_id IN (SELECT user_id FROM seen) AS known,
        entries IS NOT NULL AS was_seen
    FROM scores LEFT JOIN seen USING (user_id, movie_id))
SELECT user_id, if(known, 'known', 'rejected') AS status, count(*) AS scores,
    count(*) FILTER (was_seen) AS seen, count(*) FILTER (known AND NOT was_seen) AS kept,
    max(score) FILTER (known AND NOT was_seen) AS best_score
FROM checked GROUP BY 1, 2"""

CONSOLIDATE_RATING_SOURCES = f"""WITH {VALID_RATINGS}, {BLOCK_FILES}, {RATING_FILES}, {HISTORY_FILES},
everything AS (
    SELECT user_id, movie_id, rating, 'ratings' AS source, 1 AS trust FROM used
    UNION ALL SELECT user_id, movie_id, rating, 'blocks', 2 FROM blocks
    UNION ALL SELECT user_id, movie_id, rating, 'lines', 3 FROM delivered
    UNION ALL SELECT user_id, movie_id, rating, 'histories', 4 FROM listed)
SELECT user_id, movie_id, first(rating ORDER BY trust, rating DESC) AS rating,
    arg_min(source, trust) AS source, count(*) AS copies, count(DISTINCT rating) > 1 AS conflict
FROM everything GROUP BY 1, 2"""

MERGE_HISTORIES = f"""WITH {RATING_FILES}, {HISTORY_FILES},
news AS (SELECT user_id, movie_id, max(rating) AS new_rating FROM delivered GROUP BY 1, 2),
merged AS (
    SELECT *, coalesce(new_rating, best_rating) AS rating
    FROM seen FULL JOIN news USING (user_id, movie_id))
SELECT user_id, count(*) AS entries, count(*) FILTER (best_rating IS NULL) AS added,
    count(*) FILTER (new_rating <> best_rating) AS changed, {_HISTORY_LINE} AS line
FROM merged GROUP BY 1"""

CHECK_TEXT_INPUTS = f"""WITH {RATING_FILES}, {BLOCK_FILES}, {HISTORY_FILES}, {TITLES},
judged AS (
    SELECT 'lines' AS source, file_name, line_no, line,
        user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AS good
    FROM rating_fields
    UNION ALL
    SELECT 'blocks', file_name, line_no, line, {as_id("heading")} IS NOT NULL AND (is_header
        OR {as_id("f[1]")} IS NOT NULL AND {as_number("f[2]")} BETWEEN 1 AND 5)
    FROM block_lines
    UNION ALL
    SELECT 'histories', file_name, line_no, line,
        (file_name, line_no)::VARCHAR IN (SELECT history FROM listed)
    FROM history_lines
    UNION ALL
    SELECT 'titles', 'titles', line_no, line, movie_id IS NOT NULL AND title <> ''
    FROM title_lines LEFT JOIN title_fields USING (line_no))
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (good IS NOT TRUE) AS bad_lines,
    min(line_no) FILTER (good IS NOT TRUE) AS first_bad_no,
    arg_min(line, line_no) FILTER (good IS NOT TRUE) AS first_bad_line
FROM judged GROUP BY 1, 2"""
