"""Shared fragments for the reference SQL queries, in the DuckDB dialect.

Each fragment is a list of common table expressions (CTEs) over the dataset's tables. The SQL
implements the definitions directly, without any of the optimizations used by the Spark jobs.
"""


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and tabs."""
    return f"trim({text}, ' ' || chr(9))"


def as_id(field: str) -> str:
    """Return SQL that parses a field as an id, or NULL if it is invalid."""
    text = trimmed(field)
    return f"if(regexp_full_match({text}, '[0-9]{{1,18}}'), try_cast({text} AS BIGINT), NULL)"


def as_number(field: str) -> str:
    """Return SQL that parses a field as a decimal number, or NULL if it is invalid."""
    text = trimmed(field)
    return f"if(regexp_full_match({text}, '[0-9]+([.][0-9]+)?'), try_cast({text} AS DOUBLE), NULL)"


def band(length: str) -> str:
    """Return SQL that rounds ``length`` down to a power of two."""
    return f"(1::BIGINT << (length(bin({length})) - 1))"


def matrix(table: str = "used", name: str = "cells", by: str = "user_id") -> str:
    """Build CTE ``name``: the co-occurrence matrix of ``table``, with per-candidate totals."""
    return f"""
{name}_counts AS (
    SELECT {by}, movie_id, count(*) AS m FROM {table}
    WHERE {by} IN (SELECT {by} FROM {table} GROUP BY 1 HAVING count(*) > 1) GROUP BY 1, 2),
{name} AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.m * b.m)::BIGINT AS n,
        (sum(sum(a.m * b.m)) OVER (PARTITION BY b.movie_id))::BIGINT AS total
    FROM {name}_counts a JOIN {name}_counts b USING ({by}) GROUP BY 1, 2)"""


CENTS = "(printf('%.2f', rating * n / total)::DECIMAL(18, 2) * 100)::BIGINT"
ROUNDED = f"sum({CENTS})::DOUBLE / 100"
UNROUNDED = "sum(rating * n) / max(total)"


def scores(
    table: str = "used",
    cells: str = "cells",
    name: str = "scores",
    score: str = ROUNDED,
) -> str:
    """Build a CTE scoring ``table`` against the matrix ``cells``, including rated movies."""
    return f"""
{name} AS (
    SELECT user_id, movie_b AS movie_id, {score} AS score
    FROM {table} JOIN {cells} ON {table}.movie_id = movie_a GROUP BY 1, 2)"""


def ranked(
    table: str = "used",
    cells: str = "cells",
    name: str = "ranked",
    score: str = ROUNDED,
    seen: str | None = None,
) -> str:
    """Build CTEs that score and rank each user's unseen candidates."""
    return f"""{scores(table, cells, f"{name}_scores", score)},
{name} AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT
        AS rank, movie_id, score
    FROM {name}_scores ANTI JOIN {seen or table} USING (user_id, movie_id))"""


def near_tie_ranks(table: str, group: str, value: str, tiebreak: str) -> str:
    """Build CTE ``tied``, which ranks ``table`` treating values within 1e-12 as ties."""
    return f"""
gaps AS (
    SELECT *, lag({value}) OVER (PARTITION BY {group} ORDER BY {value} DESC) - {value} AS gap
    FROM {table}),
levels AS (
    SELECT *, count(*) FILTER (gap > 1e-12) OVER (PARTITION BY {group} ORDER BY {value} DESC)
        AS level
    FROM gaps),
tied AS (
    SELECT *, (row_number() OVER (PARTITION BY {group} ORDER BY level, {tiebreak}))::INT AS rank
    FROM levels)"""


VALID_RATINGS = """
used AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

CELLS = f"{VALID_RATINGS}, {matrix()}"
RANKED = f"{CELLS}, {ranked()}"

AUDIENCES = """
viewings AS (SELECT user_id, movie_id, max(rating) AS rating FROM used GROUP BY 1, 2),
audiences AS (SELECT movie_id, count(*) AS raters FROM viewings GROUP BY 1),
shared AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common
    FROM viewings a JOIN viewings b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2),
overlap AS (
    SELECT shared.*, a.raters AS raters_a, b.raters AS raters_b,
        common / (a.raters + b.raters - common) AS jaccard
    FROM shared JOIN audiences a ON a.movie_id = movie_a
        JOIN audiences b ON b.movie_id = movie_b)"""

LINKS = """
links AS (
    SELECT movie_a, movie_b, n,
        (row_number() OVER (PARTITION BY movie_a ORDER BY n DESC, movie_b))::INT AS rank
    FROM cells WHERE movie_a <> movie_b QUALIFY rank <= 10),
moves AS (SELECT movie_a, movie_b, n / sum(n) OVER (PARTITION BY movie_a) AS share FROM links)"""


def pruned(k: int) -> str:
    """Build CTEs ``kept<k>`` (top ``k`` weights per movie) and ``pruned<k>`` (resulting ranks)."""
    return f"""
kept{k} AS (
    SELECT * FROM cells WHERE movie_a <> movie_b
    QUALIFY row_number() OVER (PARTITION BY movie_a ORDER BY n / total DESC, movie_b) <= {k}),
{ranked(cells=f"kept{k}", name=f"pruned{k}", score=UNROUNDED)}"""


EVENTS = """
valid AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND (kind = 'remove' OR kind = 'rate' AND rating BETWEEN 1 AND 5)),
rated AS (SELECT * FROM valid WHERE kind = 'rate'),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS events FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

UPDATED_RATINGS = """
grown AS (
    SELECT user_id, movie_id, rating FROM used
    UNION ALL SELECT user_id, movie_id, rating FROM rated)"""

LATEST = """
latest AS (
    SELECT * FROM used QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_on DESC NULLS LAST, rating DESC) = 1)"""

TITLES = f"""
title_fields AS (
    SELECT line_no, {as_id("split_part(line, ',', 1)")} AS movie_id,
        {trimmed("substr(line, strpos(line, ',') + 1)")} AS title
    FROM title_lines WHERE contains(line, ',')),
titles AS (
    SELECT movie_id, arg_max(title, line_no) AS title, count(*) AS versions
    FROM title_fields WHERE movie_id IS NOT NULL AND title <> '' GROUP BY 1)"""

RATING_FILES = f"""
rating_fields AS (
    SELECT file_name, line_no, line, len(f) AS fields,
        {as_id("f[1]")} AS user_id, {as_id("f[2]")} AS movie_id,
        {as_number("f[3]")} AS rating
    FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines)),
delivered AS (
    SELECT user_id, movie_id, rating FROM rating_fields
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

BLOCK_FILES = f"""
block_lines AS (
    SELECT file_name, line_no, line, string_split(text, ',') AS f, text LIKE '%:' AS is_header,
        last_value(if(text LIKE '%:', text[:-2], NULL) IGNORE NULLS) OVER (
            PARTITION BY file_name ORDER BY line_no) AS heading
    FROM (SELECT *, {trimmed("line")} AS text FROM rating_blocks)),
blocks AS (
    SELECT {as_id("f[1]")} AS user_id, {as_id("heading")} AS movie_id,
        {as_number("f[2]")} AS rating
    FROM block_lines
    WHERE NOT is_header AND user_id IS NOT NULL AND movie_id IS NOT NULL
        AND rating BETWEEN 1 AND 5)"""

_ENTRY = " *[0-9]{1,18} *: *[0-9]+([.][0-9]+)? *"

HISTORY_FILES = f"""
history_pieces AS (
    SELECT (file_name, line_no)::VARCHAR AS history, split_part(line, chr(9), 1) AS owner,
        unnest(string_split(split_part(line, chr(9), 2), ',')) AS entry
    FROM history_lines
    WHERE regexp_full_match(line, ' *[0-9]{{1,18}} *\\t{_ENTRY}(,{_ENTRY})*')),
listed AS (
    SELECT history, {as_id("owner")} AS user_id, {as_id("split_part(entry, ':', 1)")} AS movie_id,
        {as_number("split_part(entry, ':', 2)")} AS rating
    FROM history_pieces
    QUALIFY bool_and(rating BETWEEN 1 AND 5) OVER (PARTITION BY history)),
seen AS (
    SELECT user_id, movie_id, count(*) AS entries, max(rating) AS best_rating
    FROM listed GROUP BY 1, 2)"""
