"""Text parsing and formatting for ids, ratings and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0
LIKE_STARS = 4.0

# Regex fragments for the line patterns. Eighteen digits always fit in a 64-bit id.
ID_PATTERN = r"[0-9]{1,18}"
DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
SCORE_PATTERN = rf"-?{DECIMAL_PATTERN}(?:[eE][-+]?[0-9]{{1,2}})?"
PADDING_PATTERN = r"[ \t]*+"

MISSING_TITLE = "null"

# Spark formats doubles of this magnitude and above in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def is_stars(rating: Column) -> Column:
    """Check whether a rating is in the valid range. Returns false for NaN and null for null."""
    return rating.between(MIN_STARS, MAX_STARS)


def clamp_stars(rating: Column) -> Column:
    """Clamp a prediction to the valid rating range."""
    return F.least(F.greatest(rating, F.lit(MIN_STARS)), F.lit(MAX_STARS))


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs, preserving other whitespace."""
    return F.btrim(text, F.lit(" \t"))


def extract_number(text: Column, pattern: str, group: int, data_type: str) -> Column:
    """Extract a regex group as a number of ``data_type``, or null if the text doesn't match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast(
        data_type
    )


def rating_text(rating: Column) -> Column:
    """Format a rating without trailing zeros: ``3``, ``4.5``."""
    int_part = rating.cast("int")
    return F.when(rating == int_part, int_part.cast("string")).otherwise(
        rating.cast("string")
    )


def score_text(score: Column) -> Column:
    """Format a score in its shortest form with at least one decimal: ``0.0``, ``2.5``, ``1.12``."""
    fixed_point = F.regexp_replace(score.cast("decimal(38,2)").cast("string"), "0$", "")
    return F.when(
        F.abs(score) < _SCIENTIFIC_NOTATION_THRESHOLD, score.cast("string")
    ).otherwise(fixed_point)


def format_title_score(title: Column, score: Column) -> Column:
    """Format ``title:score`` for display, without quoting or escaping."""
    return F.concat_ws(":", F.coalesce(title, F.lit(MISSING_TITLE)), score_text(score))
