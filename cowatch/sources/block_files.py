"""Parse raw block files: a ``movie:`` header, then one ``user,rating,date`` line per rating."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowatch.functions.fields import (
    DECIMAL_PATTERN,
    ID_PATTERN,
    PADDING_PATTERN,
    extract_number,
    is_stars,
    strip_padding,
)
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.workspace import materialize
from cowatch.sources.lines import (
    OK,
    ParseResult,
    is_blank,
    read_ordered_lines,
    split_by_status,
)

SEGMENT_LINES = 1 << 20

_HEADER = rf"^{PADDING_PATTERN}({ID_PATTERN}){PADDING_PATTERN}:{PADDING_PATTERN}\z"
_RATER = rf"^{PADDING_PATTERN}({ID_PATTERN}){PADDING_PATTERN},{PADDING_PATTERN}({DECIMAL_PATTERN}){PADDING_PATTERN}(?:,|\z)"
# Sentinel movie ID for a malformed header, which still terminates the previous block.
_NO_MOVIE = -1
_SEGMENT = ["file_name", "split", "segment"]


def read_rating_blocks(
    spark: SparkSession, path: str, segment_lines: int = SEGMENT_LINES
) -> ParseResult:
    """Read block files as ``user_id``, ``movie_id`` and ``rating``; dates are ignored."""
    validated = check_block_lines(read_ordered_lines(spark, path), segment_lines)
    without_valid_headers = validated.filter(
        F.isnull("header") | (F.col("header") == _NO_MOVIE)
    )
    return split_by_status(without_valid_headers, "user_id", "movie_id", "rating")


def check_block_lines(
    ordered: DataFrame, segment_lines: int = SEGMENT_LINES
) -> DataFrame:
    """Add each line's ``status`` and parsed values: a ``header``, or a user, movie and rating."""
    line, movie_id = F.col("line"), F.col("movie_id")
    header = F.when(
        strip_padding(line).endswith(":"),
        F.coalesce(extract_number(line, _HEADER, 1, "bigint"), F.lit(_NO_MOVIE)),
    )
    lines = ordered.withColumns(
        {"header": header, "segment": F.col("serial") - F.col("serial") % segment_lines}
    )
    rating = extract_number(line, _RATER, 2, "double")
    status = (
        F.when(F.col("header") == _NO_MOVIE, "bad_header")
        .when(F.isnotnull("header"), OK)
        .when(is_blank(), "blank")
        .when(movie_id.isNull(), "before_first_header")
        .when(movie_id == _NO_MOVIE, "under_bad_header")
        .when(is_stars(rating), OK)
        .when(rating.isNull(), "malformed")
        .otherwise("out_of_range")
    )
    user_id = extract_number(line, _RATER, 1, "bigint")
    parsed_columns = {"status": status, "user_id": user_id, "rating": rating}
    return _forward_fill_headers(lines).withColumns(parsed_columns)


def _forward_fill_headers(lines: DataFrame) -> DataFrame:
    """Forward-fill headers within each file into a ``movie_id`` column.

    Headers are first filled within segments of bounded length. Lines before a segment's first
    header are then filled from earlier segments, using a lookup table with one row per segment.
    This avoids processing an entire file or block in a single task.
    """
    segment_window = (
        Window.partitionBy(*_SEGMENT)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = materialize(
        lines.withColumn("own", F.last("header", ignorenulls=True).over(segment_window))
    )
    prior_segments_window = (
        Window.partitionBy("file_name")
        .orderBy("split", "segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_headers = (
        filled.groupBy(*_SEGMENT)
        .agg(F.max_by("own", "serial").alias("last"))
        .select(
            *_SEGMENT,
            F.last("last", ignorenulls=True)
            .over(prior_segments_window)
            .alias("inherited"),
        )
    )
    return filled.join(broadcast_if_small(inherited_headers), _SEGMENT).withColumn(
        "movie_id", F.coalesce("own", "inherited")
    )
