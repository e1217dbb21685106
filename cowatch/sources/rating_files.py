"""Rating files: one ``user,movie,rating`` per line. Extra fields are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import (
    DECIMAL_PATTERN,
    ID_PATTERN,
    PADDING_PATTERN,
    extract_number,
    is_stars,
    rating_text,
)
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.sources.lines import OK, ParseResult, is_blank, read_lines, split_by_status

LINES_PER_FILE = 5_000_000

_ID_FIELD = rf"{PADDING_PATTERN}({ID_PATTERN}){PADDING_PATTERN},"
_LINE = rf"^{_ID_FIELD}{_ID_FIELD}{PADDING_PATTERN}({DECIMAL_PATTERN}){PADDING_PATTERN}(?:,|\z)"


def check_rating_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed fields and a ``status`` of ``ok`` or its first validation error."""
    line = F.col("line")
    rating = extract_number(line, _LINE, 3, "double")
    status = (
        F.when(is_stars(rating), OK)
        .when(is_blank(), "blank")
        .when(~line.rlike("^[^,]*+,[^,]*+,"), "short")
        .when(~line.rlike(f"^{_ID_FIELD}"), "bad_user")
        .when(~line.rlike(f"^{_ID_FIELD}{_ID_FIELD}"), "bad_movie")
        .when(~line.rlike(_LINE), "bad_rating")
        .otherwise("out_of_range")
    )
    return lines.withColumns(
        {
            "status": status,
            "user_id": extract_number(line, _LINE, 1, "bigint"),
            "movie_id": extract_number(line, _LINE, 2, "bigint"),
            "rating": rating,
        }
    )


def parse_ratings(lines: DataFrame) -> ParseResult:
    """Parse lines into ``user_id``, ``movie_id`` and ``rating``, keeping the raw ``line``."""
    return split_by_status(
        check_rating_lines(lines), "user_id", "movie_id", "rating", "line"
    )


def read_ratings(spark: SparkSession, path: str) -> ParseResult:
    """Read a rating file or a directory of rating files."""
    return parse_ratings(read_lines(spark, path))


def rating_line() -> Column:
    """Format a rating row as a text line."""
    return F.concat_ws(",", "user_id", "movie_id", rating_text(F.col("rating"))).alias(
        "line"
    )


def write_ratings_by_movie(
    ratings: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write ratings as text, partitioned by movie.

    Each movie gets one file. Movies with more than ``lines_per_file`` ratings are salted across
    several files, written by separate tasks.
    """
    file_counts = ratings.groupBy("movie_id").agg(
        F.ceil(F.count("*") / lines_per_file).alias("files")
    )
    salted = ratings.join(broadcast_if_small(file_counts), "movie_id").select(
        "movie_id", rating_line(), F.pmod(F.xxhash64("user_id"), "files").alias("salt")
    )
    repartition_for_fanout(salted, "movie_id", "salt").drop("salt").write.partitionBy(
        "movie_id"
    ).text(path)
