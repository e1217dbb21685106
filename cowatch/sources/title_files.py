"""Title files: one unquoted ``movie,title`` per line. Later lines override earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import (
    ID_PATTERN,
    PADDING_PATTERN,
    extract_number,
    strip_padding,
)
from cowatch.sources.lines import (
    OK,
    ParseResult,
    is_blank,
    read_ordered_lines,
    split_by_status,
)

_MOVIE = rf"^{PADDING_PATTERN}({ID_PATTERN}){PADDING_PATTERN},"


def check_title_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed fields and a ``status`` of ``ok`` or its first validation error."""
    line = F.col("line")
    movie_id = extract_number(line, _MOVIE, 1, "bigint")
    title = strip_padding(F.substr(line, F.instr(line, ",") + 1))
    status = (
        F.when(is_blank(), "blank")
        .when(~line.contains(","), "short")
        .when(movie_id.isNull(), "bad_movie")
        .when(title == "", "empty_title")
        .otherwise(OK)
    )
    return lines.withColumns({"status": status, "movie_id": movie_id, "title": title})


def parse_titles(lines: DataFrame, position: Column) -> ParseResult:
    """Parse and deduplicate titles, keeping each movie's valid line with the highest ``position``.

    ``title`` is everything after the line's first comma, ``short_title`` is the title truncated at
    the next comma, and ``versions`` is the number of valid lines for the movie.
    """
    versions, rejected = split_by_status(
        check_title_lines(lines), "movie_id", "title", position.alias("position")
    )
    short_title = F.substring_index("title", ",", 1).alias("short_title")
    titles = (
        versions.groupBy("movie_id")
        .agg(
            F.max_by("title", "position").alias("title"), F.count("*").alias("versions")
        )
        .select("movie_id", "title", short_title, "versions")
    )
    return ParseResult(titles, rejected)


def read_titles(
    spark: SparkSession, path: str, truncate_at_comma: bool = False
) -> ParseResult:
    """Read a title file, or a directory of title files in file name order.

    With ``truncate_at_comma``, ``title`` is replaced by ``short_title``.
    """
    position = F.struct("file_name", "split", "serial")
    titles, rejected = parse_titles(read_ordered_lines(spark, path), position)
    if truncate_at_comma:
        titles = titles.withColumn("title", F.col("short_title"))
    return ParseResult(titles, rejected)
