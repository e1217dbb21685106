"""Read and write history files: one ``user<TAB>movie:rating,movie:rating,...`` per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import DECIMAL_PATTERN, ID_PATTERN, is_stars, rating_text
from cowatch.sources.lines import (
    OK,
    ParseResult,
    is_blank,
    read_lines,
    split_by_status,
    write_lines,
)

_ENTRY = rf" *+{ID_PATTERN} *+: *+{DECIMAL_PATTERN} *+"
# The possessive quantifier lets Java match thousands of entries without recursing once per entry.
_LINE = rf"^ *+{ID_PATTERN} *+\t{_ENTRY}(?:,{_ENTRY})*+\z"


def check_history_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``status``. A line is rejected if any entry is invalid."""
    range_status = F.when(F.forall(_ratings(), is_stars), OK).otherwise("out_of_range")
    status = F.when(F.col("line").rlike(_LINE), range_status).when(is_blank(), "blank")
    return lines.withColumn("status", status.otherwise("malformed"))


def parse_histories(lines: DataFrame) -> ParseResult:
    """Parse each valid line into ``user_id`` and ``history``."""
    movie_ids = F.regexp_extract_all(
        "line", F.lit(rf"[\t,] *+({ID_PATTERN})")
    ).try_cast("array<bigint>")
    return split_by_status(
        check_history_lines(lines),
        F.substring_index("line", "\t", 1).try_cast("bigint").alias("user_id"),
        F.arrays_zip(movie_ids.alias("movie_id"), _ratings().alias("rating")).alias(
            "history"
        ),
    )


def read_histories(spark: SparkSession, path: str) -> ParseResult:
    """Read histories from a file or directory. A user may appear on multiple lines."""
    return parse_histories(read_lines(spark, path))


def history_line() -> Column:
    """Return a column that formats a history row as a text line."""
    entries = F.transform(
        "history",
        lambda entry: F.concat_ws(":", entry.movie_id, rating_text(entry.rating)),
    )
    return F.concat_ws("\t", "user_id", F.array_join(entries, ",")).alias("line")


def write_histories(histories: DataFrame, path: str) -> None:
    """Write histories as text files to a new directory."""
    write_lines(histories, history_line(), path)


def _ratings() -> Column:
    return F.regexp_extract_all("line", F.lit(rf": *+({DECIMAL_PATTERN})")).try_cast(
        "array<double>"
    )
