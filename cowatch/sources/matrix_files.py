"""Matrix files: one ``movie_a:movie_b<TAB>n`` per cell of the co-occurrence matrix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import ID_PATTERN
from cowatch.sources.lines import (
    ParseResult,
    line_status,
    read_lines,
    split_by_status,
    write_lines,
)

_LINE = rf"^ *+{ID_PATTERN}:{ID_PATTERN}\t{ID_PATTERN} *+\z"


def read_cooccurrence(spark: SparkSession, path: str) -> ParseResult:
    """Read all files of a saved matrix as ``movie_a``, ``movie_b`` and a positive count ``n``."""
    line = F.col("line")
    pair = F.substring_index(line, "\t", 1)
    n = F.substring_index(line, "\t", -1).try_cast("bigint")
    return split_by_status(
        read_lines(spark, path).withColumn(
            "status", line_status(line.rlike(_LINE) & (n > 0))
        ),
        F.substring_index(pair, ":", 1).try_cast("bigint").alias("movie_a"),
        F.substring_index(pair, ":", -1).try_cast("bigint").alias("movie_b"),
        n.alias("n"),
    )


def matrix_line() -> Column:
    """Format a matrix cell as a text line."""
    return F.concat_ws("\t", F.concat_ws(":", "movie_a", "movie_b"), "n").alias("line")


def write_cooccurrence(matrix: DataFrame, path: str) -> None:
    """Write a co-occurrence matrix to a new text directory."""
    write_lines(matrix, matrix_line(), path)
