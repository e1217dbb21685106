"""Score files, ``user<TAB>movie:score`` or ``user<TAB>title:score``, and the final report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import (
    ID_PATTERN,
    SCORE_PATTERN,
    score_text,
    format_title_score,
)
from cowatch.sources.folders import replace_folder
from cowatch.sources.lines import (
    ParseResult,
    line_status,
    read_lines,
    split_by_status,
    write_lines,
)

SCORE_FIELDS = ("user_id", "movie_id", "score")
TITLED_FIELDS = ("user_id", "title", "score", "entry")

_SCORE_LINE = rf"^{ID_PATTERN}\t{ID_PATTERN}:{SCORE_PATTERN}\z"
_TITLED_LINE = rf"(?s)^{ID_PATTERN}\t.*:{SCORE_PATTERN}\z"


def check_score_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``status`` and parse ``SCORE_FIELDS`` from valid lines."""
    return _entries(lines, _SCORE_LINE).withColumn(
        "movie_id", F.col("name").try_cast("bigint")
    )


def check_titled_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``status`` and parse ``TITLED_FIELDS`` from valid lines."""
    return _entries(lines, _TITLED_LINE).withColumnRenamed("name", "title")


def read_scores(spark: SparkSession, path: str) -> ParseResult:
    """Read saved scores as ``user_id``, ``movie_id`` and ``score``."""
    return split_by_status(check_score_lines(read_lines(spark, path)), *SCORE_FIELDS)


def read_titled_scores(spark: SparkSession, path: str) -> ParseResult:
    """Read titled scores as ``user_id``, ``title``, ``score`` and the raw ``entry`` text."""
    return split_by_status(check_titled_lines(read_lines(spark, path)), *TITLED_FIELDS)


def write_scores(scores: DataFrame, path: str, compress: bool = False) -> None:
    """Write scores to a new text directory."""
    entry = F.concat_ws(":", "movie_id", score_text(F.col("score")))
    write_lines(scores, F.concat_ws("\t", "user_id", entry), path, compress)


def titled_score_line() -> Column:
    """Format ``user_id``, ``title`` and ``score`` as a text line."""
    entry = format_title_score(F.col("title"), F.col("score"))
    return F.concat_ws("\t", "user_id", entry).alias("line")


def write_titled_scores(
    titled_scores: DataFrame, path: str, compress: bool = False
) -> None:
    """Write titled scores to a new text directory."""
    write_lines(titled_scores, titled_score_line(), path, compress)


def report_line() -> Column:
    """Format ``user = [title:score, title:score]`` from the ``entry`` fields of ``movies``."""
    entries = F.array_join("movies.entry", ", ")
    return F.concat("user_id", F.lit(" = ["), entries, F.lit("]")).alias("line")


def write_report(lists: DataFrame, path: str) -> None:
    """Write one report line per user, overwriting any existing report."""
    replace_folder(
        lists.sparkSession,
        path,
        lambda staging_path: write_lines(lists, report_line(), staging_path),
    )


def _entries(lines: DataFrame, pattern: str) -> DataFrame:
    """Split lines on the first tab and the last colon, so that a name may contain either."""
    line, entry = F.col("line"), F.col("entry")
    score = F.substring_index(entry, ":", -1)
    return lines.withColumn(
        "entry", F.substr(line, F.instr(line, "\t") + 1)
    ).withColumns(
        {
            "status": line_status(line.rlike(pattern)),
            "user_id": F.substring_index(line, "\t", 1).try_cast("bigint"),
            "name": F.left(entry, F.length(entry) - F.length(score) - 1),
            "score": score.try_cast("double"),
        }
    )
