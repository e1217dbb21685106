"""Input validation that reports every text file that would fail a run in strict mode."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowatch.sources.block_files import check_block_lines
from cowatch.sources.folders import replace_folder
from cowatch.sources.history_files import check_history_lines
from cowatch.sources.lines import OK, MalformedInputError, read_ordered_lines
from cowatch.sources.rating_files import check_rating_lines
from cowatch.sources.title_files import check_title_lines


def check_inputs(
    spark: SparkSession,
    output_path: str,
    ratings_path: str | None = None,
    blocks_path: str | None = None,
    histories_path: str | None = None,
    titles_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a report of each text file's line count, invalid line count and first invalid line.

    Overwrites any previous report. With ``strict``, an invalid line then fails the job with its
    file name and line number. Returns the report table.
    """
    formats = {
        "lines": (ratings_path, check_rating_lines),
        "blocks": (blocks_path, check_block_lines),
        "histories": (histories_path, check_history_lines),
        "titles": (titles_path, check_title_lines),
    }
    summaries = [
        _summarize_checks(check(read_ordered_lines(spark, path))).select(
            F.lit(source).alias("source"), "*"
        )
        for source, (path, check) in formats.items()
        if path is not None
    ]
    if not summaries:
        raise ValueError("name at least one path to check")
    replace_folder(
        spark, output_path, reduce(DataFrame.unionByName, summaries).write.parquet
    )
    report = spark.read.parquet(output_path)
    if strict and (
        failure := report.filter("bad_lines > 0").orderBy("source", "file_name").first()
    ):
        raise MalformedInputError(
            f"bad line {failure.first_bad_no} in {failure.file_name}: {failure.first_bad_line!r}"
        )
    return report


def _summarize_checks(checked_lines: DataFrame) -> DataFrame:
    """Summarize checks per file, deriving line numbers from locally aggregated per-split counts."""
    is_invalid = F.col("status") != OK
    split_stats = checked_lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"),
        F.count_if(is_invalid).alias("bad_lines"),
        F.min("serial").alias("first_serial"),
        F.min(F.when(is_invalid, F.struct("serial", "line_no", "line"))).alias("bad"),
    )
    prior_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_invalid = F.col("bad")
    line_no = (
        F.zeroifnull(F.sum("lines").over(prior_splits))
        + first_invalid.serial
        - F.col("first_serial")
        + 1
    )
    return (
        split_stats.withColumn("number", F.coalesce(first_invalid.line_no, line_no))
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("n_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("number").alias("first_bad_no"),
            F.min_by(first_invalid.line, "number").alias("first_bad_line"),
        )
    )
