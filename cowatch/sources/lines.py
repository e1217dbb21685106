"""Shared utilities for text formats: reading lines, writing lines and quarantining invalid ones.

All text readers treat a path ending in ``.parquet`` as an archive: a table of ``file_name``,
``line_no`` and ``line``. Archived files are read like text files and keep their original names.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import strip_padding
from cowatch.sources.folders import sibling_path, replace_folder
from cowatch.sources.tables import ARCHIVED_FILES

LINE_SCHEMA = "line string"
PARTS_OF = "parts_of"
OK = "ok"
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


class ParseResult(NamedTuple):
    """Parsed rows, plus the ``file_name``, ``line`` and ``status`` of each rejected line."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a directory recursively, as ``file_name`` and ``line``."""
    if _is_archive(path):
        return _read_archive(spark, path).select("file_name", "line")
    return _scan(spark, path).select(file_name(), "line")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the sort keys ``split`` and ``serial``, which restore their file order.

    Large files are still read in parallel: ``split`` identifies the input split, and ``serial``
    increases monotonically within it. A directory named ``parts_of=<name>`` is treated as one file
    stored in numbered parts. ``line_no`` is populated only for archives and is null otherwise.
    """
    if _is_archive(path):
        order_columns = {"split": F.lit(0), "serial": F.col("line_no")}
        return _read_archive(spark, path).withColumns(order_columns)
    file_path = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    return _scan(spark, path).select(
        F.regexp_replace(file_path, rf"(/{PARTS_OF}=[^/]*+)/[^/]*+\z", "$1").alias(
            "file_name"
        ),
        F.struct(F.length(file_path), file_path, offset).alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.lit(None).cast("long").alias("line_no"),
        "line",
    )


def file_name() -> Column:
    """Return the source file path of a scanned row."""
    return F.col("_metadata.file_path").alias("file_name")


def is_blank() -> Column:
    """Return true if ``line`` is empty or contains only spaces and tabs."""
    return strip_padding(F.col("line")) == ""


def line_status(is_valid: Column) -> Column:
    """Classify a line as ``ok``, ``blank`` or ``malformed`` from a single validity check."""
    return F.when(is_valid, OK).when(is_blank(), "blank").otherwise("malformed")


def split_by_status(validated: DataFrame, *fields: str | Column) -> ParseResult:
    """Split lines into accepted and rejected by ``status``, selecting ``fields`` if accepted."""
    is_ok = F.col("status") == OK
    return ParseResult(
        accepted=validated.filter(is_ok).select(*fields),
        rejected=validated.filter(~is_ok).select("file_name", "line", "status"),
    )


def project_by_status(validated: DataFrame, *fields: str) -> DataFrame:
    """Project ``fields`` for valid lines and raw text for invalid ones, so one pass serves both."""
    is_ok = F.col("status") == OK
    return validated.select(
        "status",
        *(F.when(is_ok, F.col(name)).alias(name) for name in fields),
        *(F.when(~is_ok, F.col(name)).alias(name) for name in ("file_name", "line")),
    )


def union_rejected(*results: ParseResult) -> DataFrame:
    """Union the rejected lines of several parse results."""
    return reduce(DataFrame.unionByName, (result.rejected for result in results))


def write_lines(df: DataFrame, line: Column, path: str, compress: bool = False) -> None:
    """Write one ``line`` per row to a new text directory, gzipped if ``compress`` is set."""
    df.select(line).write.options(**(_GZIP if compress else {})).text(path)


def quarantine_path(output_path: str) -> str:
    """Return the path for a job's rejected input, given its output path."""
    return sibling_path(output_path, "rejected")


def quarantine(rejected: DataFrame, output_path: str, strict: bool = False) -> None:
    """Write rejected input to a table next to the job's output, overwriting any previous run's.

    With ``strict``, any rejected line fails the job instead, and nothing is written.
    """
    if strict:
        if row := rejected.first():
            raise MalformedInputError(
                f"{row.status} line in {row.file_name}: {row.line!r}"
            )
        rejected = rejected.limit(0)
    replace_folder(
        rejected.sparkSession, quarantine_path(output_path), rejected.write.parquet
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive. A single-file archive may omit ``file_name``, which defaults to ``path``."""
    return spark.read.schema(ARCHIVED_FILES).parquet(path).fillna({"file_name": path})
