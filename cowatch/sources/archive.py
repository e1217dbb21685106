"""Unpack archived tables of lines back into text files for the text-file jobs."""

from pyspark.sql import DataFrame

from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.sources.lines import PARTS_OF


def unpack_lines(archive: DataFrame, path: str) -> None:
    """Write the lines to evenly sized files, for formats where each line is independent."""
    repartition_for_fanout(archive, "file_name", "line_no").select("line").write.text(
        path
    )


def unpack_files(archive: DataFrame, path: str) -> None:
    """Write each archived file as a directory of ordered part files, for order-sensitive formats.

    Even a single large file is written in parallel by multiple tasks.
    """
    sorted_lines = archive.withColumnRenamed("file_name", PARTS_OF).orderBy(
        PARTS_OF, "line_no"
    )
    sorted_lines.select(PARTS_OF, "line").write.partitionBy(PARTS_OF).text(path)
