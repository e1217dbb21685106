"""Access to a dataset directory containing one ``<table>.parquet`` per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators.events import rate_events
from cowatch.operators.ratings import valid_ratings
from cowatch.plans.workspace import scratch_path
from cowatch.sources.archive import unpack_files, unpack_lines
from cowatch.sources.tables import read_table
from cowatch.sources.title_files import parse_titles

_UNPACKERS = {
    "rating_lines": unpack_lines,
    "history_lines": unpack_lines,
    "rating_blocks": unpack_files,
    "title_lines": unpack_files,
}


@dataclass(frozen=True)
class Dataset:
    """Readers for the raw and cleaned input tables used by queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a table, adding a constant ``file_name`` for the single-file titles archive."""
        df = read_table(self.spark, table, self.path(table))
        return (
            df.withColumn("file_name", F.lit("titles"))
            if table == "title_lines"
            else df
        )

    def ratings(self) -> DataFrame:
        """Read the valid ratings."""
        return valid_ratings(self.table("ratings"))

    def rate_events(self) -> DataFrame:
        """Read the valid, deduplicated rating events from the feed."""
        return rate_events(self.table("rating_feed"))

    def titles(self) -> DataFrame:
        """Read one title per movie."""
        return parse_titles(self.table("title_lines"), F.col("line_no")).accepted

    def text_folder(self, table: str) -> str:
        """Unpack archived lines into a new directory of text files and return its path."""
        path = scratch_path(self.spark, table)
        _UNPACKERS[table](self.table(table), path)
        return path
