"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.operators.ratings import valid_ratings
from cowatch.sources.tables import read_table


def read_valid_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings table, keeping rows with a user id, a movie id and an in-range rating."""
    return valid_ratings(read_table(spark, "ratings", path))
