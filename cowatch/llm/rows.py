"""Helpers for computing results on a narrow projection and joining them back to wide rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.plans.workspace import write_through


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def annotate(
    df: DataFrame, compute: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Add the columns returned by ``compute`` to each row, replacing any with the same name.

    Rows get a unique id and are materialized in the shared directory, so duplicate rows stay
    distinguishable and upstream work is not recomputed. ``compute`` receives the materialized rows
    and the id column, and must return that id as ``row`` alongside its results. It can sort as
    often as needed: the wide rows are shuffled only once, on a unique join key that cannot skew.
    """
    row_id_col = unique_column_name(df, "_row")
    materialized = write_through(
        df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    results = compute(materialized, F.col(row_id_col).alias("row")).withColumnRenamed(
        "row", row_id_col
    )
    passthrough = materialized.drop(*results.drop(row_id_col).columns)
    return passthrough.join(results.hint("merge"), row_id_col).drop(row_id_col)
