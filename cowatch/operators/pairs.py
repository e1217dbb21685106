"""Aggregate movie pairs over their shared users: the sparse product used to build every matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.plans.tiles import cross_join_arrays

MOVIE_PAIR = ["movie_a", "movie_b"]


def basket(*fields: str | Column) -> Column:
    """Collect a user's rows, one per movie, into an array of ``movie`` and ``fields`` structs."""
    return F.collect_list(F.struct(F.col("movie_id").alias("movie"), *fields)).alias(
        "basket"
    )


def to_basket(movie_ids: str | Column) -> Column:
    """Convert an array of movie ids to a basket with only the ``movie`` field."""
    return F.arrays_zip(movie_ids).cast("array<struct<movie:bigint>>").alias("basket")


def explode_pairs(baskets: DataFrame, diagonal: bool = False) -> DataFrame:
    """Explode each basket into pairs with ``movie_a < movie_b``, for downstream aggregation.

    The basket's other fields get the suffixes ``_a`` and ``_b``, and the other columns of
    ``baskets`` are preserved. ``diagonal`` also pairs each movie with itself.
    """
    a, b = F.col("movie_a"), F.col("movie_b")
    pairs = cross_join_arrays(baskets, "basket", "basket", rising="movie")
    return pairs.filter(a <= b if diagonal else a < b)


def aggregate_pairs(
    baskets: DataFrame, *agg_exprs: Column, diagonal: bool = False
) -> DataFrame:
    """Aggregate the output of :func:`explode_pairs` by movie pair.

    ``agg_exprs`` are partially aggregated within each task, so only distinct cells of the upper
    triangle are shuffled.
    """
    return explode_pairs(baskets, diagonal).groupBy(*MOVIE_PAIR).agg(*agg_exprs)


def symmetrize(upper_triangle: DataFrame) -> DataFrame:
    """Build the full symmetric matrix from its upper triangle."""
    a, b = F.col("movie_a"), F.col("movie_b")
    cell = F.struct(a, b)
    transposed = F.struct(b.alias("movie_a"), a.alias("movie_b"))
    cells = F.when(a == b, F.array(cell)).otherwise(F.array(cell, transposed))
    return upper_triangle.select(
        F.inline(cells), *upper_triangle.drop(*MOVIE_PAIR).columns
    )
