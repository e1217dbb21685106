"""Validate ratings, and deduplicate or aggregate them by user and movie."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.fields import is_stars
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import top_per_group

USER_MOVIE = ["user_id", "movie_id"]


def is_valid_rating() -> Column:
    """True for a row with a non-null user and movie, and a rating on the star scale."""
    is_complete = (
        F.isnotnull("user_id") & F.isnotnull("movie_id") & F.isnotnull("rating")
    )
    return is_complete & is_stars(F.col("rating"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that pass validation."""
    return ratings.filter(is_valid_rating())


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the invalid ratings, with the first validation failure as ``status``."""
    status = (
        F.when(F.isnull("user_id"), "missing_user")
        .when(F.isnull("movie_id"), "missing_movie")
        .when(F.isnull("rating"), "missing_rating")
        .otherwise("out_of_range")
    )
    return ratings.filter(~is_valid_rating()).withColumn("status", status)


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose user appears in ``users``."""
    return df.join(
        broadcast_if_small(users.select("user_id").distinct()), "user_id", "left_semi"
    )


def unrated_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie ``pairs`` that have no match in ``ratings``."""
    rated = ratings.select(*USER_MOVIE).distinct()
    return pairs.select(*USER_MOVIE).distinct().join(rated, USER_MOVIE, "left_anti")


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Count the rows per ``user_id``, ``movie_id`` and ``rating``, as ``copies``.

    This preserves everything the recommender needs, and the catalogue bounds each user's output
    regardless of their input volume. Steps that group by user start from these counts.
    """
    return ratings.groupBy(*USER_MOVIE, "rating").agg(F.count("*").alias("copies"))


def merge_rating_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of rating counts by summing their ``copies``."""
    combined = left.unionByName(right)
    return combined.groupBy(*USER_MOVIE, "rating").agg(F.sum("copies").alias("copies"))


def highest_ratings(ratings: DataFrame) -> DataFrame:
    """Keep each user's highest rating of each movie."""
    return ratings.groupBy(*USER_MOVIE).agg(F.max("rating").alias("rating"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie, or the highest on a tie. Null dates are oldest."""
    latest = F.max(F.struct("rated_on", "rating")).alias("latest")
    return (
        ratings.groupBy(*USER_MOVIE)
        .agg(latest)
        .select(*USER_MOVIE, "latest.rating", "latest.rated_on")
    )


def recent_ratings(ratings: DataFrame, movies_per_user: int) -> DataFrame:
    """Keep the latest rating of each user's most recent movies, breaking ties by lower movie id."""
    newest_first = [F.desc_nulls_last("rated_on"), "movie_id"]
    recent = top_per_group(
        latest_ratings(ratings), "user_id", newest_first, movies_per_user
    )
    return recent.drop("rank")


def history_lengths(ratings: DataFrame) -> DataFrame:
    """Count each user's rows, as ``length``."""
    return ratings.groupBy("user_id").agg(F.count("*").alias("length"))


def merge_rating_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named sources, highest priority first, into one rating per user and movie.

    Each pair gets its maximum rating from the highest-priority ``source`` that has it. ``copies``
    counts the pair's rows across all sources, and ``conflict`` flags differing ratings.
    """
    combined = reduce(
        DataFrame.unionByName,
        (
            ratings.select(*USER_MOVIE, "rating", F.lit(level).alias("level"))
            for level, ratings in enumerate(sources.values())
        ),
    )
    highest_by_source = [
        F.max(F.when(F.col("level") == level, F.col("rating")))
        for level in range(len(sources))
    ]
    return combined.groupBy(*USER_MOVIE).agg(
        F.coalesce(*highest_by_source).alias("rating"),
        F.lit(list(sources))[F.min("level")].alias("source"),
        F.count("*").alias("copies"),
        (F.min("rating") != F.max("rating")).alias("conflict"),
    )
