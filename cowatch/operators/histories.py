"""User histories: each user's ratings as an array of ``movie_id`` and ``rating`` structs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.ratings import USER_MOVIE, count_ratings


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings, including duplicates, sorted by movie and rating.

    Duplicates are shuffled as counts and only expanded in the output row.
    """
    rating_counts = F.sort_array(
        F.collect_list(F.struct("movie_id", "rating", "copies"))
    )
    expanded_ratings = F.transform(
        "tallies",
        lambda x: F.array_repeat(x.dropFields("copies"), x.copies.cast("int")),
    )
    return (
        count_ratings(ratings)
        .groupBy("user_id")
        .agg(rating_counts.alias("tallies"))
        .select("user_id", F.flatten(expanded_ratings).alias("history"))
    )


def multi_movie_histories(histories: DataFrame) -> DataFrame:
    """Keep histories with at least two entries. A single rating has no co-occurrence signal."""
    return histories.filter(F.size("history") > 1)


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per rating."""
    return histories.select("user_id", F.inline("history"))


def seen_movies(histories: DataFrame) -> DataFrame:
    """Return one row per user and movie, with its number of ``entries`` and ``best_rating``."""
    return (
        explode_histories(histories)
        .groupBy(*USER_MOVIE)
        .agg(F.count("*").alias("entries"), F.max("rating").alias("best_rating"))
    )


def upsert_histories(histories: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ratings into histories, returning one history per user and one entry per movie.

    Each movie gets its highest new rating, falling back to its highest existing one. ``added``
    and ``changed`` count the inserted and updated movies.
    """
    old, new = F.col("old"), F.col("new")
    existing = explode_histories(histories).withColumnRenamed("rating", "old")
    incoming = updates.select(*USER_MOVIE, F.col("rating").alias("new"))
    entry = F.struct("movie_id", F.coalesce(new, old).alias("rating"))
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*USER_MOVIE)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("history"),
            F.count_if(old.isNull()).alias("added"),
            F.count_if(old != new).alias("changed"),
        )
    )
