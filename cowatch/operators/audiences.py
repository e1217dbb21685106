"""Movie audience sizes and overlaps, based on distinct users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.measures import jaccard
from cowatch.operators.pairs import MOVIE_PAIR, to_basket, symmetrize, aggregate_pairs
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import with_position


def collect_movie_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's distinct ``movies`` in ascending order.

    Deduplication happens before the shuffle, so each user's set is bounded by the catalogue size.
    """
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_set("movie_id")).alias("movies")
    )


def viewings(movie_sets: DataFrame) -> DataFrame:
    """Explode movie sets into one row per user and movie."""
    return movie_sets.select("user_id", F.explode("movies").alias("movie_id"))


def audience_sizes(movie_sets: DataFrame) -> DataFrame:
    """Count the ``raters`` of each movie in users' movie sets."""
    return viewings(movie_sets).groupBy("movie_id").agg(F.count("*").alias("raters"))


def rank_by_popularity(movie_sets: DataFrame) -> DataFrame:
    """Rank movies by descending rater count in ``place``, breaking ties by lower movie id."""
    return with_position(
        audience_sizes(movie_sets), "place", [F.desc("raters"), "movie_id"]
    )


def count_common_raters(movie_sets: DataFrame) -> DataFrame:
    """Count the ``common`` raters of each movie pair, where ``movie_a < movie_b``."""
    baskets = movie_sets.filter(F.size("movies") > 1).select(
        "user_id", to_basket("movies")
    )
    return aggregate_pairs(baskets, F.count("*").alias("common"))


def with_audience_sizes(pairs: DataFrame, rater_counts: DataFrame) -> DataFrame:
    """Add ``raters_a`` and ``raters_b`` to pairs of movies."""
    rater_counts = broadcast_if_small(rater_counts.select("movie_id", "raters"))
    return pairs.join(rater_counts.toDF("movie_a", "raters_a"), "movie_a").join(
        rater_counts.toDF("movie_b", "raters_b"), "movie_b"
    )


def audience_overlaps(movie_sets: DataFrame) -> DataFrame:
    """Compute ``common`` and ``jaccard`` for all co-rated movie pairs, in both directions."""
    similarity = jaccard(F.col("common"), F.col("raters_a"), F.col("raters_b"))
    pairs = with_audience_sizes(
        count_common_raters(movie_sets), audience_sizes(movie_sets)
    )
    return symmetrize(pairs.select(*MOVIE_PAIR, "common", similarity.alias("jaccard")))
