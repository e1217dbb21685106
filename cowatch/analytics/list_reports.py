"""Recommendation list metrics: exposure, novelty, diversity and the effect of rounding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.measures import length_band
from cowatch.operators.audiences import (
    audience_overlaps,
    audience_sizes,
    collect_movie_sets,
)
from cowatch.operators.pairs import MOVIE_PAIR, basket
from cowatch.operators.ranking import LIST_SIZE
from cowatch.operators.recommend import Recommender
from cowatch.operators.scoring import top_candidate_lists
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import with_running_total
from cowatch.plans.tiles import cross_join_arrays
from cowatch.plans.workspace import materialize


def compute_exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the lists containing each rated movie, with cumulative share by descending count."""
    exposure_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("lists"),
        F.count_if(F.col("rank") == 1).alias("first_places"),
    )
    movies = (
        audience_sizes(collect_movie_sets(ratings))
        .join(exposure_counts, "movie_id", "left")
        .fillna(0)
    )
    movies = materialize(movies)
    total_entries = movies.select(F.sum("lists")).scalar()
    ranked = with_running_total(
        movies, "so_far", F.col("lists"), [F.desc("lists"), "movie_id"]
    )
    return ranked.select(
        *movies.columns,
        F.try_divide("lists", total_entries).alias("share"),
        F.try_divide("so_far", total_entries).alias("cumulative_share"),
    )


def novelty_and_diversity(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute novelty and intra-list diversity for each user's recommendations.

    Novelty is the mean self-information of the movies. Diversity is the mean pairwise Jaccard
    distance between their audiences.
    """
    movie_sets = materialize(collect_movie_sets(ratings))
    self_information = F.log2(F.lit(movie_sets.count()) / F.col("raters"))
    baskets = (
        recommendations.join(broadcast_if_small(audience_sizes(movie_sets)), "movie_id")
        .groupBy("user_id")
        .agg(basket(self_information.alias("surprise")))
    )
    a, b = F.col("movie_a"), F.col("movie_b")
    overlaps = (
        audience_overlaps(movie_sets).filter(a < b).select(*MOVIE_PAIR, "jaccard")
    )
    return (
        cross_join_arrays(baskets, "basket", "basket")
        .filter(a <= b)
        .join(broadcast_if_small(overlaps), MOVIE_PAIR, "left")
        .groupBy("user_id")
        .agg(
            F.count_if(a == b).cast("int").alias("entries"),
            F.avg(F.when(a == b, F.col("surprise_a"))).alias("novelty"),
            F.avg(F.when(a < b, 1 - F.zeroifnull("jaccard"))).alias("diversity"),
        )
    )


def measure_rounding_effect(recommender: Recommender, n: int = LIST_SIZE) -> DataFrame:
    """Compare recommendations from rounded and unrounded score terms, by history-length band."""
    recommendations = top_candidate_lists(
        recommender.tallies, recommender.model, n, ["rounded", "unrounded"]
    )
    rounded = F.col("by_rounded.movie_id")
    unrounded = F.col("by_unrounded.movie_id")
    history_lengths = recommender.tallies.groupBy("user_id").agg(
        F.sum("copies").alias("length")
    )
    return (
        recommendations.select(
            "user_id",
            (F.get(rounded, 0) == F.get(unrounded, 0)).alias("same_first"),
            (rounded == unrounded).alias("same_order"),
            F.size(rounded).alias("entries"),
            F.size(F.array_intersect(rounded, unrounded)).alias("shared_entries"),
        )
        .join(history_lengths, "user_id")
        .groupBy(length_band(F.col("length")).alias("band"))
        .agg(
            F.count("*").alias("users"),
            F.count_if("same_first").alias("same_first"),
            F.count_if("same_order").alias("same_order"),
            F.sum("entries").alias("entries"),
            F.sum("shared_entries").alias("shared_entries"),
        )
    )
