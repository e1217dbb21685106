"""Item-item similarity measures that avoid the popularity bias of raw co-occurrence counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.measures import log_likelihood_ratio
from cowatch.operators.audiences import (
    audience_overlaps,
    audience_sizes,
    count_common_raters,
    collect_movie_sets,
    with_audience_sizes,
)
from cowatch.operators.pairs import MOVIE_PAIR, basket, symmetrize, aggregate_pairs
from cowatch.operators.ratings import highest_ratings
from cowatch.plans.ordering import top_per_group, top_with_near_ties
from cowatch.plans.workspace import materialize

# Chi-squared critical value for one degree of freedom at p = 0.001.
SIGNIFICANT_LLR = 10.83
# Sums of squared deviations below this are floating-point error and are treated as zero.
VARIANCE_EPSILON = 1e-12


def find_nearest_by_jaccard(
    ratings: DataFrame, per_movie: int = 10, min_common: int = 2
) -> DataFrame:
    """Find each movie's nearest neighbors by the Jaccard similarity of their audiences."""
    overlaps = audience_overlaps(materialize(collect_movie_sets(ratings)))
    candidates = overlaps.filter(F.col("common") >= min_common)
    nearest = top_per_group(
        candidates, "movie_a", [F.desc("jaccard"), "movie_b"], per_movie
    )
    return as_neighbors(nearest, "common", "jaccard")


def find_nearest_by_adjusted_cosine(
    ratings: DataFrame,
    per_movie: int = 10,
    min_common: int = 5,
    min_similarity: float = 0.001,
) -> DataFrame:
    """Find each movie's nearest neighbors by adjusted cosine similarity (Sarwar et al., 2001).

    Ratings are mean-centered per user, and each pair is compared over the users who rated both.
    """
    deviation = F.col("rating") - F.avg("rating").over(Window.partitionBy("user_id"))
    baskets = (
        highest_ratings(ratings)
        .withColumn("deviation", deviation)
        .groupBy("user_id")
        .agg(basket("deviation"))
    )
    a, b = F.col("deviation_a"), F.col("deviation_b")
    sum_sq_a, sum_sq_b = F.sum(a * a), F.sum(b * b)
    similarity = F.when(
        F.least(sum_sq_a, sum_sq_b) >= VARIANCE_EPSILON,
        F.sum(a * b) / F.sqrt(sum_sq_a * sum_sq_b),
    )
    pairs = aggregate_pairs(
        baskets, F.count("*").alias("common"), similarity.alias("similarity")
    )
    similar = pairs.filter(
        (F.col("common") >= min_common) & (F.col("similarity") >= min_similarity)
    )
    nearest = top_with_near_ties(
        symmetrize(similar), "movie_a", "similarity", "movie_b", per_movie
    )
    return as_neighbors(nearest, "common", "similarity")


def find_significant_pairs(
    ratings: DataFrame, min_common: int = 2, min_llr: float = SIGNIFICANT_LLR
) -> DataFrame:
    """Find movie pairs that share significantly more raters than expected by chance."""
    movie_sets = materialize(collect_movie_sets(ratings))
    num_users = F.lit(movie_sets.count()).cast("long")
    common = F.col("common")
    raters_a = F.col("raters_a")
    raters_b = F.col("raters_b")
    pairs = count_common_raters(movie_sets).filter(common >= min_common)
    return (
        with_audience_sizes(pairs, audience_sizes(movie_sets))
        .select(
            *MOVIE_PAIR,
            common,
            (common / (raters_a.cast("double") * raters_b / num_users)).alias("lift"),
            log_likelihood_ratio(common, raters_a, raters_b, num_users).alias("llr"),
        )
        .filter((F.col("lift") > 1) & (F.col("llr") >= min_llr))
    )


def as_neighbors(ranked_pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ranked pairs as ``movie_id``, ``rank`` and ``neighbor_id``, plus ``extra_cols``."""
    return ranked_pairs.select(
        F.col("movie_a").alias("movie_id"),
        "rank",
        F.col("movie_b").alias("neighbor_id"),
        *extra_cols,
    )
