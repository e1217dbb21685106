"""Statistics over all users, computed efficiently with mergeable summaries or lossless pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.audiences import (
    audience_sizes,
    count_common_raters,
    collect_movie_sets,
    viewings,
)
from cowatch.operators.pairs import MOVIE_PAIR, basket, explode_pairs
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.workspace import materialize

# 2^14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_audience_sizes_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate distinct ``raters`` per movie and year, per movie, per year and overall.

    Ratings are scanned once. Totals merge the movie-year sketches, so no user is double-counted.
    """
    return (
        ratings.filter(F.isnotnull("rated_on"))
        .groupBy("movie_id", F.year("rated_on").alias("rated_year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
        .cube("movie_id", "rated_year")
        .agg(
            F.sum("rows").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"),
        )
    )


def score_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each movie's score percentiles from its score histogram.

    Scores rounded to hundredths have low cardinality, so the histogram is both exact and smaller
    than a quantile sketch.
    """
    movie_window = Window.partitionBy("movie_id")

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("candidates") * percent
        return F.min(F.when(reaches_percentile, F.col("score"))).alias(f"p{percent}")

    return (
        scores.groupBy("movie_id", "score")
        .count()
        .withColumn("so_far", F.sum("count").over(movie_window.orderBy("score")))
        .withColumn("candidates", F.sum("count").over(movie_window))
        .groupBy("movie_id", "candidates")
        .agg(*map(compute_percentile, percentiles))
    )


def find_heavy_hitter_pairs(ratings: DataFrame, one_in: int = 5000) -> DataFrame:
    """Find movie pairs that account for at least ``1 / one_in`` of all pairs in user histories.

    The total pair count is derived from the history lengths. Movies with too few raters to qualify
    are pruned before pair generation, and the remaining pairs are counted exactly.
    """
    movie_sets = materialize(collect_movie_sets(ratings))
    set_size = F.size("movies").cast("double")
    min_support = (
        movie_sets.agg(F.sum(set_size * (set_size - 1) / 2)).first()[0] or 0
    ) / one_in
    frequent_movies = broadcast_if_small(
        audience_sizes(movie_sets).filter(F.col("raters") >= min_support)
    )
    pairs = count_common_raters(
        collect_movie_sets(
            viewings(movie_sets).join(frequent_movies, "movie_id", "left_semi")
        )
    )
    return pairs.withColumnRenamed("common", "users").filter(
        F.col("users") >= min_support
    )


def find_cosine_similar_pairs(
    ratings: DataFrame, threshold: float = 0.4, min_raters: int = 5
) -> DataFrame:
    """Find movie pairs whose audiences have a cosine similarity of at least ``threshold``.

    Similarity is at most the square root of the ratio of audience sizes, reached when one is a
    subset of the other. Pairs with a bound below the threshold are pruned before aggregation, and
    the rest are counted exactly.
    """
    movie_sets = materialize(collect_movie_sets(ratings))
    rater_counts = broadcast_if_small(
        audience_sizes(movie_sets).filter(F.col("raters") >= min_raters)
    )
    baskets = (
        viewings(movie_sets)
        .join(rater_counts, "movie_id")
        .groupBy("user_id")
        .agg(basket("raters"))
    )
    norm_product = F.sqrt(F.col("raters_a").cast("double") * F.col("raters_b"))
    return (
        explode_pairs(baskets)
        .filter(F.least("raters_a", "raters_b") / norm_product >= threshold)
        .groupBy(*MOVIE_PAIR)
        .agg((F.count("*") / F.max(norm_product)).alias("cosine"))
        .filter(F.col("cosine") >= threshold)
    )
