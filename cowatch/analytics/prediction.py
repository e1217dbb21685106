"""Rating prediction for requested user-movie pairs, based on each user's other ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.fields import clamp_stars
from cowatch.operators.matrix import build_cooccurrence
from cowatch.operators.pairs import basket, symmetrize, aggregate_pairs
from cowatch.operators.ratings import (
    USER_MOVIE,
    highest_ratings,
    count_ratings,
    unrated_pairs,
)
from cowatch.operators.scoring import expand_candidates
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.neighbor_index import NeighborIndex, user_grouping_key
from cowatch.plans.workspace import materialize


def predict_neighbor_mean(ratings: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Predict each requested, unrated pair as the user's mean rating, weighted by co-occurrence.

    If the user has rated none of the movie's neighbours, the prediction falls back to
    ``movie_mean``, then ``overall_mean``. Both are returned, and ``basis`` records the source used.
    """
    rating_counts = materialize(count_ratings(ratings))
    targets = materialize(unrated_pairs(requested_pairs, rating_counts))
    rating = F.col("rating")
    copies = F.col("copies")
    n = F.col("n")
    mean = F.sum(rating * copies) / F.sum(copies)
    weighted_mean = (F.sum(rating * n * copies) / F.sum(n * copies)).alias(
        "neighbor_mean"
    )
    neighbor_means = aggregate_over_histories(
        targets, rating_counts, build_cooccurrence(rating_counts), weighted_mean
    )
    movie_means = broadcast_if_small(
        rating_counts.groupBy("movie_id").agg(mean.alias("movie_mean"))
    )
    basis = (
        F.when(F.isnotnull("neighbor_mean"), "neighbors")
        .when(F.isnotnull("movie_mean"), "movie")
        .otherwise("overall")
    )
    return (
        targets.join(neighbor_means.hint("merge"), USER_MOVIE, "left")
        .join(movie_means, "movie_id", "left")
        .withColumn("overall_mean", rating_counts.select(mean).scalar())
        .select(
            *USER_MOVIE,
            F.coalesce("neighbor_mean", "movie_mean", "overall_mean").alias(
                "predicted"
            ),
            basis.alias("basis"),
            "movie_mean",
            "overall_mean",
        )
    )


def predict_slope_one(ratings: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Predict each requested, unrated pair using weighted Slope One (Lemire and Maclachlan, 2005).

    ``support`` counts the co-ratings behind a prediction. Pairs with no support are omitted.
    """
    deduped_ratings = materialize(highest_ratings(ratings))
    pair_diffs = aggregate_pairs(
        deduped_ratings.groupBy("user_id").agg(basket("rating")),
        F.count("*").alias("n"),
        F.sum(F.col("rating_b") - F.col("rating_a")).alias("rise"),
        diagonal=True,
    )
    rating = F.col("rating")
    n = F.col("n")
    diff_sum = F.col("rise")
    # Differences are summed from the lower to the higher id, so negate them for the reverse pair.
    signed_diff_sum = F.when(F.col("movie_a") < F.col("movie_b"), diff_sum).otherwise(
        -diff_sum
    )
    support = F.sum(F.when(rating.isNotNull(), n))
    return aggregate_over_histories(
        materialize(unrated_pairs(requested_pairs, deduped_ratings)),
        deduped_ratings,
        symmetrize(pair_diffs).withColumn("rise", signed_diff_sum),
        clamp_stars(F.sum(rating * n + diff_sum) / support).alias("predicted"),
        support.alias("support"),
    )


def aggregate_over_histories(
    targets: DataFrame, ratings: DataFrame, matrix: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """For each target, aggregate the user's ratings joined to the target movie's matrix cells.

    As in scoring, cells are joined and aggregated within each user's partition. Each target is
    added to the user's history as a marker row with null values, which flags its group through the
    matrix diagonal. This avoids a cross product of histories and targets. Targets with no rated
    neighbours are omitted.
    """
    histories = ratings.join(
        targets.select("user_id").distinct(), "user_id", "left_semi"
    )
    marker_rows = targets.withColumn("wanted", F.lit(True))
    marked_histories = histories.unionByName(marker_rows, allowMissingColumns=True)
    terms = expand_candidates(materialize(marked_histories), NeighborIndex(matrix))
    is_target = F.bool_or(F.col("wanted") & (F.col("movie_a") == F.col("movie_b")))
    has_rated_neighbor = F.bool_or(F.isnull("wanted"))
    return (
        terms.groupBy(*user_grouping_key(terms), F.col("movie_b").alias("movie_id"))
        .agg(
            (is_target & has_rated_neighbor).alias("needed"),
            F.struct(*agg_exprs).alias("sums"),
        )
        .filter("needed")
        .select(*USER_MOVIE, "sums.*")
    )
