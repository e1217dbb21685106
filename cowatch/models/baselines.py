"""Baseline rating predictors: the global mean plus user and movie biases."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.ratings import count_ratings
from cowatch.plans.broadcast import join_strategy
from cowatch.plans.iteration import iterate
from cowatch.plans.partitioning import cached_by
from cowatch.plans.workspace import materialize


class Baselines(NamedTuple):
    """The mean rating, and the ``n_ratings`` and ``bias`` of every user and every movie."""

    mean: float
    users: DataFrame
    movies: DataFrame


def fit_baselines(
    ratings: DataFrame,
    movie_damping: float = 25,
    user_damping: float = 10,
    iterations: int = 10,
) -> Baselines:
    """Alternately estimate movie and user biases, each as a mean residual damped towards zero.

    The ratings stay partitioned by user. User biases are computed from the movie biases within
    each partition, so an iteration shuffles only per-movie partial sums.
    """
    weight = F.col("copies")
    user_window = Window.partitionBy("user_id")
    with cached_by(count_ratings(ratings), "user_id") as rating_counts:
        mean = (
            rating_counts.agg(F.sum(F.col("rating") * weight) / F.sum(weight)).first()[
                0
            ]
            or 0.0
        )
        residual = (F.col("rating") - mean - F.col("bias")) * weight

        def compute_biases(df: DataFrame, key: str, damping: float) -> DataFrame:
            """Compute the bias per ``key`` from rows that hold the other side's ``bias``."""
            bias = F.sum(residual) / (F.sum(weight) + damping)
            return df.groupBy(key).agg(
                F.sum(weight).alias("n_ratings"), bias.alias("bias")
            )

        def update_movie_biases(movies: DataFrame) -> DataFrame:
            user_bias = F.sum(residual).over(user_window) / (
                F.sum(weight).over(user_window) + user_damping
            )
            with_user_bias = rating_counts.join(movies, "movie_id").withColumn(
                "bias", user_bias
            )
            return compute_biases(with_user_bias, "movie_id", movie_damping)

        initial_biases = compute_biases(
            rating_counts.withColumn("bias", F.lit(0.0)), "movie_id", movie_damping
        )
        movies = iterate(initial_biases, update_movie_biases, iterations - 1)
        with_movie_bias = rating_counts.join(
            movies.hint(join_strategy(movies)), "movie_id"
        )
        return Baselines(
            mean,
            materialize(compute_biases(with_movie_bias, "user_id", user_damping)),
            movies,
        )


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows into one table keyed by ``kind`` and ``id``."""

    def add_entity_type(df: DataFrame, entity: str) -> DataFrame:
        return df.select(F.lit(entity).alias("kind"), "*").withColumnRenamed(
            f"{entity}_id", "id"
        )

    return add_entity_type(users, "user").unionByName(add_entity_type(movies, "movie"))
