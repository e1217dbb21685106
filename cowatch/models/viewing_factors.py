"""Implicit-feedback ALS that ignores rating values (Hu, Koren and Volinsky, 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.models.als import VALUES_PER_BLOCK, FactorProblem, Objective
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.broadcast import broadcast_if_small

RANK = 24
ITERATIONS = 8
REGULARIZATION = 1.5
# Additional weight of an observed user-movie pair over an unobserved one.
CONFIDENCE = 20.0


def fit_implicit_factors(
    ratings: DataFrame, rank: int = RANK, values_per_block: int = VALUES_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Learn the ``factors`` of every user and every movie."""
    problem = FactorProblem(_to_implicit_feedback(ratings), values_per_block)
    return problem.fit(Objective(rank, REGULARIZATION, CONFIDENCE), ITERATIONS)


def fold_in(interactions: DataFrame, movies: DataFrame) -> DataFrame:
    """Solve for user ``factors`` from their interactions, with the movie factors fixed.

    Users who have not interacted with any known movie are omitted.
    """
    rank = movies.agg(F.max(F.size("factors"))).first()[0] or RANK
    matched_interactions = interactions.join(
        broadcast_if_small(movies.select("movie_id")), "movie_id", "left_semi"
    )
    objective = Objective(rank, REGULARIZATION, CONFIDENCE)
    return FactorProblem(_to_implicit_feedback(matched_interactions)).solve_users(
        movies, objective
    )


def _to_implicit_feedback(interactions: DataFrame) -> DataFrame:
    return interactions.select(*USER_MOVIE).distinct().withColumn("value", F.lit(1.0))
