"""Biased matrix factorization of ratings: global mean + user and movie biases + dot product."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.analytics.evaluation import hide_last_movies
from cowatch.functions.fields import clamp_stars
from cowatch.functions.vectors import fixed_size_dot, weighted_sum
from cowatch.models.als import FactorProblem, Objective
from cowatch.models.baselines import fit_baselines
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.workspace import materialize

DAMPING = {"user": 3, "movie": 5}
BIAS_ITERATIONS = 3
FACTOR_ITERATIONS = 6
RANK = 8
REGULARIZATION = 0.15


@dataclass(frozen=True)
class StarModel:
    """``users`` and ``movies`` hold the ``n_ratings``, ``bias`` and ``factors`` of each id."""

    mean: float
    rank: int
    regularization: float
    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a new directory. Settings are written last as a completion marker."""
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")
        settings = (
            F.lit(getattr(self, s)).alias(s) for s in ("mean", "rank", "regularization")
        )
        one_row = self.users.sparkSession.range(1, numPartitions=1)
        one_row.select(*settings).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StarModel":
        """Load a saved model."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        users = spark.read.parquet(f"{path}/users")
        movies = spark.read.parquet(f"{path}/movies")
        return cls(**settings, users=users, movies=movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` rating. Unknown users and movies get zero bias and factors."""
        predicted = clamp_stars(self._estimate()).alias("predicted")
        return self._with_parameters(pairs).select(*pairs.columns, predicted)

    def predict_by_parts(self, pairs: DataFrame, ranks: Sequence[int]) -> DataFrame:
        """Add a ``predicted_<i>`` rating for each consecutive factor slice, sized by ``ranks``."""
        user, movie = F.col("user"), F.col("movie")

        def predict_slice(start: int, rank: int) -> Column:
            terms = (
                user.factors[i] * movie.factors[i] for i in range(start, start + rank)
            )
            return clamp_stars(self.mean + user.bias + movie.bias + sum(terms))

        estimates = map(predict_slice, accumulate(ranks, initial=0), ranks)
        prediction_cols = (
            estimate.alias(f"predicted_{i}") for i, estimate in enumerate(estimates)
        )
        # Join users first to avoid shuffling the wide factor arrays of the broadcast movies.
        with_params = self._attach(self._attach(pairs, "user"), "movie")
        return with_params.select(*pairs.columns, *prediction_cols)

    def learn_from(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return incrementally updated rows for only the users and movies with new ``ratings``.

        Each takes one damped least-squares step on its new residuals. The step shrinks as its
        previous rating count grows, so historical ratings do not need to be read again.
        """
        error = F.col("rating") - self._estimate()
        errors = materialize(self._with_parameters(ratings).withColumn("error", error))
        return self._step(errors, "user", "movie"), self._step(errors, "movie", "user")

    def _step(self, errors: DataFrame, entity: str, fixed_entity: str) -> DataFrame:
        fixed_factors = f"{fixed_entity}.factors"
        sums = errors.groupBy(f"{entity}_id").agg(
            F.count("*").alias("new"),
            F.sum("error").alias("error"),
            weighted_sum(fixed_factors, "error", self.rank).alias("gradient"),
            F.sum(fixed_size_dot(fixed_factors, fixed_factors, self.rank)).alias(
                "curvature"
            ),
        )
        previous = F.col(entity)
        new_count = F.col("new")
        curvature = F.col("curvature")
        total_count = previous.n_ratings + new_count
        # Assume earlier ratings have the new ones' mean curvature, spread evenly over dimensions.
        damping = self.regularization * total_count + previous.n_ratings * curvature / (
            new_count * self.rank
        )
        with_step_size = self._attach(sums, entity).withColumn(
            "pace", 1 / (damping + curvature)
        )
        updated_factors_sql = ", ".join(
            f"`{entity}`.factors[{i}] + gradient[{i}] * pace" for i in range(self.rank)
        )
        return with_step_size.select(
            f"{entity}_id",
            total_count.alias("n_ratings"),
            (previous.bias + F.col("error") / (total_count + DAMPING[entity])).alias(
                "bias"
            ),
            F.expr(f"array({updated_factors_sql})").alias("factors"),
        )

    @cached_property
    def _measured_movies(self) -> DataFrame:
        return broadcast_if_small(self.movies)

    def _estimate(self) -> Column:
        dot_product = fixed_size_dot("`user`.factors", "movie.factors", self.rank)
        return self.mean + F.col("user").bias + F.col("movie").bias + dot_product

    def _with_parameters(self, pairs: DataFrame) -> DataFrame:
        return self._attach(self._attach(pairs, "movie"), "user")

    def _attach(self, df: DataFrame, entity: str) -> DataFrame:
        """Left-join the ``user`` or ``movie`` parameters as a struct column of that name."""
        table = self.users if entity == "user" else self._measured_movies
        params = table.select(
            f"{entity}_id", F.struct("n_ratings", "bias", "factors").alias(entity)
        )
        defaults = F.struct(
            F.lit(0).alias("n_ratings"),
            F.lit(0.0).alias("bias"),
            F.array_repeat(F.lit(0.0), self.rank).alias("factors"),
        )
        return df.join(params, f"{entity}_id", "left").withColumn(
            entity, F.coalesce(entity, defaults)
        )


class ExplicitFactorTrainer:
    """Fits the baseline biases once, then fits factors of any rank to the residuals."""

    def __init__(self, ratings: DataFrame):
        self._baselines = fit_baselines(
            ratings, DAMPING["movie"], DAMPING["user"], BIAS_ITERATIONS
        )
        mean, users, movies = self._baselines
        residual = F.col("rating") - mean - F.col("user_bias") - F.col("movie_bias")
        movie_biases = broadcast_if_small(
            movies.selectExpr("movie_id", "bias AS movie_bias")
        )
        self._problem = FactorProblem(
            ratings.groupBy(*USER_MOVIE)
            .agg(F.avg("rating").alias("rating"))
            .join(movie_biases, "movie_id")
            .join(users.select("user_id", F.col("bias").alias("user_bias")), "user_id")
            .select(*USER_MOVIE, residual.alias("value"))
        )

    def fit(
        self, rank: int = RANK, regularization: float = REGULARIZATION
    ) -> StarModel:
        """Fit a model with ``rank`` latent factors."""
        return self.fit_together([Objective(rank, regularization)])

    def fit_together(self, objectives: Sequence[Objective]) -> StarModel:
        """Fit all objectives in the same passes and concatenate their factors into one model."""
        mean, users, movies = self._baselines
        user_factors, movie_factors = self._problem.fit_together(
            objectives, FACTOR_ITERATIONS
        )
        return StarModel(
            mean,
            sum(objective.rank for objective in objectives),
            objectives[0].regularization,
            users.join(user_factors, "user_id"),
            movies.join(movie_factors, "movie_id"),
        )


def search_hyperparameters(
    ratings: DataFrame,
    ranks: Sequence[int] = (4, 12),
    regularizations: Sequence[float] = (0.05, 0.15, 0.45),
) -> DataFrame:
    """Run a grid search, evaluating each combination on every user's held-out last movie.

    ``best`` marks the lowest ``rmse``, breaking ties by lower rank, then higher regularization.
    """
    train_ratings, holdout_pairs = hide_last_movies(ratings)
    holdout_ratings = materialize(ratings.join(holdout_pairs, USER_MOVIE, "left_semi"))
    objectives = [Objective(*params) for params in product(ranks, regularizations)]
    model = ExplicitFactorTrainer(train_ratings).fit_together(objectives)
    predictions = model.predict_by_parts(
        holdout_ratings, [objective.rank for objective in objectives]
    )

    def build_trial_metrics(index: int, objective: Objective) -> Column:
        error = F.col(f"predicted_{index}") - F.col("rating")
        return F.struct(
            F.lit(objective.rank).alias("rank"),
            F.lit(objective.regularization).alias("regularization"),
            F.count("*").alias("cases"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    results = F.array(
        *(build_trial_metrics(*trial) for trial in enumerate(objectives))
    ).alias("results")
    trials = materialize(predictions.agg(results).select(F.inline("results")))
    sort_key = F.struct("rmse", "rank", -F.col("regularization"))
    return trials.withColumn(
        "best", sort_key == trials.select(F.min(sort_key)).scalar()
    )
