"""Predict the probability that a user will rate a movie four stars or higher."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import LIKE_STARS
from cowatch.models.classifier import fit_classifier, probability
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.broadcast import join_strategy
from cowatch.plans.partitioning import tasks_for
from cowatch.plans.workspace import materialize

DAMPING = 4
ENTITY_TYPES = ("user", "movie")
# Rating signals that are centred on their global mean, then summed per user and per movie.
SIGNALS = ("stars", "likes")


@dataclass(frozen=True)
class LikeModel:
    """A classifier whose features are user and movie deviations from the global means."""

    classifier: PipelineModel
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "LikeModel":
        """Train the classifier on leave-one-out features.

        Each user-movie pair's own ratings are excluded from its features. Otherwise they would
        leak the label and make the model overconfident on unseen pairs.
        """
        labelled_ratings = ratings.withColumn("label", F.col("rating") >= LIKE_STARS)
        signals = {"stars": F.col("rating"), "likes": F.col("label").cast("double")}
        means = labelled_ratings.agg(
            *(F.zeroifnull(F.avg(signals[name])) for name in SIGNALS)
        ).first()
        deviations = {
            name: signals[name] - mean
            for name, mean in zip(SIGNALS, means, strict=True)
        }
        sums = [F.sum(name).alias(name) for name in ("count", *SIGNALS)]
        num_partitions = tasks_for(ratings.sparkSession, ratings.count())

        def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
            """Scale partitions with the rating count to bound per-task aggregations and sorts."""
            return df.repartition(num_partitions, *keys)

        labelled_ratings = repartition_by(labelled_ratings, *USER_MOVIE)
        pairs = materialize(
            labelled_ratings.withColumns({"count": F.lit(1), **deviations})
            .groupBy(*USER_MOVIE)
            .agg(*sums)
        )
        pairs_by_user = repartition_by(pairs, "user_id")
        users, movies = (
            materialize(
                source.groupBy(f"{entity}_id").agg(F.struct(*sums).alias(entity))
            )
            for entity, source in zip(ENTITY_TYPES, (pairs_by_user, pairs), strict=True)
        )
        pair_sums = {name: F.col(name) for name in ("count", *SIGNALS)}
        features = _build_features(without=pair_sums)
        with_movies = pairs.join(movies.hint(join_strategy(movies)), "movie_id")
        with_users = repartition_by(with_movies, "user_id").join(
            repartition_by(users, "user_id").hint("merge"), "user_id"
        )
        pair_features = repartition_by(
            with_users.withColumns(features), *USER_MOVIE
        ).hint("merge")
        return cls(
            fit_classifier(
                labelled_ratings.join(pair_features, USER_MOVIE), list(features)
            ),
            users,
            movies,
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikeModel":
        """Load a saved model."""
        users = spark.read.parquet(f"{path}/users")
        movies = spark.read.parquet(f"{path}/movies")
        return cls(PipelineModel.load(f"{path}/classifier"), users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` of a like. Unknown users and movies use the global means."""
        return (
            pairs.join(self.movies.hint(join_strategy(self.movies)), "movie_id", "left")
            .join(self.users, "user_id", "left")
            .withColumns(_build_features(without={}))
            .select(*pairs.columns, probability(self.classifier).alias("probability"))
        )


def _build_features(without: dict[str, Column]) -> dict[str, Column]:
    """Build each signal's damped user and movie means, excluding the sums in ``without``."""

    def get_adjusted_sum(entity: str, name: str) -> Column:
        return F.zeroifnull(F.col(entity)[name]) - without.get(name, 0)

    return {
        f"{entity}_{signal}": get_adjusted_sum(entity, signal)
        / (get_adjusted_sum(entity, "count") + DAMPING)
        for entity in ENTITY_TYPES
        for signal in SIGNALS
    }
