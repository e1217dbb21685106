"""Jobs that train and save models from a ratings table, and jobs that serve saved models."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs.inputs import read_valid_ratings
from cowatch.models import star_factors, viewing_factors
from cowatch.models.embeddings import fit_cooccurrence_embeddings
from cowatch.models.likes import LikeModel
from cowatch.models.retrieval import top_n_by_factors
from cowatch.models.segments import (
    assign_segments,
    distances_to_centroids,
    compute_centroids,
)
from cowatch.operators.audiences import collect_movie_sets, viewings
from cowatch.operators.histories import explode_histories
from cowatch.operators.ranking import LIST_SIZE
from cowatch.plans.workspace import materialize
from cowatch.sources.folders import require_absent
from cowatch.sources.history_files import read_histories
from cowatch.sources.lines import quarantine


def train_star_model(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    rank: int = star_factors.RANK,
    regularization: float = star_factors.REGULARIZATION,
) -> None:
    """Fit and save the biases and latent factors that predict star ratings."""
    require_absent(spark, model_path)
    trainer = star_factors.ExplicitFactorTrainer(
        read_valid_ratings(spark, ratings_path)
    )
    trainer.fit(rank, regularization).save(model_path)


def tune_star_model(spark: SparkSession, ratings_path: str, model_path: str) -> None:
    """Tune the star model's rank and regularization, and save the best model and all ``trials``.

    The saved model is refit on all ratings, including the holdout set.
    """
    require_absent(spark, model_path)
    trials = star_factors.search_hyperparameters(
        read_valid_ratings(spark, ratings_path)
    )
    best_trial = trials.filter("best").first()
    train_star_model(
        spark,
        ratings_path,
        model_path,
        best_trial["rank"],
        best_trial["regularization"],
    )
    trials.write.parquet(f"{model_path}/trials")


def train_like_model(spark: SparkSession, ratings_path: str, model_path: str) -> None:
    """Train and save a model that predicts the probability of a user liking a movie."""
    require_absent(spark, model_path)
    LikeModel.fit(read_valid_ratings(spark, ratings_path)).save(model_path)


def train_viewing_factors(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    rank: int = viewing_factors.RANK,
) -> None:
    """Fit latent factors on implicit feedback and save them under ``users`` and ``movies``."""
    require_absent(spark, model_path)
    ratings = read_valid_ratings(spark, ratings_path)
    user_factors, movie_factors = viewing_factors.fit_implicit_factors(ratings, rank)
    user_factors.write.parquet(f"{model_path}/users")
    movie_factors.write.parquet(f"{model_path}/movies")


def recommend_by_factors(
    spark: SparkSession,
    model_path: str,
    ratings_path: str,
    output_path: str,
    n: int = LIST_SIZE,
) -> None:
    """Write the top ``n`` unrated movies for every user in the saved viewing factors."""
    require_absent(spark, output_path)
    user_factors, movie_factors = _read_factors(spark, model_path)
    seen = collect_movie_sets(read_valid_ratings(spark, ratings_path))
    top_n_by_factors(user_factors, movie_factors, seen, n).write.parquet(output_path)


def recommend_to_new_users(
    spark: SparkSession,
    model_path: str,
    histories_path: str,
    output_path: str,
    n: int = LIST_SIZE,
) -> None:
    """Write recommendations for users who have a history but no saved viewing factors."""
    require_absent(spark, output_path)
    user_factors, movie_factors = _read_factors(spark, model_path)
    histories = read_histories(spark, histories_path)
    quarantine(histories.rejected, output_path)
    movie_sets = collect_movie_sets(explode_histories(histories.accepted))
    seen = materialize(movie_sets.join(user_factors, "user_id", "left_anti"))
    new_user_factors = viewing_factors.fold_in(viewings(seen), movie_factors)
    top_n_by_factors(new_user_factors, movie_factors, seen, n).write.parquet(
        output_path
    )


def publish_movie_vectors(
    spark: SparkSession, ratings_path: str, output_path: str, size: int = 16
) -> None:
    """Write low-dimensional movie embeddings in which co-watched movies are close together."""
    require_absent(spark, output_path)
    fit_cooccurrence_embeddings(
        read_valid_ratings(spark, ratings_path), size
    ).write.parquet(output_path)


def publish_segments(
    spark: SparkSession, ratings_path: str, output_path: str, segments: int = 20
) -> None:
    """Cluster users by viewing history and write the ``centres`` and ``users`` tables."""
    require_absent(spark, output_path)
    assignments = assign_segments(read_valid_ratings(spark, ratings_path), segments)
    compute_centroids(assignments).write.parquet(f"{output_path}/centres")
    centroids = spark.read.parquet(f"{output_path}/centres")
    distances_to_centroids(assignments, centroids).write.parquet(f"{output_path}/users")


def _read_factors(spark: SparkSession, model_path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{model_path}/users"), spark.read.parquet(
        f"{model_path}/movies"
    )
