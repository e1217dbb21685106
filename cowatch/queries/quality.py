"""Queries for rating prediction and for evaluating predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.analytics import backtest, evaluation, list_reports, prediction
from cowatch.operators.recommend import Recommender
from cowatch.queries.dataset import Dataset


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the feed's new user-movie pairs using a co-occurrence-weighted mean."""
    dataset = Dataset(spark, data_dir)
    predictions = prediction.predict_neighbor_mean(
        dataset.ratings(), dataset.rate_events()
    )
    return predictions.select("user_id", "movie_id", "predicted", "basis")


def slope_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the feed's new user-movie pairs using weighted Slope One."""
    dataset = Dataset(spark, data_dir)
    return prediction.predict_slope_one(dataset.ratings(), dataset.rate_events())


def evaluate_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE of predictions and two mean baselines on the feed, by history length."""
    dataset = Dataset(spark, data_dir)
    return evaluation.rating_errors(dataset.ratings(), dataset.rate_events())


def evaluate_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rounded, unrounded and popularity rankings on each user's held-out last movie."""
    return evaluation.leave_last_out(Dataset(spark, data_dir).ratings())


def evaluate_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 5 for each user against the movies they later liked."""
    dataset = Dataset(spark, data_dir)
    return evaluation.list_accuracy(
        Recommender.fit(dataset.ratings()), dataset.rate_events()
    )


def tune_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and hits on the feed for 5, 10, 20 and 50 neighbors per movie."""
    dataset = Dataset(spark, data_dir)
    return evaluation.neighbor_count_sweep(dataset.ratings(), dataset.rate_events())


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each movie is recommended, including movies with no exposure."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    return list_reports.compute_exposure(recommender.lists(), recommender.tallies)


def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding each score term to two decimals changes the recommendations."""
    return list_reports.measure_rounding_effect(
        Recommender.fit(Dataset(spark, data_dir).ratings())
    )


def list_novelty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the novelty and intra-list diversity of each user's recommendations."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    return list_reports.novelty_and_diversity(recommender.lists(), recommender.tallies)


def backtest_matrix_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly hits for a fresh and a year-old matrix, using point-in-time data."""
    return backtest.matrix_age_backtest(Dataset(spark, data_dir).ratings())
