"""Approximate queries that may accept a bounded error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.analytics import estimates, similar_users
from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.recommend import Recommender
from cowatch.operators.variants import recommend_from_shortlists
from cowatch.plans.workspace import materialize
from cowatch.queries.dataset import Dataset


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie and year, with subtotals for each and a grand total."""
    return estimates.estimate_audience_sizes_by_year(Dataset(spark, data_dir).ratings())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's p50, p90 and p99 score across users who have not rated it."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    return estimates.score_percentiles(recommender.candidates())


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movie pairs that account for at least 1 in 5,000 co-occurrences."""
    return estimates.find_heavy_hitter_pairs(Dataset(spark, data_dir).ratings())


def approx_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs whose audiences have a cosine similarity of at least 0.4."""
    return estimates.find_cosine_similar_pairs(Dataset(spark, data_dir).ratings())


def approx_lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with at least 20 movies each and a Jaccard similarity of at least 0.9."""
    return similar_users.find_lookalike_accounts(Dataset(spark, data_dir).ratings())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per user, among users with at least ten movies."""
    movie_sets = collect_movie_sets(Dataset(spark, data_dir).ratings())
    return similar_users.find_nearest_users(
        materialize(movie_sets.filter(F.size("movies") >= 10))
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five from a shortlist, with exact unrounded scores."""
    return recommend_from_shortlists(Dataset(spark, data_dir).ratings())


def user_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user with user-based collaborative filtering."""
    return similar_users.recommend_user_based(Dataset(spark, data_dir).ratings())
