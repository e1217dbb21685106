"""Queries for data quality audits, movie statistics and relationships between movies."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.analytics import audits, graphs, patterns, similarity
from cowatch.operators import matrix
from cowatch.operators.ranking import attach_titles
from cowatch.operators.ratings import count_ratings
from cowatch.queries.dataset import Dataset


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate rows in the ratings table by month."""
    return audits.monthly_quality(Dataset(spark, data_dir).table("ratings"))


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each movie is recommendable and whether its title is missing or duplicated."""
    dataset = Dataset(spark, data_dir)
    return audits.get_catalog_status(dataset.ratings(), dataset.titles())


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts and workload by rating history length."""
    return audits.workload_by_history_length(Dataset(spark, data_dir).ratings())


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's counts, rating histogram, raw and damped means, and rating date range."""
    dataset = Dataset(spark, data_dir)
    return audits.summarize_movies(dataset.ratings(), dataset.titles())


def seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten neighbors by co-occurrence count, with their titles."""
    dataset = Dataset(spark, data_dir)
    links = matrix.top_links_per_movie(
        matrix.build_cooccurrence(count_ratings(dataset.ratings()))
    )
    return similarity.as_neighbors(
        attach_titles(links, dataset.titles(), on="movie_b"), "title", "n"
    )


def jaccard_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten neighbors by Jaccard similarity of their audiences."""
    return similarity.find_nearest_by_jaccard(Dataset(spark, data_dir).ratings())


def rating_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten neighbors by adjusted cosine similarity of their ratings."""
    return similarity.find_nearest_by_adjusted_cosine(
        Dataset(spark, data_dir).ratings()
    )


def significant_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs that co-occur significantly more often than expected by chance."""
    return similarity.find_significant_pairs(Dataset(spark, data_dir).ratings())


def decayed_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time-decayed co-occurrence matrix, giving each rating a one-year half-life."""
    return matrix.decayed_cooccurrence(Dataset(spark, data_dir).ratings())


def movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over liked movies, with one or two movies in the antecedent."""
    return patterns.mine_association_rules(Dataset(spark, data_dir).ratings())


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent movie itemsets supported by at least ten users and 0.5% of all users."""
    return patterns.mine_frequent_itemsets(Dataset(spark, data_dir).ratings())


def rated_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the five movies its raters most often rate next."""
    return patterns.find_next_rated_movies(Dataset(spark, data_dir).ratings())


def movie_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the movie graph; recommendations never cross components."""
    return graphs.find_connected_components(Dataset(spark, data_dir).ratings())


def movie_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph linking each movie to its top co-occurring movies."""
    cooccurrence = matrix.build_cooccurrence(
        count_ratings(Dataset(spark, data_dir).ratings())
    )
    return graphs.page_rank(matrix.top_links_per_movie(cooccurrence))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies in the co-occurrence graph."""
    return graphs.detect_communities(
        matrix.build_cooccurrence(count_ratings(Dataset(spark, data_dir).ratings()))
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the ratings: at least five movies per user and five users per movie."""
    return graphs.filter_to_k_core(Dataset(spark, data_dir).ratings())
