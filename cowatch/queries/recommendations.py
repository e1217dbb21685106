"""Queries for the co-occurrence model of the ratings table and its recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs import end_to_end
from cowatch.operators import matrix, recommend, variants
from cowatch.operators.audiences import audience_overlaps, collect_movie_sets
from cowatch.operators.ranking import attach_titles, top_n
from cowatch.operators.ranking import collect_recommendation_lists as collect_lists
from cowatch.operators.ratings import count_ratings
from cowatch.operators.recommend import Recommender
from cowatch.plans.workspace import materialize, scratch_path
from cowatch.queries.dataset import Dataset


def movie_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence matrix as one full adjacency list per movie."""
    return matrix.movie_neighbors(
        matrix.build_cooccurrence(count_ratings(Dataset(spark, data_dir).ratings()))
    )


def movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's total co-occurrence (used to normalize scores) and diagonal entry."""
    return matrix.movie_totals_from_counts(
        count_ratings(Dataset(spark, data_dir).ratings())
    )


def normalized_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model and return each cell with its candidate's total and normalized weight."""
    output_path = scratch_path(spark, "model")
    end_to_end.publish_model(
        spark, Dataset(spark, data_dir).path("ratings"), output_path
    )
    return spark.read.parquet(output_path)


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five unseen movies, with titles."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "recommendations")
    titles_path = dataset.text_folder("title_lines")
    end_to_end.recommend_from_table(
        spark, dataset.path("ratings"), titles_path, output_path
    )
    return spark.read.parquet(output_path)


def recommend_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies without rounding score terms, so small terms count."""
    return Recommender.fit(Dataset(spark, data_dir).ratings()).lists(round_terms=False)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's contribution to the user's top recommendation."""
    ratings = Dataset(spark, data_dir).ratings()
    return recommend.explain(Recommender.fit(ratings), ratings)


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one list per user, with titles: the top three, or all candidates if five or fewer."""
    dataset = Dataset(spark, data_dir)
    top_candidates = top_n(
        Recommender.fit(dataset.ratings()).candidates(), n=3, keep_all_up_to=5
    )
    with_titles = attach_titles(top_candidates, dataset.titles())
    return collect_lists(
        with_titles, "movie_id", "title", "score", per_user=("candidates",)
    )


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of top recommendations for each request, with titles."""
    dataset = Dataset(spark, data_dir)
    responses = recommend.serve_requests(
        Recommender.fit(dataset.ratings()), dataset.table("list_requests")
    )
    recommendations = responses.select("request_id", "user_id", F.inline("movies"))
    with_titles = attach_titles(recommendations, dataset.titles())
    return with_titles.select(
        "request_id", "rank", "user_id", "movie_id", "title", "score"
    )


def best_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring users to recommend each movie to."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    return recommend.best_audiences(recommender, users_per_movie=100)


def recommend_pruned_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies from a model pruned to 20 weights per movie."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    return recommender.pruned(neighbors_per_movie=20).lists(round_terms=False)


def recommend_recent_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies, limiting every history to its 20 most recent movies."""
    return variants.recommend_from_recent_ratings(Dataset(spark, data_dir).ratings())


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five movies per rater or requester: personalized first, then popular fallbacks."""
    dataset = Dataset(spark, data_dir)
    recommender = Recommender.fit(dataset.ratings())
    personalized = recommender.lists().filter(F.col("score") > 0)
    return variants.fill_with_popular(
        personalized, recommender.tallies, dataset.table("list_requests")
    )


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies by a three-step walk over each movie's top ten edges."""
    rating_counts = materialize(count_ratings(Dataset(spark, data_dir).ratings()))
    return variants.recommend_by_random_walk(
        rating_counts,
        matrix.top_links_per_movie(matrix.build_cooccurrence(rating_counts)),
    )


def diversified_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five of each user's top 20 movies, penalizing audience overlap for diversity."""
    recommender = Recommender.fit(Dataset(spark, data_dir).ratings())
    overlaps = audience_overlaps(materialize(collect_movie_sets(recommender.tallies)))
    return variants.diversify(recommender.lists(20), overlaps)
