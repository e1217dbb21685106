"""Test queries on two small synthetic datasets against hand-calculated expected results."""

from datetime import date
from math import log, log2

import pytest

from cowatch.models.baselines import fit_baselines
from cowatch.operators.matrix import top_links_per_movie
from cowatch.operators.recommend import Recommender
from cowatch.operators.scoring import add_contributions, round_contributions
from cowatch.operators.variants import (
    recommend_by_random_walk,
    recommend_from_recent_ratings,
)
from cowatch.queries.dataset import Dataset
from cowatch.queries.registry import all_queries
from tests.datasets import DAY, START, event, write_dataset
from tests.support import make_df, rows
from tests.test_recommender import RATINGS_BY_USER, flatten_to_triples

pytestmark = pytest.mark.slow

GLOBAL_MEAN_RATING = 43 / 13

# Query name -> (filter condition, space-separated columns, expected rows).
SIX_USER_CASES = {
    "movie_neighbor_lists": ("movie_id = 10", "degree neighbors.n", [(3, [2, 2, 1])]),
    "normalized_matrix": (
        "movie_b = 10",
        "movie_a weight",
        [(10, 0.4), (20, 0.4), (30, 0.2)],
    ),
    "explain_recommendations": (
        "user_id = 1",
        "movie_id via_movie_id term cents",
        [(40, 20, 3 * 1 / 7, 43), (40, 30, 4 * 2 / 7, 114)],
    ),
    "answer_list_requests": (
        "true",
        "request_id rank movie_id",
        [(1, 1, 50), (1, 2, 20), (2, 1, 20), (2, 2, 30)],
    ),
    "best_audiences": (
        "movie_id = 30",
        "rank user_id score",
        [(1, 2, 1), (2, 6, 1), (3, 5, 0.38)],
    ),
    "diversified_recommendations": (
        "rank = 3",
        "user_id movie_id gain",
        [(4, 10, 0.4 * 0.5)],
    ),
    "approx_score_quantiles": (
        "movie_id = 20",
        "candidates p50 p90",
        [(3, 0.75, 1.12)],
    ),
    "predict_ratings": (
        "true",
        "movie_id predicted basis",
        [
            (20, (2 * 2 + 5 * 1) / 3, "neighbors"),
            (50, 2, "movie"),
            (60, GLOBAL_MEAN_RATING, "overall"),
        ],
    ),
    "slope_one_predictions": (
        "true",
        "movie_id predicted support",
        [(20, (2 * (2 + 1.5) + 1 * (5 + 2)) / 3, 3)],
    ),
    "evaluate_rating_error": (
        "band = 2",
        "method cases rmse",
        [
            ("movie_mean", 1, 5 - 10 / 3),
            ("neighbors", 1, 2),
            ("overall_mean", 1, 5 - GLOBAL_MEAN_RATING),
        ],
    ),
    "evaluate_leave_last_out": (
        "k = 5",
        "method hits mrr",
        [
            ("popular", 4, (2 + 1 / 2 + 1 / 3) / 5),
            ("rounded", 2, 2 / 5),
            ("unrounded", 2, 2 / 5),
        ],
    ),
    "evaluate_on_feed": (
        "user_id = 4",
        "hits precision_at_5 recall_at_5 ndcg_at_5",
        [(1, 0.2, 1, 1 / log2(3))],
    ),
    "tune_neighbor_count": ("best", "k cells users listed hits", [(5, 12, 2, 5, 1)]),
    "recommendation_exposure": (
        "lists = 3",
        "movie_id first_places cumulative_share",
        [(20, 1, 3 / 12), (30, 2, 6 / 12)],
    ),
    "rounding_loss": (
        "band = 2",
        "users same_order entries shared_entries",
        [(5, 5, 10, 10)],
    ),
    "list_novelty_diversity": (
        "user_id = 5",
        "entries novelty diversity",
        [(2, log2(6 / 3), 0.5)],
    ),
    "audit_ratings": (
        "month IS NULL",
        "n_rows null_users out_of_range usable exact_copies",
        [(3, 2, 1, 0, 1)],
    ),
    "audit_catalog": (
        "title = 'Amber'",
        "movie_id namesakes raters status",
        [(10, 1, 3, "linked"), (70, 1, 0, "unrated")],
    ),
    "history_length_profile": (
        "true",
        "band users pairs terms",
        [(1, 1, 0, 3), (2, 5, 30, 44)],
    ),
    "movie_rating_summary": (
        "movie_id = 10",
        "stars mean_rating damped_mean",
        [([0, 0, 1, 1, 1], 4, (12 + 25 * GLOBAL_MEAN_RATING) / 28)],
    ),
    "seen_together": (
        "movie_id = 20",
        "rank neighbor_id n",
        [(1, 10, 2), (2, 30, 2), (3, 40, 1)],
    ),
    # Movie 30 has only one rater in common with movie 10, and a pair requires at least two.
    "jaccard_similar_movies": (
        "movie_id = 10",
        "neighbor_id common jaccard",
        [(20, 2, 2 / 4)],
    ),
    "decayed_cooccurrence": (
        "movie_a = 50",
        "movie_b weight",
        [(40, 0.5 ** (1 / 365)), (50, 1)],
    ),
    "rated_next": ("movie_id = 20", "next_id users", [(30, 2)]),
}
TWO_CLUSTER_CASES = {
    "significant_movie_pairs": (
        "movie_a = 6",
        "common lift llr",
        [(12, 2, 48 * log(2))],
    ),
    "frequent_movie_sets": (
        "movies[0] >= 4",
        "movies users",
        [([4, 5], 12), ([6, 7], 12)],
    ),
    "movie_association_rules": (
        "consequent = 7",
        "antecedent confidence lift",
        [([6], 1, 2)],
    ),
    "rating_similar_movies": (
        "movie_id = 1",
        "neighbor_id common similarity",
        [(2, 12, 1)],
    ),
    "movie_components": ("movie_id = 7", "component movies users", [(6, 2, 12)]),
    "movie_page_rank": (
        "movie_id IN (1, 7)",
        "in_links page_rank",
        [(1, 1 / 7), (4, 1 / 7)],
    ),
    "movie_communities": ("movie_id IN (5, 7)", "community movies", [(1, 5), (6, 2)]),
    "dense_rating_core": (
        "user_id IN (0, 12)",
        "movie_id",
        [(1,), (2,), (3,), (4,), (5,)],
    ),
}


@pytest.fixture(scope="module")
def six_users(tmp_path_factory):
    """Write a six-user dataset whose rating dates advance by one day per successive movie ID."""
    ratings = [
        (*rating, date(2023, 1, rating[1] // 10))
        for rating in flatten_to_triples(RATINGS_BY_USER)
    ]
    requests = [(1, 4, 2), (2, 5, None), (3, None, 3), (4, 4, 0)]
    return write_dataset(
        tmp_path_factory.mktemp("six_users"),
        ratings=[*ratings, (None, 10, 3, None), (None, 10, 3, None), (1, 10, 9, None)],
        rating_feed=[
            event(1, 4, 20, rating=5.0),
            event(2, 5, 50),
            event(3, 9, 60, rating=1.0),
        ],
        list_requests=[(*request, START) for request in requests],
        title_lines=[(1, "10,Amber"), (2, "70,Amber")],
    )


@pytest.fixture(scope="module")
def two_clubs(tmp_path_factory):
    """Write a two-cluster dataset: 12 users rate movies 1-5 identically, and 12 others movies 6-7."""
    cluster_ratings = [{1: 5, 2: 5, 3: 3, 4: 1, 5: 1}, {6: 4, 7: 4}]
    ratings = [
        (user, *rating, DAY)
        for user in range(24)
        for rating in cluster_ratings[user // 12].items()
    ]
    return write_dataset(tmp_path_factory.mktemp("two_clubs"), ratings=ratings)


@pytest.fixture(scope="module")
def ratings(spark, six_users):
    return Dataset(spark, six_users).ratings()


def assert_filtered_rows_match(result_df, condition, columns, expected):
    expected_approx = [tuple(pytest.approx(value) for value in row) for row in expected]
    assert rows(result_df.filter(condition), *columns.split()) == expected_approx


@pytest.mark.parametrize("name", SIX_USER_CASES)
def test_query_matches_expected_on_six_user_dataset(spark, six_users, name):
    assert_filtered_rows_match(
        all_queries()[name](spark, six_users), *SIX_USER_CASES[name]
    )


@pytest.mark.parametrize("name", TWO_CLUSTER_CASES)
def test_query_matches_expected_on_two_cluster_dataset(spark, two_clubs, name):
    assert_filtered_rows_match(
        all_queries()[name](spark, two_clubs), *TWO_CLUSTER_CASES[name]
    )


def test_contribution_is_weighted_rating_rounded_to_cents(spark):
    cell_df = make_df(spark, "rating double, n long, total long", [(3.0, 10, 121)])
    assert_filtered_rows_match(
        round_contributions(add_contributions(cell_df)),
        "true",
        "term cents",
        [(30 / 121, 25)],
    )


def test_pruned_model_uses_only_top_neighbor_per_movie(ratings):
    recommendations_df = Recommender.fit(ratings).pruned(1).lists(round_terms=False)
    assert_filtered_rows_match(
        recommendations_df, "user_id = 4", "movie_id score", [(50, 5 * 1 / 2)]
    )


def test_older_rated_movie_is_excluded_from_scoring_and_recommendations(ratings):
    recommendations_df = recommend_from_recent_ratings(ratings, movies_per_user=2)
    assert_filtered_rows_match(
        recommendations_df, "user_id = 1", "movie_id score", [(40, round(4 * 2 / 6, 2))]
    )


def test_one_step_random_walk_scores_are_proportional_to_cooccurrence(ratings):
    recommender = Recommender.fit(ratings)
    recommendations_df = recommend_by_random_walk(
        recommender.tallies, top_links_per_movie(recommender.model.cells()), steps=1
    )
    assert_filtered_rows_match(
        recommendations_df,
        "user_id = 5",
        "movie_id score",
        [(20, 0.85 * 2 / 3), (30, 0.85 / 3)],
    )


def test_one_baseline_iteration_fits_regularized_movie_then_user_biases(ratings):
    global_mean, user_biases_df, movie_biases_df = fit_baselines(ratings, iterations=1)
    expected_movie_bias = (12 - 3 * GLOBAL_MEAN_RATING) / (3 + 25)
    assert global_mean == pytest.approx(GLOBAL_MEAN_RATING)
    assert_filtered_rows_match(
        movie_biases_df, "movie_id = 10", "bias", [(expected_movie_bias,)]
    )
    assert_filtered_rows_match(
        user_biases_df,
        "user_id = 5",
        "bias",
        [((3 - GLOBAL_MEAN_RATING - expected_movie_bias) / (1 + 10),)],
    )
