"""Tests for each step of the recommender, using hand-computed examples."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cowatch.analytics.prediction import aggregate_over_histories
from cowatch.operators import matrix
from cowatch.operators.histories import seen_movies, build_user_histories
from cowatch.operators.ranking import exclude_seen, split_known_users, top_n
from cowatch.operators.ratings import count_ratings
from cowatch.operators.recommend import Recommender, recommend
from cowatch.operators.scoring import expand_candidates, score_movies
from cowatch.operators.variants import fill_with_popular
from cowatch.plans.broadcast import LIMIT_SETTING
from cowatch.queries.dataset import Dataset
from tests.support import make_df, get_physical_plan, make_ratings_df, rows, settings

RATINGS_BY_USER = {
    1: {10: 5, 20: 3, 30: 4},
    2: {10: 4, 20: 2},
    3: {20: 5, 30: 1, 40: 3},
    4: {30: 2, 40: 5},
    5: {10: 3},
    6: {40: 4, 50: 2},
}
# User 5 has only one rating and contributes no co-occurrences, even on the diagonal.
MATRIX = {
    10: {10: 2, 20: 2, 30: 1},
    20: {10: 2, 20: 3, 30: 2, 40: 1},
    30: {10: 1, 20: 2, 30: 3, 40: 2},
    40: {20: 1, 30: 2, 40: 3, 50: 1},
    50: {40: 1, 50: 1},
}
EXPECTED_SCORES = {
    1: {10: 4.00, 20: 3.37, 30: 2.87, 40: 1.57},
    2: {10: 2.40, 20: 1.75, 30: 1.00, 40: 0.29},
    3: {10: 2.20, 20: 2.51, 30: 2.38, 40: 2.29, 50: 1.50},
    4: {10: 0.40, 20: 1.12, 30: 2.00, 40: 2.71, 50: 2.50},
    5: {10: 1.20, 20: 0.75, 30: 0.38},
    6: {20: 0.50, 30: 1.00, 40: 2.00, 50: 3.00},
}


def flatten_to_triples(nested):
    return [
        (a, b, value) for a, values in nested.items() for b, value in values.items()
    ]


def group_movies_by_user(ranked):
    movies_by_user = {}
    for user, _, movie in rows(ranked, "user_id", "rank", "movie_id"):
        movies_by_user.setdefault(user, []).append(movie)
    return movies_by_user


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, flatten_to_triples(RATINGS_BY_USER))


@pytest.fixture(scope="module")
def recommender(ratings):
    return Recommender.fit(ratings)


def test_cooccurrence_matches_from_ratings_and_histories(ratings):
    assert rows(
        matrix.build_cooccurrence(count_ratings(ratings))
    ) == flatten_to_triples(MATRIX)
    assert rows(
        matrix.build_cooccurrence_from_histories(build_user_histories(ratings))
    ) == flatten_to_triples(MATRIX)


def test_movie_totals_match_from_matrix_and_rating_counts(recommender):
    expected = [(10, 5), (20, 8), (30, 8), (40, 7), (50, 2)]
    assert rows(matrix.movie_totals(recommender.model.cells())) == expected
    assert (
        rows(matrix.movie_totals_from_counts(recommender.tallies), "movie_id", "total")
        == expected
    )


def test_scores_are_sums_of_rounded_terms(recommender):
    assert rows(
        score_movies(recommender.tallies, recommender.model)
    ) == flatten_to_triples(EXPECTED_SCORES)


def test_unrounded_scores_are_normalized_after_summing(recommender):
    assert (4, 20, (2 * 2 + 5 * 1) / 8) in rows(
        recommender.candidates(round_terms=False)
    )


def test_recommendations_exclude_seen_and_keep_untitled_movies(spark, ratings):
    titles = make_df(
        spark, "movie_id long, title string", [(10, "Amber Road"), (20, "Blue")]
    )
    recommendations = recommend(ratings, titles)
    expected = {
        1: [40],
        2: [30, 40],
        3: [10, 50],
        4: [50, 20, 10],
        5: [20, 30],
        6: [30, 20],
    }
    assert group_movies_by_user(recommendations) == expected
    assert rows(recommendations.filter("user_id = 4"), "rank", "title") == [
        (1, None),
        (2, "Blue"),
        (3, "Amber Road"),
    ]


def test_repeated_ratings_are_not_deduplicated(spark):
    fitted = Recommender.fit(
        make_ratings_df(spark, [(1, 10, 5), (1, 10, 3), (2, 10, 4), (2, 20, 2)])
    )
    assert rows(fitted.model.cells(), "n") == [(1,), (1,), (1,), (5,)]
    expected = [(1, 10, 6.67), (1, 20, 4.0), (2, 10, 3.66), (2, 20, 3.0)]
    assert rows(score_movies(fitted.tallies, fitted.model)) == expected


def test_movie_missing_from_matrix_does_not_affect_scores(spark):
    fitted = Recommender.fit(
        make_ratings_df(spark, [(1, 10, 5), (1, 20, 3), (2, 99, 4)])
    )
    assert rows(score_movies(fitted.tallies, fitted.model)) == [
        (1, 10, 4.0),
        (1, 20, 4.0),
    ]
    assert rows(fitted.lists()) == []


@pytest.fixture(scope="module")
def tied_candidates(spark):
    values = [(1, movie, 3) for movie in range(1, 8)] + [
        (2, 1, 5),
        (3, 1, 4),
        (3, 2, 2),
    ]
    return Recommender.fit(make_ratings_df(spark, values)).candidates()


@pytest.mark.parametrize(
    ("cut", "expected"),
    [
        ({"n": 5}, {2: [2, 3, 4, 5, 6], 3: [3, 4, 5, 6, 7]}),
        ({"n": 2}, {2: [2, 3], 3: [3, 4]}),
        ({"n": 2, "keep_all_up_to": 5}, {2: [2, 3], 3: [3, 4, 5, 6, 7]}),
        ({"n": 10}, {2: [2, 3, 4, 5, 6, 7], 3: [3, 4, 5, 6, 7]}),
    ],
)
def test_top_n_breaks_ties_by_lowest_movie_id(tied_candidates, cut, expected):
    assert group_movies_by_user(top_n(tied_candidates, **cut)) == expected


def test_rejects_scores_for_users_without_history(spark, ratings):
    scores = make_df(
        spark,
        "user_id long, movie_id long, score double",
        [(7, 10, 1), (5, 10, 2), (5, 20, 3)],
    )
    seen = seen_movies(build_user_histories(ratings))
    known, rejected = split_known_users(scores, seen)
    unseen = exclude_seen(known, seen)
    assert rows(known) == [(5, 10, 2.0), (5, 20, 3.0)]
    assert (rows(unseen), rows(rejected)) == ([(5, 20, 3.0)], [(7, 10, 1.0)])


def test_popularity_fallback_stops_when_catalog_is_exhausted(
    spark, ratings, recommender
):
    visitors = make_df(spark, "user_id long", [(8,), (8,), (None,), (1,)])
    movies_by_user = group_movies_by_user(
        fill_with_popular(recommender.lists(), ratings, visitors)
    )
    assert movies_by_user[1] == [40, 50]
    assert movies_by_user[8] == [10, 20, 30, 40, 50]
    assert movies_by_user.keys() == {*RATINGS_BY_USER, 8}


def test_cooccurrence_scales_with_distinct_movies_not_rating_count(spark):
    repeated_ratings = spark.range(3_000_000).select(
        F.lit(1).alias("user_id"),
        (F.col("id") % 3).alias("movie_id"),
        F.lit(4.0).alias("rating"),
    )
    assert (
        rows(matrix.build_cooccurrence(count_ratings(repeated_ratings)), "n")
        == [(10**12,)] * 9
    )


def test_cooccurrence_delta_matches_difference_of_full_builds(spark, ratings):
    new_ratings = make_ratings_df(
        spark, [(5, 20, 1), (1, 10, 2), (1, 60, 2), (1, 70, 2), (9, 10, 3)]
    )
    delta = matrix.compute_cooccurrence_delta(
        count_ratings(ratings), count_ratings(new_ratings)
    )
    rebuilt = rows(matrix.build_cooccurrence(count_ratings(ratings.union(new_ratings))))
    differences = [(a, b, n - MATRIX.get(a, {}).get(b, 0)) for a, b, n in rebuilt]
    assert rows(delta) == [cell for cell in differences if cell[2]]


def test_scores_are_aggregated_and_ranked_without_shuffle(recommender):
    post_join_plan, _ = get_physical_plan(recommender.lists()).split(
        "BroadcastHashJoin"
    )
    assert "WindowGroupLimit" in post_join_plan
    assert "Exchange" not in post_join_plan
    assert "Python" not in post_join_plan


@pytest.mark.usefixtures("no_broadcasts")
def test_scores_are_not_shuffled_when_matrix_is_too_large_to_broadcast(
    ratings, recommender
):
    recommendations = Recommender.fit(ratings).lists()
    post_explode_plan = get_physical_plan(recommendations).split("Generate")[0]
    assert (
        "WindowGroupLimit" in post_explode_plan and "HashAggregate" in post_explode_plan
    )
    assert "Exchange" not in post_explode_plan and "Broadcast" not in get_physical_plan(
        recommendations
    )
    assert rows(recommendations) == rows(recommender.lists())


def test_heavy_user_is_split_across_partitions(spark, monkeypatch, request):
    values = [(0, movie, 1 + movie % 5) for movie in range(50)]
    values += [
        (user, (7 * user + k * k) % 60, 3) for user in range(1, 40) for k in range(4)
    ]
    expected = rows(Recommender.fit(make_ratings_df(spark, values)).lists())
    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr("cowatch.plans.neighbor_index.HEAVY_USER_ROWS", 20)
    monkeypatch.setattr("cowatch.plans.neighbor_index.CELLS_PER_PART", 500)
    fitted = Recommender.fit(make_ratings_df(spark, values))
    terms = expand_candidates(fitted.tallies, fitted.model)
    partitions_per_user = Counter(
        user for user, _ in set(rows(terms, "user_id", F.spark_partition_id()))
    )
    assert partitions_per_user.pop(0) >= 5 and set(partitions_per_user.values()) == {1}
    assert rows(fitted.lists()) == expected


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_prediction_terms_are_aggregated_without_shuffle(spark, recommender, limit):
    targets = make_df(spark, "user_id long, movie_id long", [(4, 20), (5, 50), (9, 10)])
    weighted_sum = F.sum(F.col("rating") * F.col("n")).alias("weighted")
    with settings(spark, {LIMIT_SETTING: limit}):
        sums = aggregate_over_histories(
            targets, recommender.tallies, recommender.model.cells(), weighted_sum
        )
    assert "Exchange" not in get_physical_plan(sums).split("Generate")[0]
    assert rows(sums) == [(4, 20, 2 * 2 + 5 * 1)]


def test_scan_pushes_down_filters_and_prunes_date_column(spark, odd_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(count_ratings(Dataset(spark, odd_data).ratings()))
    assert "LessThanOrEqual(rating,5.0)" in plan
    assert "rated_on" not in plan
