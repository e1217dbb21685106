"""Tests for optimizations that avoid shuffling large intermediate results, on synthetic data."""

import gzip
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cowatch.analytics import backtest
from cowatch.analytics.list_reports import measure_rounding_effect
from cowatch.analytics.similar_users import find_nearest_users, recommend_user_based
from cowatch.functions.rounding import array_to_cents
from cowatch.jobs import text_chain
from cowatch.models import als
from cowatch.models.als import FactorProblem, Objective
from cowatch.models.likes import LikeModel
from cowatch.models.star_factors import StarModel
from cowatch.operators import block_scoring
from cowatch.operators.audiences import audience_overlaps, collect_movie_sets
from cowatch.operators.matrix import build_cooccurrence, compute_cooccurrence_delta
from cowatch.operators.ranking import classify_scores
from cowatch.operators.recommend import Recommender, best_audiences, explain
from cowatch.operators.scoring import score_movies
from cowatch.operators.variants import (
    diversify,
    fill_with_popular,
    recommend_from_recent_ratings,
    recommend_from_shortlists,
)
from cowatch.plans.batches import (
    prefilter_top_n,
    collapse_consecutive_rows,
    rebatch_by_key,
)
from cowatch.queries.dataset import Dataset
from cowatch.queries.registry import all_queries
from tests.datasets import write_dataset
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    plans_run,
    rows,
    settings,
    get_reference_sql,
    write_text,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Two years of random ratings, with duplicates, one long history and IDs beyond 32 bits."""
    samples = (
        np.random.default_rng(3).integers(0, [300, 40, 9, 730], (1500, 4)).tolist()
    )
    values = [
        (max(user, 20), movie << 40, 1 + stars / 2, date(2020, 1, 1) + timedelta(day))
        for user, movie, stars, day in samples
    ]
    return write_dataset(
        tmp_path_factory.mktemp("scaling"), ratings=values + values[:50]
    )


@pytest.fixture(scope="module")
def ratings(spark, data):
    return Dataset(spark, data).ratings()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_backtest_processes_matrices_in_bounded_batches(
    spark, data, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    cell_counts = []
    original_scoring_model = backtest.scoring_model

    def scoring_model_spy(matrices):
        model = original_scoring_model(matrices)
        cell_counts.append(model.cells().count())
        return model

    monkeypatch.setattr(backtest, "scoring_model", scoring_model_spy)
    monkeypatch.setattr(backtest, "CELLS_AT_ONCE", 6_000)
    query = all_queries()["backtest_matrix_age"]
    assert_matches_sql(query(spark, data), get_reference_sql(query), data)
    assert len(cell_counts) > 1 and max(cell_counts) <= 6_000


def test_nearest_users_avoids_joining_movie_sets_to_pairs(spark, ratings, monkeypatch):
    with plans_run(spark) as plans:
        actual = rows(find_nearest_users(collect_movie_sets(ratings), quality=0.5))
    assert not any("movies_a" in plan for plan in plans)
    monkeypatch.setattr("cowatch.analytics.similar_users.tasks_for", lambda *_: 1)
    assert actual and actual == rows(
        find_nearest_users(collect_movie_sets(ratings), quality=0.5)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_classify_scores_collapses_consecutive_rows_per_user(spark):
    values = [
        (1, 10, 1.0),
        (1, 20, 2.0),
        (None, None, None),
        (2, 10, 3.0),
        (1, 30, 4.0),
    ]
    scores = make_df(
        spark, "user_id long, movie_id long, score double", values
    ).coalesce(1)
    assert collapse_consecutive_rows(scores, "movie_id", "score").count() == 4
    classified = classify_scores(
        scores, make_df(spark, "user_id long, movie_id long", [(1, 20)])
    )
    assert "MapInArrow" in get_physical_plan(classified)
    assert rows(classified) == [
        (None, None, None, "unknown_user"),
        (1, 10, 1.0, "kept"),
        (1, 20, 2.0, "seen"),
        (1, 30, 4.0, "kept"),
        (2, 10, 3.0, "unknown_user"),
    ]


def test_prefilter_top_n_drops_lower_ranks_and_keeps_ties_and_nulls(spark):
    expected = [
        (None, None),
        (1, None),
        (1, 2.0),
        (1, 2.0),
        (1, 3.0),
        (2, -2.0),
        (2, -1.0),
    ]
    values = [*expected, (1, 1.0), (1, -5.0), (2, -3.0)]
    scores = make_df(spark, "user_id long, score double", values).coalesce(1)
    assert rows(prefilter_top_n(scores, "user_id", "score", 2)) == expected


def test_pipeline_supports_compressed_intermediate_scores(spark, tmp_path):
    lines = write_text(tmp_path / "ratings", ["1,10,5", "1,20,3", "2,10,4"])
    titles = write_text(tmp_path / "titles", ["20,Blue"])
    work_dir = tmp_path / "work"
    recs = text_chain.recommend_from_rating_files(
        spark, lines, titles, str(work_dir), compress=True
    )
    assert rows(recs, "user_id", "movies.entry") == [(2, ["Blue:2.0"])]
    scores, titled_scores = (
        b"".join(
            gzip.decompress(part.read_bytes())
            for part in (work_dir / name).glob("part-*")
        )
        for name in ("scores", "titled")
    )
    assert sorted(scores.splitlines()) == [
        b"1\t10:4.0",
        b"1\t20:4.0",
        b"2\t10:2.0",
        b"2\t20:2.0",
    ]
    assert titled_scores == b"2\tBlue:2.0\n"


@pytest.fixture(scope="module")
def recommender(ratings):
    return Recommender.fit(ratings)


@pytest.fixture
def assert_blocks_equal_join(monkeypatch):
    """Assert that a DataFrame uses block scoring and matches the join-based result."""

    def check(build_df):
        block_df = build_df()
        with monkeypatch.context() as patch:
            patch.setattr("cowatch.operators.scoring.MIN_BLOCK_RATINGS", 10**9)
            join_df = build_df()
        assert "MapInArrow" in get_physical_plan(
            block_df
        ) and "MapInArrow" not in get_physical_plan(join_df)
        actual = rows(block_df)
        assert actual and actual == rows(join_df)

    return check


@pytest.mark.parametrize("round_terms", [True, False])
def test_block_scoring_matches_join_scoring(
    recommender, assert_blocks_equal_join, round_terms
):
    tallies = recommender.tallies
    model = recommender.model
    assert_blocks_equal_join(lambda: recommender.lists(round_terms=round_terms))
    assert_blocks_equal_join(lambda: score_movies(tallies, model, round_terms))


def test_history_can_span_multiple_blocks(spark, assert_blocks_equal_join):
    values = [
        (user, k, 1.0 + k % 5)
        for user in range(3)
        for k in range(user * 9, 450 + user * 9)
    ]
    fitted = Recommender.fit(
        make_df(spark, "user_id long, movie_id long, rating double", values)
    )
    assert_blocks_equal_join(fitted.lists)


def test_joint_als_fit_matches_separate_fits(ratings):
    values = ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("value"))
    problem = FactorProblem(values)
    objectives = [Objective(2, 0.1), Objective(5, 0.4)]
    separate_fits = [problem.fit(objective, 1) for objective in objectives]
    for side, joint_df in enumerate(problem.fit_together(objectives, 1)):
        expected = np.hstack(
            [[factors for _, factors in rows(fit[side])] for fit in separate_fits]
        )
        np.testing.assert_allclose(
            [factors for _, factors in rows(joint_df)], expected, atol=1e-9
        )


def test_best_audiences_uses_block_scoring(recommender, assert_blocks_equal_join):
    assert_blocks_equal_join(lambda: best_audiences(recommender, 3))


def test_exploded_votes_are_aggregated_without_shuffle(spark, ratings):
    with plans_run(spark) as plans:
        recommend_user_based(ratings, quality=0.1)
    post_explode_plan = plans[-1].split("Generate")[0]
    assert "HashAggregate" in post_explode_plan and "Exchange" not in post_explode_plan


@pytest.mark.parametrize(
    "name",
    [
        "recommend_from_saved_model",
        "recommend_with_fallback",
        "recommend_top_n",
        "diversified_recommendations",
        "explain_recommendations",
    ],
)
def test_recommendation_queries_use_block_scoring(spark, data, name):
    query = all_queries()[name]
    with plans_run(spark) as plans:
        assert_matches_sql(query(spark, data), get_reference_sql(query), data)
    assert any("by_rounded" in plan for plan in plans)


def test_like_model_scales_partitions_with_rating_count(spark, ratings, monkeypatch):
    monkeypatch.setattr("cowatch.models.likes.tasks_for", lambda _, size: size // 100)
    with plans_run(spark) as plans:
        model = LikeModel.fit(ratings)
    assert model.users.rdd.getNumPartitions() == 15
    assert any(
        "SortMergeJoin" in plan and ", 15), REPARTITION_BY_NUM" in plan
        for plan in plans
    )


def test_block_scoring_treats_older_ratings_as_seen(ratings, assert_blocks_equal_join):
    assert_blocks_equal_join(
        lambda: recommend_from_recent_ratings(ratings, movies_per_user=6)
    )


def test_unverified_shortlists_fall_back_to_block_scoring(
    ratings, assert_blocks_equal_join
):
    assert_blocks_equal_join(
        lambda: recommend_from_shortlists(ratings, 1, neighbors_per_movie=1)
    )


def test_rounding_effect_uses_block_scoring(recommender, assert_blocks_equal_join):
    assert_blocks_equal_join(lambda: measure_rounding_effect(recommender))


@pytest.mark.parametrize("confidence", [None, 20.0])
def test_short_history_factors_match_full_normal_equations(confidence):
    rng = np.random.default_rng(1)
    objective = Objective(8, 0.15, confidence)
    factors, values, fixed = (
        rng.normal(size=size) for size in ((9, 3, 8), (9, 3), (30, 8))
    )
    expected = objective.solve(objective.sums(factors, values), fixed.T @ fixed)
    np.testing.assert_allclose(
        objective.best(factors, values, fixed.T @ fixed), expected, atol=1e-11
    )


def test_histories_are_aggregated_only_after_first_shuffle(recommender):
    tallies = recommender.tallies
    for cells in (
        build_cooccurrence(tallies),
        compute_cooccurrence_delta(tallies, tallies),
    ):
        *downstream_stages, pre_shuffle_plan = get_physical_plan(cells).split(
            "Exchange"
        )
        assert len(downstream_stages) == 3 and "Aggregate" not in pre_shuffle_plan


def test_popularity_fallback_applies_only_to_incomplete_lists(spark):
    rated = make_df(
        spark, "user_id long, movie_id long", [(1, 10), (2, 10), (2, 20), (3, 30)]
    )
    personalized = [(1, 1, 30, 2.0), (1, 2, 20, 1.0), (3, 1, 20, 1.0)]
    recs = make_df(
        spark, "user_id long, rank int, movie_id long, score double", personalized
    )
    visitors = make_df(spark, "user_id long", [(1,), (4,), (4,), (None,)])
    filled = fill_with_popular(recs, rated, visitors, n=2)
    assert "LeftSemi" in get_physical_plan(filled).split("partial_collect_list")[-1]
    assert rows(filled.filter("source = 'popular'"), "user_id", "rank", "movie_id") == [
        (2, 1, 30),
        (3, 2, 10),
        (4, 1, 10),
        (4, 2, 20),
    ]


def test_rebatch_splits_only_at_key_boundaries():
    parts = [[1, 1], [1, 2], [], [2, 2], [3, 3], [4, 5]]
    batches = (pa.record_batch({"key": pa.array(part, pa.int64())}) for part in parts)
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1, 1, 1], [2, 2, 2], [3, 3, 4], [5]]


def test_als_block_peak_memory_does_not_grow_with_user_count():
    factors = np.random.default_rng(5).normal(size=(50, 8))
    movies = pa.table({"movie_id": range(50), "factors": factors.tolist()})

    def profile_sums(num_rows, batch_size):
        idx = np.arange(num_rows)
        table = pa.table(
            dict(block=idx * 0, user_id=idx // 3, movie_id=idx % 50, value=idx % 7)
        )
        packed = pa.Table.from_batches(
            als._pack_block(table.to_batches(1_000), batch_size)
        )
        block = als._Block(
            packed, movies, [Objective(8, 1.5, 20.0)], factors.T @ factors
        )
        tracemalloc.start()
        try:
            sums = als._compute_block_sums(block, solvers=1)["sums"]
            return sums.combine_chunks().flatten(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    unbatched, _ = profile_sums(200_000, 10**9)
    (_, small_peak), (batched, large_peak) = (
        profile_sums(n, 5_000) for n in (20_000, 200_000)
    )
    np.testing.assert_allclose(batched, unbatched, rtol=1e-9, atol=1e-9)
    assert large_peak < 1.2 * small_peak


@pytest.mark.parametrize("total", [200.0, 0.001])
def test_task_rounds_each_cell_once_per_distinct_rating(monkeypatch, total):
    sizes, counts = [], np.array([3.0, 1.0, 1.0, 5.0])
    monkeypatch.setattr(
        block_scoring,
        "array_to_cents",
        lambda x: sizes.append(len(x)) or array_to_cents(x),
    )
    cells = {
        "ids": [7, 9],
        "starts": [0, 2, 4],
        "columns": [0, 1, 0, 1],
        "total": [total] * 4,
    }
    matrix = {name: np.array(values) for name, values in cells.items()}
    multiplier = block_scoring._BasketMultiplier(matrix | {"n": counts}, ["rounded"])
    entry_type = pa.struct(
        {"movie": pa.int64(), "rating": pa.float64(), "copies": pa.int64()}
    )
    for stars in (1.0, 1.0, 3.3):
        baskets = pa.array([[(7, stars, 2), (9, 5.0, 1)]] * 100, pa.list_(entry_type))
        (sums,) = multiplier.sums(baskets, unseen=False)
        cents = 2 * array_to_cents(stars * counts[:2] / total) + array_to_cents(
            5 * counts[2:] / total
        )
        assert sums["rounded"].tolist() == (cents / 100).tolist() * 100
    assert sum(sizes) == (2 + 3) * len(counts)


@pytest.mark.parametrize(("quality", "neighbors"), [(0.95, 20), (0.5, 3), (0.5, 0)])
def test_shortlists_are_built_scored_and_verified_without_joins(
    spark, ratings, assert_blocks_equal_join, quality, neighbors
):
    with plans_run(spark) as plans:
        rows(recommend_from_shortlists(ratings, quality, neighbors))
    assert not any("Join" in plan for plan in plans)
    assert_blocks_equal_join(
        lambda: recommend_from_shortlists(ratings, quality, neighbors)
    )


def test_single_pass_diversify_matches_join_based_result(
    spark, ratings, recommender, request
):
    candidates = recommender.lists(20).filter("rank <= 1 + user_id % 20")
    overlaps = audience_overlaps(collect_movie_sets(ratings))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        single_pass_df = diversify(candidates, overlaps)
        assert "Join" not in get_physical_plan(single_pass_df)
        actual = rows(single_pass_df)
    request.getfixturevalue("no_broadcasts")
    join_df = diversify(candidates, overlaps)
    assert "Join" in get_physical_plan(join_df) and actual and actual == rows(join_df)


def test_incremental_factor_update_avoids_higher_order_functions(spark):
    columns = "n_ratings long, bias double, factors array<double>"
    users = make_df(spark, f"user_id long, {columns}", [(1, 4, 0.5, [1.0, 0.0])])
    movies = make_df(spark, f"movie_id long, {columns}", [(7, 2, -0.5, [1.0, 2.0])])
    new_ratings = make_df(
        spark, "user_id long, movie_id long, rating double", [(1, 7, 5.0)]
    )
    with plans_run(spark) as plans:
        users, movies = map(
            rows, StarModel(3.0, 2, 0.2, users, movies).learn_from(new_ratings)
        )
    assert not any("lambdafunction" in plan for plan in plans)
    assert users == [(1, 5, 0.625, pytest.approx([1 + 1 / 16, 2 / 16]))]
    assert movies == [(7, 3, -0.375, pytest.approx([1 + 1 / 2.6, 2.0]))]


def test_explain_joins_ratings_to_top_movie_without_sorting(ratings, recommender):
    terms = explain(recommender, ratings)
    assert "Sort" not in get_physical_plan(terms)
    scores = terms.groupBy("user_id", "movie_id").agg(F.sum("cents") / 100)
    assert rows(scores) == rows(recommender.lists(1), "user_id", "movie_id", "score")


def test_unrounded_terms_are_summed_sequentially():
    terms = {"key": np.array([4, 2, 4, 4]), "unrounded": np.array([0.1, 7.0, 0.2, 0.3])}
    assert block_scoring._sum_by_key(terms)["unrounded"].tolist() == [
        7.0,
        0.1 + 0.2 + 0.3,
    ]
