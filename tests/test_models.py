"""Tests for trained models, checked against holdout ratings or dense linear algebra."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cowatch.functions.vectors import random_vector, l2_normalize
from cowatch.jobs import training
from cowatch.models.als import FactorProblem, Objective
from cowatch.models.embeddings import truncated_svd
from cowatch.models.linear_algebra import gram
from cowatch.models.retrieval import top_n_by_factors
from cowatch.models.segments import assign_segments
from cowatch.models.star_factors import StarModel
from cowatch.operators.events import rate_events
from cowatch.queries.dataset import Dataset
from cowatch.queries.dataset_sql import AUDIENCES, EVENTS, VALID_RATINGS
from cowatch.sources.store import TableStore
from cowatch.streaming.factors import load_current_model, track_factors
from tests.support import (
    connect_duckdb,
    make_df,
    make_ratings_df,
    rows,
)

pytestmark = pytest.mark.slow


def load_rating_matrix(data_dir):
    """Return the user-movie matrix with the highest rating for each pair, or 0 if unrated."""
    ratings = (
        connect_duckdb(data_dir)
        .sql(f"WITH {VALID_RATINGS}, {AUDIENCES} FROM viewings")
        .df()
    )
    return ratings.pivot(index="user_id", columns="movie_id", values="rating").fillna(0)


def load_holdout_ratings(data_dir, predictions):
    """Load feed ratings for new pairs of known IDs and assert they match the predicted pairs."""
    holdout = (
        connect_duckdb(data_dir, predictions=predictions)
        .sql(f"""WITH {VALID_RATINGS}, {EVENTS},
        cases AS (
            FROM rated SEMI JOIN used USING (user_id) SEMI JOIN used m USING (movie_id)
                ANTI JOIN used p USING (user_id, movie_id))
        SELECT *, (SELECT avg(rating) FROM used) AS overall
        FROM cases FULL JOIN predictions USING (user_id, movie_id)""")
        .df()
    )
    assert holdout.notna().all(axis=None)
    assert holdout.event_id.is_unique
    return holdout


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_is_svd(result_df, matrix):
    actual = result_df.toPandas()
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    expected = expected[expected > 1e-9]
    singular_values = actual.groupby("component").singular_value.first().to_numpy()
    vectors = actual.pivot(
        index="movie_id", columns="component", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(singular_values, expected, rtol=1e-4)
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(singular_values)), atol=1e-6
    )
    residuals = matrix.T @ (matrix @ vectors) - vectors * singular_values**2
    assert (np.linalg.norm(residuals, axis=0) <= 0.005 * singular_values**2).all()


def test_svd_finds_repeated_singular_values_and_stops_at_matrix_rank(spark):
    matrix = np.kron(np.eye(3), np.full((2, 15), 4.0))
    ratings = make_ratings_df(
        spark, [(*map(int, index), 4.0) for index in np.argwhere(matrix)]
    )
    assert_is_svd(truncated_svd(ratings), matrix)


def test_gram_matrix_matches_numpy_across_many_partitions(spark):
    matrix = np.random.default_rng(1).normal(size=(90, 4))
    df = make_df(spark, "row array<double>", [(row,) for row in matrix]).repartition(20)
    np.testing.assert_allclose(gram(df, "row"), matrix.T @ matrix)


def test_segment_count_is_limited_to_distinct_user_profiles(spark):
    values = [
        (user, 10 * (user % 3) + movie, 3.0) for user in range(9) for movie in range(3)
    ]
    assignments = assign_segments(make_ratings_df(spark, values))
    assert len(set(rows(assignments, "segment"))) == 3
    assert len(set(rows(assignments, "segment", F.col("user_id") % 3))) == 3


def test_tuning_saves_model_from_best_trial(spark, odd_data, tmp_path):
    path = str(tmp_path / "model")
    training.tune_star_model(spark, Dataset(spark, odd_data).path("ratings"), path)
    trials = spark.read.parquet(f"{path}/trials").toPandas().sort_values("rmse")
    assert trials.best.tolist() == [True] + [False] * 5
    assert trials.rmse.is_unique
    model = StarModel.load(spark, path)
    assert [model.rank, model.regularization] == trials.iloc[0][
        ["rank", "regularization"]
    ].tolist()


def test_streaming_updates_apply_exactly_once_and_reduce_holdout_error(
    spark, medium_data, tmp_path
):
    dataset = Dataset(spark, medium_data)
    store = TableStore(spark, str(tmp_path / "store"))
    model_path = str(tmp_path / "model")
    landing_path = str(tmp_path / "landing")
    training.train_star_model(spark, dataset.path("ratings"), model_path)
    for cutoff in ("2024-01-20", "2024-02-10"):
        before_cutoff = F.to_date("received_at") < F.lit(cutoff)
        dataset.table("rating_feed").where(before_cutoff).write.parquet(
            landing_path, mode="append"
        )
        track_factors(spark, model_path, landing_path, store.path)
    base_model = StarModel.load(spark, model_path)
    updated_model = load_current_model(base_model, store)

    def count_ratings(model):
        return model.users.agg(F.sum("n_ratings")).first()[0]

    def compute_holdout_rmse(model):
        holdout = model.predict(
            rate_events(dataset.table("rating_feed").where(~before_cutoff))
        ).toPandas()
        return rmse(holdout.predicted - holdout.rating)

    assert (
        count_ratings(updated_model)
        == count_ratings(base_model)
        + rate_events(spark.read.parquet(landing_path)).count()
    )
    assert compute_holdout_rmse(updated_model) < compute_holdout_rmse(base_model)


def test_sharded_retrieval_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    user_factors = rng.integers(-3, 4, (70, 3)) * 1.0
    movie_factors = rng.integers(-3, 4, (20, 3)) * 1.0
    seen = [rng.permutation(20)[: rng.integers(0, 21)] for _ in user_factors]
    actual = top_n_by_factors(
        make_df(
            spark, "user_id long, factors array<double>", list(enumerate(user_factors))
        ),
        make_df(
            spark,
            "movie_id long, factors array<double>",
            list(enumerate(movie_factors)),
        ),
        make_df(spark, "user_id long, movies array<long>", list(enumerate(seen))),
        movies_per_shard=6,
    )
    expected = []
    for user, scores in enumerate(user_factors @ movie_factors.T):
        unseen = [
            movie
            for movie in np.argsort(-scores, kind="stable")
            if movie not in seen[user]
        ]
        expected += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(unseen[:5], 1)
        ]
    assert rows(actual) == expected


@pytest.mark.parametrize("confidence", [None, 20.0])
def test_als_matches_dense_least_squares_for_any_block_size(spark, confidence):
    rng = np.random.default_rng(6)
    seen = rng.random((120, 8)) < [1, *[0.2] * 7]
    values = seen * (1.0 if confidence else rng.normal(size=seen.shape))
    weights = 1 + confidence * seen if confidence else 1.0 * seen

    def solve_row(fixed_factors, row_weights, observed, row_values):
        lhs = (
            fixed_factors.T * row_weights
        ) @ fixed_factors + 0.1 * observed.sum() * np.eye(3)
        return np.linalg.solve(lhs, (fixed_factors.T * row_weights) @ row_values)

    def solve(fixed_factors, *matrices):
        return np.array(
            [solve_row(fixed_factors, *row) for row in zip(*matrices, strict=True)]
        )

    def collect_factors(factors_df):
        return np.array([factors for _, factors in rows(factors_df)])

    movie_factors = collect_factors(
        spark.range(8).select("id", l2_normalize(random_vector("id", 3)))
    )
    for _ in range(2):
        movie_factors = solve(
            solve(movie_factors, weights, seen, values), weights.T, seen.T, values.T
        )
    user_factors = solve(movie_factors, weights, seen, values)
    entries = [
        (int(user), int(movie), values[user, movie])
        for user, movie in np.argwhere(seen)
    ]
    df = make_ratings_df(spark, entries).withColumnRenamed("rating", "value")
    for values_per_block in (15, 10**6):
        actual = FactorProblem(df, values_per_block).fit(
            Objective(3, 0.1, confidence), 2
        )
        np.testing.assert_allclose(collect_factors(actual[0]), user_factors, atol=1e-9)
        np.testing.assert_allclose(collect_factors(actual[1]), movie_factors, atol=1e-9)
