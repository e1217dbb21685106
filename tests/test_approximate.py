"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cowatch.analytics.estimates import (
    find_cosine_similar_pairs,
    find_heavy_hitter_pairs,
)
from cowatch.analytics.similar_users import find_lookalike_accounts, find_nearest_users
from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.recommend import Recommender
from cowatch.operators.variants import recommend_from_shortlists
from cowatch.plans.workspace import materialize
from cowatch.queries import approximate
from cowatch.queries.dataset_sql import (
    AUDIENCES,
    CELLS,
    UNROUNDED,
    VALID_RATINGS,
    ranked,
)
from tests.support import (
    assert_valid_recommendations,
    connect_duckdb,
    count_feed_hits,
    build_popularity_baseline_sql,
    make_ratings_df,
    rows,
)

pytestmark = pytest.mark.slow


def test_audience_sizes_are_within_three_percent(spark, medium_data):
    db = connect_duckdb(
        medium_data, found=approximate.approx_audience_sizes(spark, medium_data)
    )
    assert (
        db.sql(f"""WITH {VALID_RATINGS},
        truth AS (
            SELECT movie_id, year(rated_on) AS rated_year, count(*) AS n,
                count(DISTINCT user_id) AS d
            FROM used WHERE rated_on IS NOT NULL GROUP BY CUBE (1, 2))
        SELECT * FROM found f FULL JOIN truth t ON f.movie_id IS NOT DISTINCT FROM t.movie_id
            AND f.rated_year IS NOT DISTINCT FROM t.rated_year
        WHERE n_ratings IS DISTINCT FROM n OR abs(raters - d) > 0.03 * d""").fetchall()
        == []
    )


def test_heavy_hitters_include_frequent_and_exclude_rare_pairs(spark, medium_data):
    db = connect_duckdb(
        medium_data, found=approximate.approx_heavy_pairs(spark, medium_data)
    )
    pairs = db.sql(
        f"""WITH {VALID_RATINGS}, {AUDIENCES}
        SELECT coalesce(common, 0) AS common, users::DOUBLE AS users
        FROM shared FULL JOIN found USING (movie_a, movie_b) WHERE movie_a < movie_b"""
    ).df()
    total, actual = pairs.common.sum(), pairs.dropna()
    assert pairs.users[pairs.common >= total / 5000].notna().all()
    assert actual.common.min() >= total / 10000
    assert (actual.users - actual.common).abs().max() <= total / 20000


def test_cosine_pairs_include_similar_and_exclude_dissimilar_movies(spark, medium_data):
    db = connect_duckdb(
        medium_data, found=approximate.approx_cosine_pairs(spark, medium_data)
    )
    pairs = db.sql(
        f"""WITH {VALID_RATINGS}, {AUDIENCES}
        SELECT if(least(raters_a, raters_b) >= 5, common / sqrt(raters_a * raters_b), 0) AS truth,
            cosine
        FROM overlap FULL JOIN found USING (movie_a, movie_b) WHERE movie_a < movie_b"""
    ).df()
    actual = pairs.dropna()
    assert pairs.cosine[pairs.truth >= 0.4].notna().all()
    assert actual.truth.min() >= 0.3
    assert (actual.cosine - actual.truth).abs().max() <= 0.05


@pytest.fixture(scope="module")
def crowd(spark):
    """Return ratings from many users for a few movies, with exact co-occurrence counts."""
    seen = np.random.default_rng(5).random((150_000, 6)) < [
        0.9,
        0.7,
        0.5,
        0.3,
        0.1,
        0.01,
    ]
    users, movies = np.nonzero(seen)
    ratings = spark.createDataFrame(
        pd.DataFrame({"user_id": users, "movie_id": movies})
    )
    return ratings, seen.T.astype(int) @ seen


def test_heavy_hitter_counts_are_exact_with_many_users(crowd):
    ratings, cooccurrence = crowd
    upper = np.triu(cooccurrence, 1)
    expected = [
        (a, b, cooccurrence[a, b]) for a, b in np.argwhere(upper >= upper.sum() / 10)
    ]
    assert rows(find_heavy_hitter_pairs(ratings, one_in=10)) == expected


def test_cosine_similarities_are_exact_with_many_users(crowd):
    ratings, cooccurrence = crowd
    cosine = cooccurrence / np.sqrt(
        np.outer(cooccurrence.diagonal(), cooccurrence.diagonal())
    )
    expected = [(a, b, cosine[a, b]) for a, b in np.argwhere(np.triu(cosine, 1) >= 0.4)]
    assert rows(find_cosine_similar_pairs(ratings)) == expected


@pytest.fixture(scope="module")
def strangers(spark):
    """Return random ratings, a hard case for neighbor search, and their interaction matrix."""
    matrix = np.random.default_rng(8).integers(-30, 6, (150, 60)).clip(0)
    values = [
        (*map(int, index), float(matrix[tuple(index)])) for index in np.argwhere(matrix)
    ]
    return make_ratings_df(spark, values), (matrix > 0).astype(int)


def test_no_neighbors_are_lost_at_block_boundaries(strangers):
    movie_sets = materialize(collect_movie_sets(strangers[0]))
    small_blocks, single_block = (
        rows(find_nearest_users(movie_sets, quality=0.5, users_per_stretch=n))
        for n in (3, 10**6)
    )
    assert small_blocks == single_block


def test_neighbor_search_continues_until_target_quality(strangers):
    ratings, seen = strangers
    overlap = seen @ seen.T
    similarity = overlap / (overlap.diagonal() + overlap.diagonal()[:, None] - overlap)
    neighbors = find_nearest_users(materialize(collect_movie_sets(ratings)), quality=1)
    top_five = np.sort(similarity)[:, -6:-1]
    assert neighbors.agg(F.sum("jaccard")).first()[0] == pytest.approx(top_five.sum())


def test_small_shortlist_meets_target_quality_for_every_user(strangers):
    def sum_scores_by_user(recommendations):
        return np.array(rows(recommendations.groupBy("user_id").agg(F.sum("score"))))[
            :, 1
        ]

    exact_totals = sum_scores_by_user(
        Recommender.fit(strangers[0]).lists(round_terms=False)
    )
    low_quality_ratios, high_quality_ratios = (
        sum_scores_by_user(
            recommend_from_shortlists(
                strangers[0], quality, neighbors_per_movie=2, shortlist=5
            )
        )
        / exact_totals
        for quality in (0.5, 0.95)
    )
    assert 0.5 <= low_quality_ratios.min() < 0.95 <= high_quality_ratios.min()


def test_finds_lookalikes_exactly_at_threshold(spark):
    rng = np.random.default_rng(2)
    values = []
    expected = []
    for pair, union_size in enumerate([*range(30, 400, 10)] * 3):
        movies = rng.choice(10**9, union_size, replace=False)
        num_first_only = rng.choice([0, union_size // 20, union_size // 10])
        values += [
            (2 * pair, movie)
            for movie in movies[: union_size - union_size // 10 + num_first_only]
        ]
        values += [(2 * pair + 1, movie) for movie in movies[num_first_only:]]
        expected.append((2 * pair, 2 * pair + 1, union_size * 9 // 10, 0.9))
    ratings = spark.createDataFrame(
        pd.DataFrame(values, columns=["user_id", "movie_id"])
    )
    assert rows(find_lookalike_accounts(ratings)) == expected


def test_similar_users_are_close_to_exact_nearest_neighbors(spark, medium_data):
    db = connect_duckdb(
        medium_data, found=approximate.approx_similar_users(spark, medium_data)
    )
    pairs = db.sql(f"""WITH {VALID_RATINGS}, {AUDIENCES},
        active AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM viewings
            QUALIFY size >= 10),
        truth AS (
            SELECT a.user_id, b.user_id AS neighbor_id,
                count(*) / (a.size + b.size - count(*)) AS exact
            FROM active a JOIN active b USING (movie_id) WHERE a.user_id <> b.user_id
            GROUP BY 1, 2, a.size, b.size)
        SELECT exact, jaccard, row_number() OVER (PARTITION BY user_id ORDER BY exact DESC) AS place
        FROM truth FULL JOIN found USING (user_id, neighbor_id)""").df()
    actual = pairs[pairs.jaccard.notna()]
    assert (actual.jaccard == actual.exact).all()
    assert 0.95 <= actual.jaccard.sum() / pairs.exact[pairs.place <= 5].sum() <= 1


def test_shortlist_recommendations_are_close_to_exact_quality(spark, medium_data):
    db = connect_duckdb(
        medium_data, lists=approximate.approx_recommendations(spark, medium_data)
    )
    assert_valid_recommendations(db)
    user_metrics = db.sql(
        f"""WITH {CELLS}, {ranked(score=UNROUNDED)}
        SELECT coalesce(sum(l.score), 0) / sum(r.score) FILTER (r.rank <= 5) AS quality,
            bool_and(l.score IS NULL OR l.score IS NOT DISTINCT FROM r.score) AS is_true
        FROM ranked r FULL JOIN lists l USING (user_id, movie_id) GROUP BY user_id"""
    ).df()
    assert user_metrics.is_true.all()
    assert user_metrics.quality.min() > 0
    assert user_metrics.quality.mean() >= 0.97
    assert (user_metrics.quality >= 0.8).mean() >= 0.97


def test_user_based_recommendations_beat_popularity_baseline(spark, medium_data):
    db = connect_duckdb(
        medium_data, lists=approximate.user_based_recommendations(spark, medium_data)
    )
    assert_valid_recommendations(db)
    assert count_feed_hits(db, "lists") > count_feed_hits(
        db, build_popularity_baseline_sql()
    )
