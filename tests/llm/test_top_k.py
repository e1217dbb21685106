import duckdb
import numpy as np

from cowatch.llm import queries
from cowatch.llm.queries_sql import NEAREST_VECTORS
from cowatch.llm.top_k import inner_products, top_k_by_inner_product
from cowatch.llm.vectors import quantize
from tests.llm.support import make_vectors_df, add_conflicting_columns
from tests.support import rows


def brute_force_top_k(query_vectors, candidates, k):
    neighbors = []
    for query_id, query in query_vectors:
        scored = [
            (-np.dot(query, v), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(neighbors)


def test_blocking_tiling_and_multilevel_merge_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    ids = (rng.permutation(5000) - 2500).tolist()
    values = list(zip(ids, rng.integers(-2, 3, (5000, 4)).tolist(), strict=True))
    candidates, query_vectors = (
        make_vectors_df(spark, subset, "bigint") for subset in (values, values[:270])
    )
    expected = brute_force_top_k(values[:270], values, 7)
    assert (
        rows(top_k_by_inner_product(query_vectors, candidates.coalesce(1), 7))
        == expected
    )
    sharded = top_k_by_inner_product(
        query_vectors, candidates.repartition(9), 7, 20_000, fan_in=2
    )
    assert rows(sharded) == expected


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [0.0, 0.0]),
        (4, [1.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
    ]
    invalid_rows += [(8, [float("-inf"), 1.0])]
    vectors = add_conflicting_columns(
        make_vectors_df(spark, valid_rows + invalid_rows),
        "score",
        "rank",
        "query",
        "block",
    )
    assert rows(top_k_by_inner_product(vectors.filter("vec_id != 3"), vectors, 5)) == [
        (1, 1, 2, 2.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 0.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 0.0),
    ]


def test_handles_empty_queries_or_candidates(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert rows(top_k_by_inner_product(empty_df, non_empty_df, 5)) == []
    assert rows(top_k_by_inner_product(non_empty_df, empty_df, 5)) == []


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_to_int64():
    candidates = np.array([[2**30 + 1, 1], [2**40, 0], [-(2**40), 0]])
    scores = inner_products(np.array([[2**31 + 1, 1]]), candidates)
    assert scores.tolist() == [[(2**31 + 1) * (2**30 + 1) + 1, 2**63 - 1, 1 - 2**63]]


def test_quantization_rounds_down(spark):
    vectors = make_vectors_df(
        spark, [(1, [0.999, -0.001, 1e30]), (2, [float("nan")])], "float"
    )
    quantized = vectors.withColumn("embedding", quantize("embedding", 256))
    assert rows(quantized) == [(1, [255, -1, 2**63 - 1]), (2, None)]


def test_query_matches_reference_sql(spark, medium_data):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW embeddings AS FROM '{medium_data}/embeddings.parquet'")
    expected = sorted(db.sql(NEAREST_VECTORS).fetchall())
    assert expected and rows(queries.nearest_vectors(spark, medium_data)) == expected
