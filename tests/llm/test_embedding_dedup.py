import numpy as np
import pytest

from cowatch.llm import queries
from cowatch.llm.embedding_dedup import Passes, find_near_duplicate_vectors
from cowatch.plans.workspace import shared_checkpoint_dir
from cowatch.sources.folders import list_names
from tests.llm.support import (
    reference_connected_components,
    make_vectors_df,
    add_conflicting_columns,
)
from tests.support import rows


def brute_force_dedup(matrix, threshold):
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency)
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


@pytest.mark.usefixtures("small_salts")
def test_matches_brute_force_when_components_exceed_window(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((300, 16))
    dense_cluster = base_vectors[0] + 0.2 * rng.standard_normal((200, 16))
    borderline = base_vectors[1:100] + 0.3 * rng.standard_normal((99, 16))
    duplicates = np.repeat(borderline[:3], 20, axis=0)
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                borderline,
                duplicates,
                5 * base_vectors[200:210],
            ]
        )
    )
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result = find_near_duplicate_vectors(vectors, window=6, miss_rate=1e-5)
    assert rows(result) == brute_force_dedup(matrix, 0.95)


def test_handles_edge_case_vectors(spark):
    cases = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0], (1, 1, True)),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0], (1, 1, False)),
        (3, [19.0, -6.0, -1.0, -1.0, -1.001], (0, 3, True)),
        (4, [1e300, 1e300], (3, 4, True)),
        (5, [1e-300, 1e-300], (3, 4, False)),
        (5, [1e-300, 1e-300], (3, 4, False)),
        (None, [2.0, 2.0], (3, 4, False)),
        (None, [-2.0, 2.0], (0, None, True)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    cases += [
        (i, vector, (0, i, True))
        for i, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    vectors = add_conflicting_columns(
        make_vectors_df(spark, [case[:2] for case in cases]), "node", "kept", "label"
    )
    actual = sorted(map(tuple, find_near_duplicate_vectors(vectors).collect()), key=str)
    assert actual == sorted(
        ((vec_id, *expected) for vec_id, _, expected in cases), key=str
    )


def test_result_survives_temp_table_cleanup_and_ignores_sign_of_zero(spark):
    values = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [0.1, 1.0]), (4, [1.0, 0.0])]
    result = find_near_duplicate_vectors(make_vectors_df(spark, values))
    assert not any(
        name.startswith("temporary")
        for name in list_names(spark, shared_checkpoint_dir(spark))
    )
    assert rows(result) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]


def test_handles_empty_input(spark):
    result = find_near_duplicate_vectors(make_vectors_df(spark, []))
    assert (result.columns, result.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**10])
def test_passes_meet_target_miss_rate_at_every_scale(vectors):
    passes = Passes.needed_for(vectors, 0.95, 512, 1e-4)
    assert vectors / 2**passes.prefix_bits <= 512
    assert (1 - 0.89892**passes.prefix_bits) ** passes.count <= 1e-4


def test_query_matches_brute_force(spark, medium_data):
    vectors = rows(queries.read_embeddings(spark, medium_data), "vec_id", "embedding")
    matrix = np.array([vector for _, vector in vectors])
    assert rows(queries.embedding_duplicates(spark, medium_data)) == brute_force_dedup(
        matrix, 0.95
    )


def test_distinguishes_pairs_just_above_and_below_threshold(spark):
    rng, num_pairs = np.random.default_rng(15), 3000
    bases = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[0]
    cosines = np.where(np.arange(num_pairs) % 2, 0.950001, 0.949999)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = make_vectors_df(
        spark, list(enumerate(np.vstack([bases[..., 0], neighbors]).tolist()))
    )
    actual = rows(
        find_near_duplicate_vectors(vectors), "vec_id", "n_links", "component_id"
    )
    assert actual == [
        (i, i % 2, i % num_pairs if i % 2 else i) for i in range(2 * num_pairs)
    ]
