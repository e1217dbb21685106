"""Tests for graph algorithms on inputs that take many iterations to converge."""

import random
from itertools import pairwise, product

from cowatch.analytics.graphs import find_connected_components, filter_to_k_core
from tests.support import make_ratings_df, rows


def test_long_chain_is_one_connected_component(spark):
    chain = list(range(100, 1100))
    random.Random(3).shuffle(chain)
    edges = [
        (user, movie, 3) for user, pair in enumerate(pairwise(chain)) for movie in pair
    ]
    components = find_connected_components(
        make_ratings_df(spark, [*edges, (5000, 7, 3), (5001, 7, 3)])
    )
    assert rows(components) == [
        (7, 7, 1, 2),
        *((movie, 100, 1000, 999) for movie in sorted(chain)),
    ]


def test_k_core_iteratively_prunes_dangling_chain(spark):
    core = [(user, movie, 4.0) for user, movie in product((1, 2), (10, 11))]
    chain = [(100 + i, movie, 3.0) for i in range(6) for movie in (11 + i, 12 + i)]
    assert (
        rows(
            filter_to_k_core(make_ratings_df(spark, [*core, *chain, (1, 10, 2.0)]), k=2)
        )
        == core
    )
