import random

import numpy as np
import pytest

from cowatch.llm.components import find_component_roots, union_components
from tests.llm.support import reference_connected_components
from tests.support import make_df, rows


def make_adversarial_edges():
    """Build a shuffled path, hubs at the min and max node IDs, self-loops and duplicate edges."""
    rng = random.Random(2)
    path = rng.sample(range(100, 160), 60)
    hub_edges = [(0, n) for n in range(1, 40)] + [(299, n) for n in range(260, 299)]
    random_edges = [
        (rng.randrange(160, 260), rng.randrange(160, 260)) for _ in range(60)
    ]
    return [
        *zip(path, path[1:], strict=False),
        *hub_edges,
        *random_edges,
        *random_edges,
        (50, 50),
    ]


def test_local_union_finds_smallest_reachable_node():
    edges = np.array(make_adversarial_edges())
    roots = np.arange(300)
    for batch in np.array_split(edges, 3):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), make_adversarial_edges()
    )


@pytest.mark.usefixtures("small_salts")
def test_distributed_components_find_smallest_reachable_node(spark):
    expected = reference_connected_components(range(300), make_adversarial_edges())
    roots = find_component_roots(
        make_df(spark, "a bigint, b bigint", make_adversarial_edges())
    )
    assert rows(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]
