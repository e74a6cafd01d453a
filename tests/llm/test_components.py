import random

import pytest

from skyledger.llm.components import find_connected_components
from tests.llm.corpora import components_of

SHUFFLED_NODES = random.Random(1).sample(range(-300, 300), 600)
GRAPHS = {
    "none": [],
    "chain in random order": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "star around the largest node": [(node, 1000) for node in range(400)],
    "two stars around the same nodes": [
        (centre, node) for centre in (-2, -1) for node in range(400)
    ],
    "loops, repeats and many groups": [
        (5, 5),
        (1, 2),
        (2, 1),
        (1, 2),
        *zip(SHUFFLED_NODES[:250], sorted(SHUFFLED_NODES)),
    ],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_finds_connected_components_across_many_small_tasks(spark, name):
    edges = GRAPHS[name]
    actual = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=100
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        components_of({node for edge in edges for node in edge}, edges).items()
    )
