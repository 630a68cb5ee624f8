import random

import pytest

from starfit.llm.graph import LINKS_SCHEMA, with_connected_components
from tests.llm.corpus import components
from tests.support import create_df


@pytest.mark.parametrize("local_links", [0, 40, 10_000])
def test_finds_components_of_chains_stars_and_isolated_nodes(spark, local_links):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-30, 30)] + [(100, n) for n in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] * 2
    nodes_df = spark.range(-30, 310).toDF("node")
    actual = dict(
        with_connected_components(
            nodes_df, create_df(spark, edges, LINKS_SCHEMA), local_links
        ).collect()
    )
    expected = components(range(-30, 310), edges)
    label_pairs = {(actual[node], root) for node, root in expected.items()}
    assert len(label_pairs) == len(set(actual.values())) == len(set(expected.values()))
