from starfit.operators.components import find_connected_components
from starfit.queries import profiles
from starfit.sources.tables import Tables
from tests import brute_force
from tests.support import create_df, collect_sorted


def test_connected_components_match_brute_force(no_broadcast, odd_folder):
    expected = brute_force.summarize_connected_components(
        Tables(no_broadcast, odd_folder).ratings.collect()
    )
    assert len(expected) > 1
    assert (
        collect_sorted(profiles.rating_graph_components(no_broadcast, odd_folder))
        == expected
    )


def test_long_chain_is_one_component_and_user_and_movie_ids_do_not_collide(spark):
    chain_edges = [
        (user, user + offset, 3.0, 0) for user in range(1, 1501) for offset in (0, 1)
    ]
    isolated_edges = [(1501, 0, 3.0, 0), (1501, 0, 3.0, 0), (0, 9999, 3.0, 0)]
    actual = collect_sorted(
        find_connected_components(create_df(spark, chain_edges + isolated_edges))
    )
    assert actual == [(0, 1, 1, 1), (1, 1500, 1501, 3000), (1501, 1, 1, 2)]
