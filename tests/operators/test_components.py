import random
from itertools import pairwise

from cardwatch.operators.components import find_component_roots
from cardwatch.session import create_small_df


def collect_component_roots(spark, edges) -> list[tuple]:
    return sorted(
        map(
            tuple,
            find_component_roots(
                create_small_df(spark, edges, "one int, other int")
            ).collect(),
        )
    )


def test_component_root_is_min_node_for_chain_and_star_graphs(spark):
    chain_nodes = random.Random(3).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 120)]
    edges = [*pairwise(chain_nodes), *star_edges, *star_edges, (500, 500), (None, 501)]
    expected = [
        *[(node, 0) for node in range(1, 60)],
        *[(node, 100) for node in [*range(101, 120), 199]],
    ]
    assert collect_component_roots(spark, edges) == expected


def test_empty_edge_list_returns_no_rows(spark):
    assert collect_component_roots(spark, []) == []
