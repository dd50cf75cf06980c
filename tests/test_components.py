import random

from dockwind.operators.components import connected_components
from tests.builders import create_df
from tests.compare import collect_sorted_tuples

EDGE_SCHEMA = "source bigint, target bigint"


def test_chain_star_and_random_components_are_labeled_by_min_node(spark):
    rng = random.Random(1)
    chain = [(k, k + 1) for k in range(3000)]
    star = [(20_000, k) for k in range(10_000, 13_000)]
    random_graph = [
        (k, rng.randrange(-900, k)) for k in range(-899, -1) for _ in range(2)
    ]
    edges = create_df(
        spark, EDGE_SCHEMA, [*chain, *star, *random_graph, (30_000, 30_000)]
    )
    assert collect_sorted_tuples(connected_components(edges)) == [
        *((k, -900) for k in range(-900, -1)),
        *((k, 0) for k in range(3001)),
        *((k, 10_000) for k in (*range(10_000, 13_000), 20_000)),
        (30_000, 30_000),
    ]


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        collect_sorted_tuples(connected_components(create_df(spark, EDGE_SCHEMA, [])))
        == []
    )
