"""Test the graph algorithms against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matflow.operators import graphs
from tests.builders import table, values


def _random_edges(n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(n_edges)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


_SHUFFLED = random.Random(1).sample(range(150), 150)
GRAPH_EDGES = {
    "long chain": list(zip(_SHUFFLED, _SHUFFLED[1:])),
    "cycles": [(n, (n + 1) % 7) for n in range(7)]
    + [(11, 12), (12, 13), (13, 11), (14, 14)],
    "hub": [(n, 1) for n in range(30, 60)] + [(1, n) for n in range(2, 40)],
    "sparse": _random_edges(120, 150),
}


@pytest.fixture(params=GRAPH_EDGES)
def edges(request) -> list[tuple[str, str]]:
    return [
        (f"{source:03d}", f"{target:03d}")
        for source, target in GRAPH_EDGES[request.param]
    ]


def compute_shortest_distances(
    edges: list[tuple[str, str]],
) -> list[tuple[str, str, int]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = []
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            frontier, hops = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - visited, hops + 1
            visited |= frontier
            distances += [(start, node, hops) for node in frontier]
    return sorted(distances)


def create_edges_df(spark, edges):
    return table(spark, edges, "source string, target string")


def test_shortest_paths(spark, edges, monkeypatch):
    monkeypatch.setattr(graphs, "PARTNERS_PER_TASK", 1_000)
    assert values(
        graphs.all_pairs_shortest_paths(create_edges_df(spark, edges))
    ) == compute_shortest_distances(edges)


def test_nearest_roots(spark, edges):
    roots = ["000", "040", "041", "100"]
    expected_by_node = {}
    for hops, root, node in sorted(
        (hops, root, node) for root, node, hops in compute_shortest_distances(edges)
    ):
        if root in roots and node not in roots:
            expected_by_node.setdefault(node, (node, root, hops))
    weighted_edges_df = create_edges_df(spark, edges).withColumn("hops", F.lit(1))
    result_df = graphs.find_nearest_roots(
        weighted_edges_df, table(spark, [(root,) for root in roots], "node string")
    )
    assert values(result_df) == sorted(expected_by_node.values())


def test_unreachable_cycle_does_not_overflow_hop_count(spark):
    chain = [(str(node), str(node + 1), 1) for node in range(20)]
    cycle = [(source, target, 2**28) for source, target in ("ab", "bc", "ca")]
    weighted_edges_df = table(
        spark, chain + cycle, "source string, target string, hops int"
    )
    result_df = graphs.find_nearest_roots(
        weighted_edges_df, table(spark, [("0",)], "node string")
    )
    assert values(result_df, "hops") == list(range(1, 21))


def test_connected_components(spark, edges):
    component_by_node = {}
    for peer, node, _ in compute_shortest_distances(
        edges + [(target, source) for source, target in edges]
    ):
        if peer < node:
            component_by_node.setdefault(node, peer)
    assert values(graphs.connected_components(create_edges_df(spark, edges))) == sorted(
        component_by_node.items()
    )
