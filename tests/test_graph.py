"""Test graph algorithms against brute force on random graphs and worst-case topologies."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from registrum.operators.graph import components, paths
from registrum.operators.graph.components import connected_components
from registrum.operators.graph.pagerank import pagerank
from registrum.operators.graph.paths import shortest_distances
from registrum.operators.graph.rings import rings
from registrum.plans.entities import get_ownership_links
from registrum.plans.ownership.network import holding_influence_rank
from registrum.sources.register import Register
from tests.crosscheck import assert_same_rows, collect_rows


def make_chain(prefix, length, closed=False):
    nodes = [f"{prefix}{index:03d}" for index in range(length)]
    return list(zip(nodes, nodes[1:] + nodes[:1] * closed))


def make_random_graph(prefix, num_nodes, num_edges):
    rng = random.Random(prefix)
    endpoints = [f"{prefix}{rng.randrange(num_nodes)}" for _ in range(2 * num_edges)]
    return sorted(set(zip(endpoints[::2], endpoints[1::2])))


def hub(num_spokes):
    in_edges = [(f"above{index}", "hub") for index in range(num_spokes)]
    return in_edges + [("hub", f"below{index}") for index in range(num_spokes)]


CHAINED_CYCLES = [
    *make_chain("p", 3, closed=True),
    *make_chain("q", 4, closed=True),
    *make_chain("s", 2, closed=True),
    *[("p001", "between"), ("between", "q002"), ("q000", "s001")],
    *[("s000", "s000"), ("self", "self")],
]
MIXED_GRAPH = [
    *make_chain("c", 70),
    *make_chain("r", 33, closed=True),
    *CHAINED_CYCLES,
    *make_random_graph("t", 80, 95),
    *make_random_graph("u", 25, 60),
]
HUB_GRAPH = [*hub(30), ("below3", "above4"), ("below5", "end")]


@pytest.fixture(params=["mixed", "hub"])
def edges(request):
    if request.param == "hub":
        request.getfixturevalue("as_if_large")
    return HUB_GRAPH if request.param == "hub" else MIXED_GRAPH


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def reach(edges, sources):
    """Return breadth-first search distances from the source nodes."""
    distances = dict.fromkeys(sources, 0)
    while frontier := {
        dst for src, dst in edges if src in distances and dst not in distances
    }:
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def power_iteration(edges, iterations=20, damping=0.85):
    nodes = {node for edge in edges for node in edge}
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        next_scores = dict.fromkeys(nodes, (1 - damping) / len(nodes))
        for node, score in scores.items():
            targets = adjacency.get(node, nodes)
            for target in targets:
                next_scores[target] += damping * score / len(targets)
        scores = next_scores
    return scores


def test_connected_components(spark, edges):
    undirected = edges + [edge[::-1] for edge in edges]
    groups = {node: reach(undirected, [node]) for node, _ in undirected}
    expected = [
        (node, min(group), len(group))
        for node, group in groups.items()
        if len(group) > 1
    ]
    assert_same_rows(connected_components(frame(spark, edges)), expected)


def test_chain_split_across_batches_contracts_in_few_iterations(
    spark, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    monkeypatch.setattr(
        components, "_contract", contract_spy := Mock(wraps=components._contract)
    )
    edges = make_chain("c", 300)
    random.Random(2).shuffle(edges)
    result = connected_components(frame(spark, edges))
    assert_same_rows(result, [(f"c{index:03d}", "c000", 300) for index in range(300)])
    assert 2 < contract_spy.call_count <= 12


def test_rings_finds_cyclic_strongly_connected_components(spark, edges):
    reachable = {
        node: reach(edges, [dst for src, dst in edges if src == node])
        for node, _ in edges
    }
    scc_by_node = {
        node: [other for other in descendants if node in reachable.get(other, ())]
        for node, descendants in reachable.items()
    }
    expected = [(node, min(scc), len(scc)) for node, scc in scc_by_node.items() if scc]
    assert_same_rows(rings(frame(spark, edges)), expected)


def test_shortest_distances(spark, edges):
    sources = {
        "x": ["c000", "c040", "r005", "above1", "alone"],
        None: [src for src, _ in edges[::9]],
    }
    seeds = [(node, label) for label, nodes in sources.items() for node in nodes]
    duplicated_seeds = spark.createDataFrame(seeds * 2, "node string, label string")
    expected = [
        (node, label, hops)
        for label in sources
        for node, hops in reach(edges, sources[label]).items()
    ]
    assert_same_rows(
        shortest_distances(frame(spark, edges), duplicated_seeds), expected
    )


def test_long_chains_take_few_iterations_and_hubs_add_no_edges(spark, monkeypatch):
    monkeypatch.setattr(paths, "shortcut", shortcut_spy := Mock(wraps=paths.shortcut))
    edges = [*hub(200), ("below0", "c000"), *make_chain("c", 500)]
    seeds = spark.createDataFrame([("above0", "x")], "node string, label string")
    result = shortest_distances(frame(spark, edges), seeds).drop("label")
    assert_same_rows(result, reach(edges, ["above0"]).items())
    edge_counts = [call.args[0].row_count for call in shortcut_spy.call_args_list]
    assert len(edge_counts) <= 12 and max(edge_counts) <= len(edges)


def test_propagates_only_frontier_in_deep_graph_with_two_owners_per_node(
    spark, monkeypatch
):
    monkeypatch.setattr(paths, "_sent", sent_spy := Mock(wraps=paths._sent))
    edges = [
        (f"{a}{level}", f"{b}{level + 1}")
        for level in range(8)
        for a in "lr"
        for b in "lr"
    ]
    seeds = spark.createDataFrame(
        [("l0", label) for label in range(50)], ["node", "label"]
    )
    result = shortest_distances(frame(spark, edges), seeds).drop("label")
    assert_same_rows(result, [*reach(edges, ["l0"]).items()] * 50)
    assert max(call.args[0].row_count for call in sent_spy.call_args_list) == 2 * 50


def test_pagerank(spark, edges):
    assert_same_rows(
        pagerank(frame(spark, edges), 7, 0.6), power_iteration(edges, 7, 0.6).items()
    )


@pytest.mark.parametrize("register", ["sample", "awkward"])
def test_influence_rank_matches_twenty_power_iterations(
    spark, sample, awkward_dir, register
):
    data_dir = awkward_dir if register == "awkward" else sample("sf0.01")
    links = collect_rows(get_ownership_links(Register(spark, data_dir).partners))
    expected = power_iteration(
        [(owned, owner) for owner, owned in links if owner != owned]
    )
    assert_same_rows(holding_influence_rank(spark, data_dir), expected.items())


def test_influence_rank_is_empty_without_links(spark, empty_dir):
    assert holding_influence_rank(spark, empty_dir).count() == 0
