import random

import pytest

from morbiscope.operators import graphs
from tests.support import to_sorted_rows, make_df_from_tuples


def make_edges_df(spark, edges):
    return make_df_from_tuples(spark, edges, source="bigint", target="bigint")


@pytest.fixture
def passes(monkeypatch):
    """Record the materialize calls made by an iterative graph algorithm."""
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    return calls


def test_shortest_paths_in_long_cycle(spark, passes):
    num_nodes = 40
    edges = [(node, (node + 1) % num_nodes) for node in range(num_nodes)] * 2 + [(3, 3)]
    expected = [
        (a, b, (b - a) % num_nodes)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b
    ]
    assert (
        to_sorted_rows(graphs.shortest_paths(make_edges_df(spark, edges))) == expected
    )
    assert len(passes) <= 8


def test_connected_components_with_long_chain_star_and_degenerate_edges(spark, passes):
    chain = random.Random(0).sample(range(1000, 2000), 1000)
    star_edges = [(500, leaf) for leaf in range(100, 400)]
    degenerate_edges = [(1, 1), (2, None), (3, 4), (4, 3)]
    result_df = graphs.connected_components(
        make_edges_df(
            spark,
            [*zip(chain, chain[1:], strict=False), *star_edges, *degenerate_edges],
        )
    )
    components = [[3, 4], [*range(100, 400), 500], sorted(chain)]
    assert to_sorted_rows(result_df) == [
        (node, nodes[0], len(nodes)) for nodes in components for node in nodes
    ]
    assert len(passes) <= 20


def test_terminal_node_is_root_or_smallest_node_in_cycle(spark, passes):
    rng = random.Random(0)
    cycle = rng.sample(range(500, 600), 37)
    tail = rng.sample(range(100), 50)
    chain = rng.sample(range(200, 300), 70)
    paths = (
        [*tail, *cycle, cycle[0]],
        chain,
        [701, 700, 700],
        [800, 801, None],
        [901, 900, 901],
    )
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    terminals = min(cycle), chain[-1], 700, 801, 900
    expected = sorted(
        (node, terminal)
        for path, terminal in zip(paths, terminals, strict=True)
        for node in path[:-1]
    )
    assert (
        to_sorted_rows(graphs.find_terminal_nodes(make_edges_df(spark, edges)))
        == expected
    )
    assert len(passes) <= 10


def test_labels_propagate_through_long_chain_branches_and_cycle(spark, passes):
    edges = [(node + 1, node) for node in range(100)] + [
        (200, 50),
        (200, 300),
        (300, 301),
        (301, 300),
        (400, 401),
    ]
    labels_df = make_df_from_tuples(
        spark,
        [(0, 1), (0, 1), (60, 2), (301, 3), (500, 4)],
        node="bigint",
        label="bigint",
    )
    propagated_df = graphs.propagate_labels(make_edges_df(spark, edges), labels_df)
    actual = {node: sorted(labels) for node, labels in propagated_df.collect()}
    chain_labels = {node: [1] if node < 60 else [1, 2] for node in range(101)}
    assert actual == chain_labels | {200: [1, 3], 300: [3], 301: [3], 500: [4]}
    assert len(passes) <= 12
