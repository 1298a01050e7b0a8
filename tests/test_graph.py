"""Tests comparing the graph algorithms with single-machine reference implementations."""

import random

import numpy as np
import pytest

from feedlake.operators import graph, skew
from feedlake.operators.communities import find_communities
from tests.compare import collect_tuples


def test_walk_to_roots_resolves_long_chain_and_excludes_cycles(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1200)
    chain = [(str(n), str(n - 1)) for n in range(1, 1201)]
    cycles = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("below", "x"),
        ("further", "below"),
    ]
    roots_df = graph.walk_to_roots(
        spark.createDataFrame(chain + cycles, "node string, parent string")
    )
    assert collect_tuples(roots_df) == sorted((str(n), "0", n) for n in range(1, 1201))


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = random.Random(1)
    path = [f"p{n}" for n in rng.sample(range(40), 40)]
    edges = [
        *zip(path, path[1:], strict=False),
        *((str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(50)),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            graph.connected_components(
                spark.createDataFrame(edges, "a string, b string")
            )
        )
        == expected
    )


def test_page_rank_with_high_out_degree_and_dangling_nodes(spark, everything_is_hot):
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 5, (20, 20)) * (rng.random((20, 20)) < 0.15)
    weights[0], weights[15:] = 2, 0
    np.fill_diagonal(weights, 0)
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1).astype(
        float
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(20, 1 / 20)
    for _ in range(7):
        expected = 0.15 / 20 + 0.85 * expected @ transition_matrix

    edges = [
        (int(a), int(b), int(weights[a, b]))
        for a, b in zip(*np.nonzero(weights), strict=True)
    ]
    scores = graph.page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long"),
        iterations=7,
    )
    assert [score for _, score in collect_tuples(scores)] == pytest.approx(
        expected, rel=1e-12
    )


def test_detects_communities_with_hub_connected_to_all_nodes(spark):
    rng = random.Random(4)
    groups = [[f"{group}{n}" for n in range(25)] for group in "abcd"]
    internal_edges = [
        (*rng.sample(group, 2), 1) for group in groups for _ in range(120)
    ]
    noise_edges = [
        (rng.choice(groups[n % 4]), rng.choice(groups[n % 4 - 1]), 1) for n in range(20)
    ]
    hub_edges = [(node, "hub", 2) for group in groups for node in group]
    edges = spark.createDataFrame(
        internal_edges + noise_edges + hub_edges, "a string, b string, weight int"
    )
    community_by_node = dict(collect_tuples(find_communities(edges)))
    labels = [{community_by_node[node] for node in group} for group in groups]
    assert [len(group_labels) for group_labels in labels] == [1, 1, 1, 1]
    assert len(set.union(*labels)) == 4
