import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cartweave.operators.relational import graphs
from cartweave.operators.relational.pagerank import pagerank
from tests.support.results import frame, rows


def create_groups_df(spark, groups):
    records = [(*key, node) for key, nodes in groups.items() for node in nodes]
    return frame(spark, records, "scope long, `group` long, node long")


def random_groups(seed, count=60, nodes=70):
    rng = random.Random(seed)
    return {
        (n % 2, n): rng.sample(range(nodes), rng.randint(1, 3)) for n in range(count)
    }


def compute_edge_weights(groups):
    weights = defaultdict(Counter)
    for (scope, _), nodes in groups.items():
        for src, dst in permutations(nodes, 2):
            weights[scope, src][scope, dst] += 1
    return weights


def expected_components(groups):
    component_by_node = {}
    for (scope, _), nodes in groups.items():
        merged = set(nodes).union(
            *(component_by_node.get((scope, node), ()) for node in nodes)
        )
        component_by_node.update({(scope, node): merged for node in merged})
    return sorted(
        (*key, min(nodes), len(nodes)) for key, nodes in component_by_node.items()
    )


def test_connected_components_respect_scope_and_converge_on_long_chain(spark):
    chain = {(2, 1000 + step): [step, step + 1] for step in range(300)}
    groups = random_groups(1) | chain
    components_df = graphs.connected_components(create_groups_df(spark, groups))
    labels = rows(components_df, "scope", "node", "component", "component_size")
    assert labels == expected_components(groups)


def test_isolated_nodes_form_singleton_components(spark):
    components_df = graphs.connected_components(
        create_groups_df(spark, {(0, 1): [5], (0, 2): [6]})
    )
    assert rows(components_df, "node", "component", "component_size") == [
        (5, 5, 1),
        (6, 6, 1),
    ]


@pytest.mark.parametrize("widest", [10, 150])
def test_pagerank_matches_reference_power_iteration(spark, widest):
    groups = random_groups(2) | {(0, 500): range(widest)}
    weights = compute_edge_weights(groups)
    scope_sizes = Counter(scope for scope, _ in weights)
    ranks = {node: 1 / scope_sizes[node[0]] for node in weights}
    for _ in range(7):
        ranks = {
            node: 0.15 / scope_sizes[node[0]]
            + 0.85
            * sum(
                ranks[src] * weight / weights[src].total()
                for src, weight in edges.items()
            )
            for node, edges in weights.items()
        }
    actual = rows(pagerank(create_groups_df(spark, groups), 7, 0.85, links_per_shard=4))
    assert {(scope, node): rank for scope, node, rank in actual} == pytest.approx(
        ranks, rel=1e-9
    )


def test_count_neighbours_deduplicates_across_groups(spark):
    groups = random_groups(3, nodes=20) | {(0, 500): range(5, 400)}
    counts_df = graphs.count_neighbours(create_groups_df(spark, groups)).where(
        "neighbours > 0"
    )
    expected = [
        (*node, len(edges)) for node, edges in compute_edge_weights(groups).items()
    ]
    assert rows(counts_df) == sorted(expected)
