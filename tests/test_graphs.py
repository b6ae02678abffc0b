"""Tests for PageRank against the exact solution, and community detection against planted and location-based groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scanledger.operators.graphs import detect_communities, pagerank
from scanledger.plans.physicians.handoffs import (
    physician_communities,
    physician_handoff_rank,
)
from scanledger.settings import HOT_KEY_ROWS
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
    sql_rows,
)

EDGE_SCHEMA = "source long, target long, weight long"
HANDOFFS_SQL = """
    SELECT source, target, count(*)
    FROM (
        SELECT attending_physician_id AS target,
            lag(attending_physician_id) OVER (PARTITION BY patient_id ORDER BY order_datetime, order_id) AS source
        FROM unique_orders
        WHERE order_datetime IS NOT NULL
    )
    WHERE source <> target
    GROUP BY ALL
"""
HOME_LOCATIONS_SQL = """
    SELECT attending_physician_id, location_id
    FROM unique_orders
    WHERE order_datetime IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY attending_physician_id ORDER BY count(*) DESC, location_id) = 1
"""


def weight_matrix(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    return nodes, weights


def solve_pagerank(weights, damping=0.85):
    n = len(weights)
    transitions = np.where(weights.sum(1, keepdims=True) > 0, weights, 1.0)
    transitions /= transitions.sum(1, keepdims=True)
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    ).tolist()


def modularity(edges, community):
    total_weight = sum(weight for _, _, weight in edges)
    degrees = Counter()
    for source, target, weight in edges:
        degrees[community[source]] += weight
        degrees[community[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community[source] == community[target]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def test_handoff_rank_matches_exact_pagerank(spark, any_dir):
    nodes, weights = weight_matrix(sql_rows(any_dir, HANDOFFS_SQL))
    names = dict(sql_rows(any_dir, "SELECT * FROM physicians"))
    expected = zip(
        nodes,
        map(names.get, nodes),
        weights.sum(0),
        weights.sum(1),
        solve_pagerank(weights),
    )
    assert_same_rows(
        collect_sorted_rows(physician_handoff_rank(spark, any_dir)),
        expected,
        tolerance=1e-11,
    )


@pytest.mark.parametrize("hot_key_rows", [1, 100], ids=["split", "whole"])
def test_pagerank_with_dangling_and_unreachable_nodes(spark, configure, hot_key_rows):
    configure({HOT_KEY_ROWS.key: hot_key_rows})
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (3, 1, 1), (3, 2**40, 9), (5, 1, 1)]
    nodes, weights = weight_matrix(edges)
    ranks_df = pagerank(spark.createDataFrame(edges, EDGE_SCHEMA), tolerance=1e-6)
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        zip(nodes, solve_pagerank(weights)),
        tolerance=1e-5,
    )


def test_pagerank_with_long_directed_cycle(spark):
    edges = [(node, (node + 1) % 12, 1) for node in range(12)] + [
        (100 + i, 0, 1) for i in range(5)
    ]
    nodes, weights = weight_matrix(edges)
    assert_same_rows(
        collect_sorted_rows(pagerank(spark.createDataFrame(edges, EDGE_SCHEMA))),
        zip(nodes, solve_pagerank(weights)),
    )


def test_communities_are_connected_and_meet_location_modularity_baseline(
    spark, any_dir
):
    edges = sql_rows(any_dir, HANDOFFS_SQL)
    nodes, weights = weight_matrix(edges)
    result = collect_sorted_rows(physician_communities(spark, any_dir))
    community = {physician: community_id for physician, _, community_id in result}

    assert [row[:2] for row in result] == list(
        zip(nodes, weights.sum(0) + weights.sum(1))
    )
    components = find_connected_components(
        (source, target)
        for source, target, _ in edges
        if community[source] == community[target]
    )
    assert community == {node: components.get(node, node) for node in nodes}
    assert (
        modularity(edges, community)
        >= modularity(edges, dict(sql_rows(any_dir, HOME_LOCATIONS_SQL))) - 0.01
    )


@pytest.mark.parametrize("seed", [0, 100, 10_000])
def test_detects_planted_communities_in_any_row_order(spark, seed):
    rng = random.Random(seed)
    cliques = [range(start, start + 8) for start in range(0, 40, 10)]
    edges = [
        (a, b, rng.randint(3, 9))
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(a[0], b[1], 1) for a, b in combinations(cliques, 2)]
    rng.shuffle(edges)
    communities_df = detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert dict(collect_sorted_rows(communities_df)) == {
        node: clique[0] for clique in cliques for node in clique
    }
