"""Tests comparing id resolution and fuzzy name matching with in-memory reference implementations."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

from scanledger.operators.linking import connected_components, resolve_pointers
from scanledger.operators.similar_names import link_similar_names
from tests.support import find_connected_components, collect_sorted_rows


def find_root(pointers, start):
    path = [start]
    while path[-1] in pointers:
        next_node = pointers[path[-1]]
        if next_node in path:
            return min(path[path.index(next_node) :])
        path.append(next_node)
    return path[-1]


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(999, leaf) for leaf in range(500, 700)],
        *[(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)],
        (2**40, 2**40),
    ]
    assert dict(
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    ) == find_connected_components(edges)


def test_pointers_resolve_to_root_or_smallest_id_in_cycle(spark):
    rng = random.Random(8)
    pointers = dict(pairwise(rng.sample(range(1000, 1200), 200)))
    for start, length in ((2000, 2), (2100, 3), (2200, 16), (2300, 37)):
        cycle = rng.sample(range(start, start + length), length)
        # The tail that leads into the cycle has smaller ids than the cycle.
        pointers |= pairwise([*range(start - 20, start), *cycle, cycle[0]])
    pointers |= {node: rng.randint(0, 330) for node in range(300)}

    roots_df = resolve_pointers(
        spark.createDataFrame(list(pointers.items()), "id long, target long")
    )
    assert dict(collect_sorted_rows(roots_df)) == {
        node: find_root(pointers, node) for node in pointers
    }


def test_name_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(9)
    prefixes = ["", "", "q" * 70]
    records = [
        (
            record_id,
            rng.randint(1, 4),
            rng.choice(prefixes) + "".join(rng.choices("abя𝒜", k=rng.randint(1, 6))),
        )
        for record_id in range(240)
    ]
    matches = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 1
    ]
    links_df = link_similar_names(
        spark.createDataFrame(records, "key long, born int, text string"),
        "key",
        "born",
        "text",
    )
    assert find_connected_components(
        collect_sorted_rows(links_df)
    ) == find_connected_components(matches)


def test_name_link_count_stays_linear_in_large_block(spark):
    records = [
        (record_id, 1, "unknown " + chr(0x4E00 + record_id // 2))
        for record_id in range(2000)
    ]
    links = collect_sorted_rows(
        link_similar_names(
            spark.createDataFrame(records, "key long, born int, text string"),
            "key",
            "born",
            "text",
        )
    )
    assert len(links) <= 2 * len(records)
    assert find_connected_components(links) == dict.fromkeys(range(2000), 0)
