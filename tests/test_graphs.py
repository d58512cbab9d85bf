"""Tests that compare the graph operators with brute-force reference implementations."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from lodgemart.operators import claims as serving
from lodgemart.operators.claims import find_rejected_claimants
from lodgemart.operators.components import connected_components
from lodgemart.operators.cycles import strongly_connected_components
from tests.support import assert_same_rows, collect_tuples


def make_edges_df(spark, edges):
    return spark.createDataFrame(sorted(set(edges)), "a bigint, b bigint")


def transitive_closure(edges):
    successors, reachable = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    for start in {node for edge in edges for node in edge}:
        visited = frontier = {start}
        while (
            frontier := {dst for node in frontier for dst in successors[node]} - visited
        ):
            visited = visited | frontier
        reachable[start] = visited
    return reachable


def find_cyclic_components(edges):
    reachable = transitive_closure(edges)
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    ]


@pytest.mark.parametrize("links_per_chunk", [8, 10_000])
def test_connected_components(spark, links_per_chunk):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(150)] + [(2**63 - 1, n) for n in range(200, 300)]
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(90)]
    reachable = transitive_closure(edges + [(b, a) for a, b in edges])
    components_df = connected_components(
        make_edges_df(spark, [*edges, (999, 999)]), links_per_chunk
    )
    assert_same_rows(
        collect_tuples(components_df),
        [(node, min(members)) for node, members in reachable.items()],
    )


def test_strongly_connected_components_of_random_disjoint_subgraphs(spark):
    rng = random.Random(4)
    edges = [(-n - 1, -((n + 1) % 1100) - 1) for n in range(1100)]
    for offset in range(0, 4000, 20):
        edges += [
            tuple(rng.choices(range(offset, offset + 20), k=2)) for _ in range(30)
        ]
    assert_same_rows(
        collect_tuples(strongly_connected_components(make_edges_df(spark, edges))),
        find_cyclic_components(edges),
    )


def test_strongly_connected_components_of_chained_cycles(spark):
    edges = [(n, (n + 1) % 24) for n in range(24)]
    for start in range(30, 48, 3):
        edges += [(start + n, start + (n + 1) % 3) for n in range(3)] + [
            (start, start + 3)
        ]
    edges += [(5, 99), (99, 30), (98, 5), (7, 7)]
    components_df = strongly_connected_components(make_edges_df(spark, edges))
    assert_same_rows(collect_tuples(components_df), find_cyclic_components(edges))


def test_conflicts_are_resolved_in_claimant_order(spark):
    rng = random.Random(5)
    items_by_claimant = {
        n: set(rng.sample(range(150), rng.randint(1, 3))) for n in range(80)
    }
    items_by_claimant |= {100 + n: {200 + n, 201 + n} for n in range(7)}
    items_by_claimant |= {200 + n: {-1} for n in range(50)}
    allocated, expected_rejected = set(), []
    for claimant, items in sorted(items_by_claimant.items()):
        if allocated & items:
            expected_rejected.append((claimant,))
        else:
            allocated |= items
    claims_df = make_edges_df(
        spark,
        [
            (claimant, item)
            for claimant in items_by_claimant
            for item in items_by_claimant[claimant]
        ],
    )
    assert_same_rows(
        collect_tuples(find_rejected_claimants(claims_df, "a", "b")), expected_rejected
    )


def test_conflict_chain_is_resolved_in_one_iteration(spark, monkeypatch):
    monkeypatch.setattr(
        serving, "_contested", contested_spy := Mock(wraps=serving._contested)
    )
    chain_df = make_edges_df(
        spark, [(n, n + step) for n in range(12) for step in (0, 1)]
    )
    assert_same_rows(
        collect_tuples(find_rejected_claimants(chain_df, "a", "b")),
        [(n,) for n in range(1, 12, 2)],
    )
    assert contested_spy.call_count == 1


def test_conflicts_across_tasks_are_resolved_in_claimant_order(spark, monkeypatch):
    monkeypatch.setattr(serving, "CLAIMS_PER_TASK", 25)
    rng = random.Random(7)
    items_by_claimant = {
        n: set(rng.sample(range(120), rng.randint(1, 3))) for n in range(100)
    }
    allocated, expected_rejected = set(), []
    for claimant, items in items_by_claimant.items():
        if allocated & items:
            expected_rejected.append((claimant,))
        else:
            allocated |= items
    claims_df = make_edges_df(
        spark,
        [
            (claimant, item)
            for claimant in items_by_claimant
            for item in items_by_claimant[claimant]
        ],
    )
    assert_same_rows(
        collect_tuples(find_rejected_claimants(claims_df, "a", "b")), expected_rejected
    )
