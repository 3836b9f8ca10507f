import random
from collections import defaultdict

import pytest

from rowtide.operators.graph import resolve_chain_ends, find_connected_components
from rowtide.plans.audits import independent_replay_groups
from rowtide.plans.billing_sql import WITH_CHANGES
from tests.shop import make_df
from tests.support import STRESS_SPARK_CONF, query, settings, collect_sorted_tuples


def connected_components(edges):
    neighbours = defaultdict(set)
    components = []
    visited = set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in neighbours:
        component, frontier = set(), {node} - visited
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        visited |= component
        components += [component] if component else []
    return components


@pytest.mark.parametrize("values", [{}, STRESS_SPARK_CONF], ids=["broadcast", "salted"])
def test_chains_resolve_unless_they_reach_a_cycle(spark, values):
    path = [(node, node + 1) for node in range(70)]
    star = [(node, 5) for node in range(100, 200)]
    cycles = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 301)]
    with settings(spark, values):
        chain_ends_df = resolve_chain_ends(
            make_df(spark, path + star + cycles, "node bigint, target bigint")
        )
    assert collect_sorted_tuples(chain_ends_df) == [
        (node, 70, 70 - node) for node, _ in path
    ] + [(node, 70, 66) for node, _ in star]


def test_connected_components_of_path_star_and_random_edges(spark):
    rng = random.Random(0)
    path = [(node, node + 1) for node in range(500)]
    star = [(-1, node) for node in range(1000, 1400)]
    random_edges = [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    components = defaultdict(set)
    for node, label in find_connected_components(
        make_df(spark, path + star + random_edges, "a bigint, b bigint")
    ).collect():
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, connected_components(path + star + random_edges))
    )
    assert all(label in component for label, component in components.items())


@pytest.mark.parametrize("edges", [[], [(1, 1)]])
def test_empty_or_self_loop_only_graph_has_no_components(spark, edges):
    assert find_connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    ).isEmpty()
    assert resolve_chain_ends(
        make_df(spark, edges, "node bigint, target bigint")
    ).isEmpty()


def test_replay_groups_match_breadth_first_search(spark, folder):
    changes = query(
        folder,
        f"{WITH_CHANGES} FROM changes WHERE txn_id IS NOT NULL AND row_id IS NOT NULL ORDER BY seq DESC",
    )
    first_seq = {change["txn_id"]: change["seq"] for change in changes}
    txn_row_edges = [
        (change["txn_id"], (change["db_name"], change["table_name"], change["row_id"]))
        for change in changes
    ]
    expected = []
    for component in connected_components(txn_row_edges):
        txn_ids = sorted(
            (node for node in component if node in first_seq), key=first_seq.get
        )
        expected += [
            (txn_id, min(txn_ids), len(txn_ids), position)
            for position, txn_id in enumerate(txn_ids, 1)
        ]
    assert collect_sorted_tuples(independent_replay_groups(spark, folder)) == sorted(
        expected
    )
