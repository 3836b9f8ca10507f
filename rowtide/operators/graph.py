"""Chain resolution and connected components, in a number of iterations logarithmic in their size."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.rows import aggregate, select_columns, union
from rowtide.operators.skew import find_hot_keys, salted_join
from rowtide.settings import broadcast_keys
from rowtide.workspace import materialize_with_metrics, written


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` links, one per node, to a terminal node that has no outgoing link.

    Returns ``node``, its terminal ``target`` and the number of ``steps`` to it. Nodes that lead into a cycle
    are excluded. Uses pointer jumping, so each iteration at least doubles the distance covered.
    """
    state, metrics = materialize_with_metrics(
        written,
        select_columns(links, "node", "target", steps="1L", done="FALSE"),
        n_open="count(*)",
    )
    n_links, resolved = metrics["n_open"], []
    # Broadcast joins are cheap, so a small graph takes several hops per iteration.
    hops_per_iteration = 3 if n_links <= broadcast_keys(links.sparkSession) else 1
    while True:
        active_paths = state.filter("NOT done")
        n_unresolved = metrics["n_open"]
        next_hops = select_columns(
            union([active_paths, *resolved]),
            target="node",
            onward="struct(target, steps, done)",
        )
        for _ in range(hops_per_iteration):
            active_paths = select_columns(
                _join_nodes(active_paths, next_hops, "target", n_links),
                "node",
                target="coalesce(onward.target, target)",
                steps="steps + coalesce(onward.steps, 0)",
                done="coalesce(onward.done, TRUE)",
            )
        state, metrics = materialize_with_metrics(
            written, active_paths, n_open="count_if(NOT done)"
        )
        resolved.append(state.filter("done"))
        # An acyclic chain resolves at least one node per iteration, so no progress means only cycles remain.
        if metrics["n_open"] in (0, n_unresolved):
            return union(resolved).drop("done")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph of ``(a, b)`` edges.

    Returns ``node`` and ``label``, an arbitrary member of its component, for every node with an edge to
    another. Each iteration contracts nodes into nearby ones of lower random rank and drops the resulting
    self-loops, so the graph shrinks by a constant factor regardless of its topology.
    """
    contractions = []
    for seed in itertools.count():
        canonical_edges = select_columns(
            edges.filter("a != b"), a="least(a, b)", b="greatest(a, b)"
        ).distinct()
        edges, metrics = materialize_with_metrics(
            written, canonical_edges, n="count(*)"
        )
        if not metrics["n"]:
            break
        max_nodes = 2 * metrics["n"]
        node_mapping = _merge_into_neighbours(edges, max_nodes, seed)
        contractions.append((node_mapping, max_nodes))
        with_a_label = _join_nodes(
            edges, select_columns(node_mapping, a="node", new_a="label"), "a", max_nodes
        )
        with_both_labels = _join_nodes(
            with_a_label,
            select_columns(node_mapping, b="node", new_b="label"),
            "b",
            max_nodes,
            sampled=edges,
        )
        edges = select_columns(with_both_labels, a="new_a", b="new_b")
    if not contractions:
        return select_columns(edges, node="a", label="b")
    labels, max_labels = contractions.pop()
    for node_mapping, max_nodes in reversed(contractions):
        joined = _join_nodes(
            node_mapping,
            select_columns(labels, label="node", onward="label"),
            "label",
            max_labels,
        )
        labels = select_columns(joined, "node", label="coalesce(onward, label)")
        max_labels = max_nodes
    return labels


def _merge_into_neighbours(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Label each node with the lower-ranked of its parent (its lowest-ranked neighbour) and its grandparent.

    Looking two hops ahead contracts a star graph in one iteration, regardless of the rank of its centre.
    """

    def build_rank_expr(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS node)"

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    parents = aggregate(
        symmetric_edges,
        ["node"],
        label=f"min_by(neighbour, xxhash64({seed}, neighbour))",
    )
    if max_nodes > broadcast_keys(edges.sparkSession):
        parents = written(parents)
    with_grandparents = _join_nodes(
        parents,
        select_columns(parents, label="node", onward="label"),
        "label",
        max_nodes,
    )
    return written(
        select_columns(
            with_grandparents,
            "node",
            label=f"least({build_rank_expr('label')}, {build_rank_expr('onward')}).node",
        )
    )


def _join_nodes(
    df: DataFrame,
    nodes: DataFrame,
    join_key: str,
    max_nodes: int,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``nodes``, broadcasting it if ``max_nodes`` allows and otherwise salting hot keys found by sampling."""
    if max_nodes <= broadcast_keys(df.sparkSession):
        return df.join(F.broadcast(nodes), join_key, "left")
    return salted_join(
        df,
        nodes,
        [join_key],
        "left",
        find_hot_keys(df if sampled is None else sampled, [join_key]),
    )
