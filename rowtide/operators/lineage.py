"""Trace transitive relationships between rows and between transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.functions.images import parsed, leading_fields_match
from rowtide.functions.sql import case_when, ident, literal, struct
from rowtide.operators.capture import row_changes
from rowtide.operators.graph import resolve_chain_ends, find_connected_components
from rowtide.operators.ordered import KeyedWindow, running_last, total
from rowtide.operators.rows import aggregate, extend, select_columns, union, unpack
from rowtide.operators.skew import lookup_join, salted_join, materialize_with_hot_keys
from rowtide.operators.validation import valid_changes
from rowtide.workspace import checkpointed, written

_ROW_KEYS = ["row_id", "db_name", "table_name"]


@dataclass(frozen=True)
class ChildRows:
    """A table's current rows, each of which may reference a row of ``parent_table`` through ``foreign_key``."""

    table: str
    rows: DataFrame
    foreign_key: str
    parent_table: str
    key: str = "id"


def find_orphans(tables: Sequence[ChildRows]) -> DataFrame:
    """Return the rows with a missing ancestor at any ``depth``.

    A row whose ancestor chain ends in a null or a cycle is not an orphan. Each table must either be
    self-referencing or be listed after its parent table.
    """
    faults_by_table: dict[str, DataFrame] = {}
    for child in tables:
        edges = select_columns(
            child.rows, node=ident(child.key), target=ident(child.foreign_key)
        )
        if child.parent_table == child.table:
            faults_by_table[child.table] = _find_hierarchy_faults(edges, child.table)
        else:
            faults_by_table[child.table] = _find_inherited_faults(
                edges, child.parent_table, faults_by_table[child.parent_table]
            )
    return union(
        df.filter("fault IS NOT NULL").selectExpr(
            f"{literal(table)} AS table_name", "node AS id", "fault.*"
        )
        for table, df in faults_by_table.items()
    )


def _fault_struct(table: str, row_id: str, depth: str) -> str:
    return struct({"missing_table": table, "missing_id": row_id, "depth": depth})


def _find_hierarchy_faults(edges: DataFrame, table: str) -> DataFrame:
    """Return every ``node`` of a self-referencing table, with ``fault`` set for orphans."""
    edges = written(edges)
    chain_ends = resolve_chain_ends(edges.filter("target IS NOT NULL"))
    dangling = lookup_join(
        chain_ends,
        select_columns(edges, target="node"),
        ["target"],
        "anti",
        stored=True,
    )
    faults = select_columns(
        dangling, "node", fault=_fault_struct(literal(table), "target", "int(steps)")
    )
    return written(select_columns(edges, "node").join(faults, "node", "left"))


def _find_inherited_faults(
    edges: DataFrame, parent_table: str, parents: DataFrame
) -> DataFrame:
    """Return every ``node`` of a table, with ``fault`` set if its parent is missing or is itself an orphan."""
    joined = lookup_join(
        edges,
        select_columns(parents, target="node", parent="struct(fault)"),
        ["target"],
        "left",
    )
    inherited_fault = _fault_struct(
        "parent.fault.missing_table",
        "parent.fault.missing_id",
        "parent.fault.depth + 1",
    )
    direct_fault = _fault_struct(literal(parent_table), "target", "1")
    fault = case_when(
        [
            ("parent.fault IS NOT NULL", inherited_fault),
            ("target IS NOT NULL AND parent IS NULL", direct_fault),
        ]
    )
    return select_columns(joined, "node", fault=fault)


def trace_key_changes(feed: DataFrame, table: SourceTable) -> DataFrame:
    """For each valid update that changed a row's key, return the row's final key and whether it was deleted."""
    (key,) = table.keys
    may_remove_key = f"op = 'd' OR (op = 'u' AND NOT {leading_fields_match('before_image', 'after_image', [key])})"
    old_key, new_key = (
        f"{parsed(image, table.forms([key]))}.{ident(key)}"
        for image in ("before_image", "after_image")
    )
    keys_expr = struct({"old_id": old_key, "new_id": f"if(op = 'u', {new_key}, NULL)"})
    changes = unpack(valid_changes(feed.filter(may_remove_key), table), keys_expr)
    key_removals = select_columns(
        changes.filter("NOT old_id <=> new_id"), "seq", "old_id", "new_id"
    ).distinct()
    # Key changes and deletes remove the old key. A key change also adds a key, whose next removal is its successor.
    key_events = extend(
        extend(key_removals, leaves="explode(array(TRUE, FALSE))"),
        at="if(leaves, old_id, new_id)",
    )
    window = KeyedWindow.of(key_events.filter("at IS NOT NULL"), ["at"], ["seq"])
    with_successor = window.later(
        successor=running_last(
            "if(leaves, struct(seq, new_id IS NULL AS is_delete), NULL)"
        )
    ).rows
    key_changes = checkpointed(with_successor.filter("NOT leaves"))

    chain_ends = resolve_chain_ends(
        select_columns(
            key_changes.filter("NOT successor.is_delete"),
            node="seq",
            target="successor.seq",
        )
    )
    chains = select_columns(
        key_changes.join(chain_ends.withColumnRenamed("node", "seq"), "seq", "left"),
        "seq",
        "old_id",
        "new_id",
        last_move="coalesce(target, seq)",
        n_moves="coalesce(steps, 0) + 1",
    )
    outcomes = select_columns(
        key_changes,
        last_move="seq",
        final_id="new_id",
        is_deleted="successor IS NOT NULL",
    )
    return select_columns(
        lookup_join(chains, outcomes, ["last_move"], "inner"),
        "seq",
        "old_id",
        "new_id",
        "final_id",
        "n_moves",
        "is_deleted",
    )


def assign_replay_groups(feed: DataFrame) -> DataFrame:
    """Split transactions into groups that share no rows, assigning ``group_id``, ``group_size`` and ``replay_no``."""
    changes = row_changes(feed).filter("txn_id IS NOT NULL AND row_id IS NOT NULL")
    row_writes, hot_row_keys = materialize_with_hot_keys(
        aggregate(changes, [*_ROW_KEYS, "txn_id"], seq="min(seq)"), _ROW_KEYS
    )
    # A row's hub is its lowest transaction ID, and a transaction's anchor is the lowest hub among its rows.
    # Hub-to-anchor edges give the same connected components as linking all pairs.
    hubs = aggregate(row_writes, _ROW_KEYS, hub="min(txn_id)")
    txn_hubs = written(
        select_columns(
            salted_join(row_writes, hubs, _ROW_KEYS, "inner", hot_row_keys),
            "txn_id",
            "hub",
            "seq",
        )
    )
    transactions = written(
        aggregate(txn_hubs, ["txn_id"], anchor="min(hub)", seq="min(seq)")
    )
    edges = lookup_join(
        txn_hubs.drop("seq"), transactions.drop("seq"), ["txn_id"], "inner", stored=True
    )
    labels = select_columns(
        find_connected_components(select_columns(edges, a="hub", b="anchor")),
        "label",
        anchor="node",
    )

    labelled = lookup_join(transactions, labels, ["anchor"], "left", stored=True)
    members, hot_groups = materialize_with_hot_keys(
        select_columns(labelled, "txn_id", "seq", label="coalesce(label, anchor)"),
        ["label"],
    )
    groups = aggregate(
        members, ["label"], group_id="min(txn_id)", group_size="count(*)"
    )
    ranked = (
        KeyedWindow.of(members, ["label"], ["seq"], stored=True)
        .earlier(n_earlier=total("1L"))
        .rows
    )
    return select_columns(
        salted_join(ranked, groups, ["label"], "inner", hot_groups),
        "txn_id",
        "group_id",
        "group_size",
        replay_no="coalesce(n_earlier, 0) + 1",
    )
