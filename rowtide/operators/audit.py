"""Audit checks that validate a changelog against itself, its snapshots and its catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rowtide.catalog import SnapshotPosition, SourceTable, merge_rules_by_schema
from rowtide.functions import wire
from rowtide.functions.binary import base64_text
from rowtide.functions.images import parsed
from rowtide.functions.json_text import field_names
from rowtide.functions.sql import (
    array,
    case_when,
    ident,
    quote_identifiers,
    let,
    literal,
    struct,
)
from rowtide.functions.temporal import MICROS_PER_SECOND, utc_date
from rowtide.operators.capture import deduplicate_events, row_changes
from rowtide.operators.changelog import (
    AFTER,
    BEFORE,
    IS_AFTER,
    IS_BEFORE,
    LOG_ORDER,
    to_upsert_changelog,
    to_changelog,
)
from rowtide.operators.ordered import KeyedWindow, highest, running_min, running_last
from rowtide.operators.rows import aggregate, extend, select_columns, union, unpack
from rowtide.operators.validation import valid_changes


def get_field_changes(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Return one row per valid update and changed catalog column, with the old and new values as strings.

    All tables must have the same key column names and types.
    """
    updates = with_differences(
        valid_changes(feed.filter("op = 'u'"), *tables), tables, with_key=True
    )
    deduplicated = deduplicate_events(
        select_columns(
            updates,
            "seq",
            "db_name",
            "table_name",
            "committed_at",
            "key",
            "differences",
        )
    )
    return deduplicated.selectExpr(
        "* EXCEPT (key, differences)", "key.*", "inline(differences)"
    )


def with_differences(
    changes: DataFrame,
    tables: Sequence[SourceTable],
    is_valid_update: str = "TRUE",
    *,
    with_key: bool = False,
) -> DataFrame:
    """Add a ``differences`` array with each changed column's name and values, for all tables in one pass."""

    def build_column_diff(name: str, wire_format: wire.WireFormat) -> str:
        old = f"_images.old.{ident(name)}"
        new = f"_images.new.{ident(name)}"
        to_text = (
            base64_text
            if wire_format is wire.BINARY
            else "try_cast({} AS string)".format
        )
        entry = struct(
            {
                "col_name": literal(name),
                "old_value": to_text(old),
                "new_value": to_text(new),
            }
        )
        return f"if({old} <=> {new}, NULL, {entry})"

    def build_row_diff(table: SourceTable) -> str:
        wire_formats = table.forms()
        column_diffs = ", ".join(
            build_column_diff(name, wire_format)
            for name, wire_format in wire_formats.items()
        )
        fields = {"differences": f"array_compact(array({column_diffs}))"}
        if with_key:
            fields["key"] = struct(
                {key: f"_images.new.{ident(key)}" for key in table.keys}
            )
        images_expr = struct(
            {
                "old": parsed("before_image", wire_formats),
                "new": parsed("after_image", wire_formats),
            }
        )
        return let("_images", images_expr, struct(fields))

    return unpack(
        changes,
        f"if({is_valid_update}, {_case_by_table(tables, build_row_diff)}, NULL)",
    )


def find_chain_breaks(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Return the row images that are inconsistent with the previous image for the same key.

    The ``problem`` column names the type of change that must be missing from the log between them.
    """

    def normalize_image(table: SourceTable) -> str:
        (key,) = table.keys
        return let(
            "_row",
            parsed("image", table.forms()),
            f"struct(_row.{ident(key)} AS id, to_json(_row) AS content)",
        )

    images = unpack(
        to_changelog(valid_changes(feed, *tables)),
        _case_by_table(tables, normalize_image),
    )
    images = select_columns(
        images, "seq", "sub_seq", "table_name", "id", "content", is_read="op = 'r'"
    )
    window = KeyedWindow.of(
        images, ["id", "table_name"], ["seq", "sub_seq"], once_per=["seq", "sub_seq"]
    )
    problem = case_when(
        [
            (f"sub_seq = {BEFORE} AND previous.sub_seq = {BEFORE}", "'lost_insert'"),
            (f"sub_seq = {BEFORE} AND previous.content != content", "'lost_update'"),
            (
                f"sub_seq = {AFTER} AND previous.sub_seq = {AFTER} AND NOT is_read",
                "'lost_delete'",
            ),
        ]
    )
    with_previous = window.earlier(
        previous=running_last("struct(seq, sub_seq, content)")
    ).rows
    findings = select_columns(
        with_previous,
        "seq",
        "sub_seq",
        "table_name",
        "id",
        problem=problem,
        previous_seq="previous.seq",
    )
    return findings.filter("problem IS NOT NULL")


def find_out_of_order_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that arrived strictly after a newer change to the same row."""
    key_columns = ["row_id", "db_name", "table_name"]
    changes = select_columns(
        row_changes(feed).filter("row_id IS NOT NULL"),
        "seq",
        *key_columns,
        at="unix_micros(arrived_at)",
    )
    seq_window = KeyedWindow.of(changes, key_columns, ["seq"], once_per=["seq"]).later(
        first_newer_at=running_min("at")
    )
    # Break ties by log position, so changes with the same arrival time never count as out of order.
    with_newest_seq = (
        seq_window.reordered(["at", "seq"]).earlier(newest_seq=highest("seq")).rows
    )
    return select_columns(
        with_newest_seq.filter("newest_seq > seq"),
        "seq",
        "db_name",
        "table_name",
        "row_id",
        "newest_seq",
        behind_micros="at - first_newer_at",
    )


def reconcile_with_snapshot(
    feed: DataFrame,
    snapshot: DataFrame,
    table: SourceTable,
    position: SnapshotPosition,
    snapshot_seconds: int = 3600,
) -> DataFrame:
    """Compare a snapshot with each row's state in the log at the snapshot position.

    Rows that changed while the snapshot was being read are excluded, since it may contain either state.
    """
    row_expr = f"struct({quote_identifiers(table.column_names)})"
    snapshot_end_micros = position.micros + snapshot_seconds * MICROS_PER_SECOND
    events_in_range = feed.filter(
        f"seq <= {position.seq} OR committed_at < timestamp_micros({snapshot_end_micros})"
    )
    latest_states = aggregate(
        to_upsert_changelog(valid_changes(events_in_range, table), table),
        table.keys,
        last_seq="max(_seq)",
        _logged=f"max_by(if({IS_AFTER}, {row_expr}, NULL), struct({quote_identifiers(LOG_ORDER)}))",
    )
    stable_states = latest_states.filter(f"last_seq <= {position.seq}")
    joined = stable_states.join(
        select_columns(snapshot, *table.keys, _seen=row_expr), list(table.keys), "left"
    )
    finding = case_when(
        [
            ("_logged <=> _seen", "'match'"),
            ("_logged IS NULL", "'not_deleted'"),
            ("_seen IS NULL", "'missing'"),
        ],
        "'differs'",
    )
    return select_columns(joined, *table.keys, "last_seq", finding=finding)


def detect_schema_drift(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Report fields that are ``added`` or ``absent`` in valid after images, relative to the catalog schema."""
    expected_fields = _case_by_table(tables, lambda table: array(table.column_names))
    fields_expr = (
        f"struct({field_names('after_image')} AS found, {expected_fields} AS listed)"
    )
    differences = select_columns(
        unpack(valid_changes(feed.filter("op != 'd'"), *tables), fields_expr),
        "seq",
        "db_name",
        "table_name",
        added="array_except(found, listed)",
        absent="array_except(listed, found)",
    )
    drifted_events = deduplicate_events(
        differences.filter("size(added) + size(absent) > 0")
    )
    by_drift_type = extend(drifted_events, drift="explode(array('added', 'absent'))")
    return aggregate(
        extend(by_drift_type, field_name="explode(if(drift = 'added', added, absent))"),
        ["db_name", "table_name", "field_name", "drift"],
        n_images="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )


def compute_control_totals(
    histories: Mapping[SourceTable, DataFrame],
    amount_columns: Mapping[SourceTable, str],
) -> DataFrame:
    """Compute the net change and closing value of the row count and total amount per table and UTC commit date.

    Deltas are computed from replayed row states rather than before images, so the totals match the mirror
    even when the log has gaps.
    """
    states = union(
        select_columns(
            images,
            *LOG_ORDER,
            table_name=literal(table.name),
            id=(
                quote_identifiers(table.keys)
                if len(table.keys) == 1
                else f"struct({quote_identifiers(table.keys)})"
            ),
            booked_on=utc_date("_committed_at"),
            is_entry=f"{IS_AFTER} OR _op = 'd'",
            state=f"if({IS_BEFORE}, NULL, coalesce({ident(amount_columns[table])}, 0))",
        )
        for table, images in histories.items()
    )
    window = KeyedWindow.of(states, ["id", "table_name"], LOG_ORDER, once_per=LOG_ORDER)
    daily_deltas = aggregate(
        window.earlier(previous=running_last("struct(state)")).rows,
        ["table_name", "booked_on"],
        n_entries="count_if(is_entry)",
        row_change="count(state) - count(previous.state)",
        money_change="sum(cast(coalesce(state, 0) - coalesce(previous.state, 0) AS decimal(38, 2)))",
    )
    running_window = "OVER (PARTITION BY table_name ORDER BY booked_on)"
    return extend(
        daily_deltas,
        closing_rows=f"sum(row_change) {running_window}",
        closing_money=f"sum(money_change) {running_window}",
    )


def _case_by_table(
    tables: Sequence[SourceTable], build_expr: Callable[[SourceTable], str]
) -> str:
    return case_when(
        (condition, build_expr(table))
        for condition, table in merge_rules_by_schema(
            (source.condition, source) for source in tables
        )
    )
