"""Table snapshots and the transition from a snapshot to the change log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import Catalog, SnapshotPosition, SourceTable
from rowtide.functions.json_encode import json_object
from rowtide.functions.sql import any_of, ident, literal
from rowtide.functions.wire import is_integer, to_lake_value, to_wire_value
from rowtide.operators.capture import filter_events
from rowtide.operators.changelog import (
    SNAPSHOT,
    to_upsert_changelog,
    deduplicate_images,
)
from rowtide.operators.rows import select_columns, union
from rowtide.operators.validation import valid_changes


class SnapshotSource(Protocol):
    """A database whose tables can be read in bulk."""

    catalog: Catalog

    def mark(self, table: SourceTable) -> SnapshotPosition:
        """Return the log position for a snapshot of the table. Call this before reading the snapshot."""

    def snapshot(self, table: SourceTable) -> DataFrame:
        """Return all rows of the table."""


class LogOnly:
    """A ``SnapshotSource`` for tables whose full history is in the log.

    Snapshots are empty and positioned before every change.
    """

    def __init__(self, spark: SparkSession, tables: Iterable[SourceTable]):
        self.spark, self.catalog = spark, Catalog(tables)

    def mark(self, table: SourceTable) -> SnapshotPosition:
        return SnapshotPosition(-(2**63), 0)

    def snapshot(self, table: SourceTable) -> DataFrame:
        column_exprs = {
            name: f"cast(NULL AS {wire_format.lake_type})"
            for name, wire_format in table.forms().items()
        }
        return select_columns(self.spark.range(0, numPartitions=1), **column_exprs)


def read_snapshot_feed(
    source: SnapshotSource, database: str, tables: str | Sequence[str] | None = None
) -> DataFrame:
    """Read a database, or the listed tables, as one feed of ``r`` envelopes in the log's wire format."""
    if not source.catalog.tables(database):
        raise LookupError(f"unknown database {database}")
    positions = {
        table: source.mark(table)
        for table in source.catalog.tables(database, tables or None)
    }
    return union(
        snapshot_to_envelopes(source.snapshot(table), table, position)
        for table, position in positions.items()
    )


def snapshot_to_envelopes(
    df: DataFrame, table: SourceTable, position: SnapshotPosition
) -> DataFrame:
    """Convert a table's snapshot rows to ``r`` envelopes at the snapshot position."""
    wire_formats = table.forms()
    df = select_columns(
        df,
        **{
            name: to_wire_value(
                ident(name), df.schema[name].dataType, wire_formats[name]
            )
            for name in wire_formats
        },
    )
    has_row_id = any(
        (column.name,) == table.keys and is_integer(column.type_name)
        for column in table.columns
    )
    return select_columns(
        df,
        db_name=literal(table.database),
        table_name=literal(table.name),
        row_id=f"try_cast({ident(table.keys[0]) if has_row_id else 'NULL'} AS bigint)",
        op="'r'",
        seq=f"{position.seq}L",
        committed_at=f"timestamp_micros({position.micros})",
        after_image=json_object(
            df.schema,
            verbatim=[
                name
                for name, wire_format in wire_formats.items()
                if wire_format.is_number_text
            ],
        ),
    )


def snapshot_to_changelog(
    df: DataFrame,
    table: SourceTable,
    position: SnapshotPosition,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Convert snapshot rows to a typed changelog of read events at the snapshot position."""
    timestamp_expr = f"timestamp_micros({position.micros})"
    return select_columns(
        df,
        _seq=f"{position.seq}L",
        _sub_seq=str(SNAPSHOT),
        _op="'r'",
        _committed_at=timestamp_expr,
        _arrived_at=timestamp_expr,
        **{
            name: to_lake_value(ident(name), df.schema[name].dataType, wire_format)
            for name, wire_format in table.forms(columns).items()
        },
    )


def filter_after_marks(
    feed: DataFrame, positions: Mapping[SourceTable, SnapshotPosition]
) -> DataFrame:
    """Return the given tables' events that come after their respective snapshot positions."""
    return filter_events(
        feed,
        any_of(
            f"{table.condition} AND seq > {position.seq}"
            for table, position in positions.items()
        ),
    )


def history(
    feed: DataFrame,
    source: SnapshotSource,
    table: SourceTable,
    columns: Sequence[str] | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return a typed changelog of a table's snapshot and its valid changes after the snapshot position.

    Changes are converted with ``to_upsert_changelog``. Duplicates do not affect a replay, so they are kept
    unless ``distinct`` is set.
    """
    position = source.mark(table)
    snapshot = snapshot_to_changelog(source.snapshot(table), table, position, columns)
    changelog = to_upsert_changelog(
        valid_changes(filter_after_marks(feed, {table: position}), table),
        table,
        columns,
    )
    changelog = select_columns(changelog, *snapshot.columns)
    return snapshot.union(deduplicate_images(changelog) if distinct else changelog)
