"""Shared steps for change stream jobs: load the initial snapshots, then consume valid changes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.operators.changelog import IS_BEFORE, to_upsert_changelog
from rowtide.operators.rows import select_columns, repartition_scan
from rowtide.operators.validation import with_rejection_reason
from rowtide.sinks.keyed_table import prepare_upserts
from rowtide.sources.snapshots import SnapshotSource, snapshot_to_changelog
from rowtide.streaming.progress import Progress
from rowtide.workspace import cached, run_in_parallel

# Ordering fields for the versions of a mirrored row. The commit time is included for downstream readers.
LOG_POSITION = {"seq": "_seq", "sub_seq": "_sub_seq", "committed_at": "_committed_at"}
# Raw messages may share a log position (e.g. snapshot reads), so break ties by delivery order.
MESSAGE_POSITION = {"seq": "_seq", "msg_no": "_msg_no"} | LOG_POSITION


def changelog_to_upserts(
    changelog: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Convert a typed changelog to upserts: an after image writes its row and a before image deletes it."""
    return prepare_upserts(
        changelog,
        columns,
        MESSAGE_POSITION if "_msg_no" in changelog.columns else LOG_POSITION,
        IS_BEFORE,
    )


def snapshot_to_upserts(
    df: DataFrame,
    table: SourceTable,
    position: SnapshotPosition,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Convert snapshot rows to upserts that supersede changes up to ``position`` and are superseded by later ones."""
    return changelog_to_upserts(
        snapshot_to_changelog(df, table, position, columns),
        columns or table.column_names,
    )


@dataclass(frozen=True)
class ChangeBatch:
    """The valid changes of one micro-batch. Duplicates may occur within and across batches."""

    changes: DataFrame
    label: str
    _tables: Collection[tuple[str, str]]

    def has(self, table: SourceTable) -> bool:
        return table.identity in self._tables

    def images(
        self,
        table: SourceTable,
        columns: Iterable[str] | None = None,
        also_by: Collection[str] = (),
    ) -> DataFrame:
        """Return one table's row images, as produced by ``to_upsert_changelog``."""
        return to_upsert_changelog(self.changes, table, columns, also_by)


def load_snapshots(
    source: SnapshotSource,
    tables: Sequence[SourceTable],
    progress: Progress,
    load: Callable[[SourceTable, DataFrame, SnapshotPosition], object],
    *,
    again: Collection[SourceTable] = (),
    finish: Callable[[Mapping[SourceTable, SnapshotPosition]], object] | None = None,
) -> dict[SourceTable, SnapshotPosition]:
    """Call ``load`` for each snapshot this job has not loaded yet, and return all tables' snapshot positions.

    Tables in ``again`` are always reloaded. The optional ``finish`` callback runs after the loads, and
    no snapshot is checkpointed as loaded until it completes.
    """
    positions = {
        table: None if table in again else progress.saved_mark(table)
        for table in tables
    }
    pending_tables = [
        table for table, position in positions.items() if position is None
    ]

    def load_table(table: SourceTable) -> None:
        positions[table] = source.mark(table)
        load(table, source.snapshot(table), positions[table])
        if finish is None:
            progress.save_mark(table, positions[table])

    run_in_parallel(
        progress.spark, (partial(load_table, table) for table in pending_tables)
    )
    if pending_tables and finish is not None:
        finish(positions)
        for table in pending_tables:
            progress.save_mark(table, positions[table])
    return positions


def consume_changes(
    changes: DataFrame,
    tables: Collection[SourceTable],
    progress: Progress,
    apply_batch: Callable[[ChangeBatch], object],
) -> StreamingQuery:
    """Validate a change stream against the tables, quarantine invalid changes and pass the rest to ``apply_batch``."""
    return progress.follow(
        changes,
        lambda batch_df, label: apply_valid_changes(
            repartition_scan(batch_df), label, tables, progress, apply_batch
        ),
    )


def apply_valid_changes(
    changes: DataFrame,
    label: str,
    tables: Collection[SourceTable],
    progress: Progress,
    apply_batch: Callable[[ChangeBatch], object],
) -> None:
    """Process one micro-batch for ``consume_changes``.

    Quarantined rows are keyed on ``msg_no`` for raw messages and on ``seq`` otherwise.
    """
    with cached(with_rejection_reason(changes, tables), fill=False) as validated_df:
        valid_df = validated_df.filter("reason IS NULL").drop("reason")
        rejected_df = validated_df.filter("reason IS NOT NULL")
        # All rejected rows map to null, regardless of their source table.
        tables_df = select_columns(
            validated_df, name="if(reason IS NULL, struct(db_name, table_name), NULL)"
        ).distinct()
        batch_tables = {row.name for row in tables_df.collect()}
        tasks = [partial(apply_batch, ChangeBatch(valid_df, label, batch_tables))]
        if None in batch_tables:
            quarantine = progress.quarantine(
                ["msg_no" if "msg_no" in validated_df.columns else "seq"]
            )
            tasks.append(partial(quarantine.insert, rejected_df))
        run_in_parallel(validated_df.sparkSession, tasks)
