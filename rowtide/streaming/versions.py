"""Track every version of each row with its validity interval (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.functions.sql import ident
from rowtide.operators.capture import row_changes
from rowtide.operators.changelog import IS_AFTER
from rowtide.operators.ordered import KeyedWindow, running_last
from rowtide.operators.rows import extend, select_columns, union
from rowtide.operators.skew import KeySet
from rowtide.sinks.keyed_table import DELETED, KeyedTable, prepare_upserts
from rowtide.sources.snapshots import (
    SnapshotSource,
    filter_after_marks,
    snapshot_to_changelog,
)
from rowtide.streaming.changes import ChangeBatch, consume_changes, load_snapshots
from rowtide.streaming.progress import Progress
from rowtide.workspace import checkpointed, materialize_with_metrics


class VersionTable(KeyedTable):
    """History table with one row per after image, valid from ``from_seq`` and ``valid_from`` until its key's next change.

    A change that only removes a key is stored as a tombstone, which is hidden from readers but still closes
    the previous version. A late change can only make a version end earlier, so the stored copy of
    a version with the earliest end takes precedence, regardless of write order.
    """

    def __init__(self, spark: SparkSession, path: str, table: SourceTable):
        super().__init__(spark, path, [*table.keys, "from_seq"], for_lookups=True)
        self._table = table

    def follow(
        self, feed: DataFrame, source: SnapshotSource, progress: Progress
    ) -> StreamingQuery:
        positions = load_snapshots(source, [self._table], progress, self._load)
        return consume_changes(
            filter_after_marks(row_changes(feed), positions),
            [self._table],
            progress,
            self._apply,
        )

    def _load(
        self, table: SourceTable, snapshot_df: DataFrame, position: SnapshotPosition
    ) -> None:
        entries = self._entries(snapshot_to_changelog(snapshot_df, table, position))
        if self.exists():
            self._slot_in(entries, label=None)
        else:
            open_entries = extend(
                entries, _end="cast(NULL AS struct<seq: bigint, at: timestamp_ltz>)"
            )
            self.upsert(self._versions_of(open_entries), unique=table.keys_are_unique)

    def _apply(self, batch: ChangeBatch) -> None:
        if batch.has(self._table):
            self._slot_in(self._entries(batch.images(self._table)), batch.label)

    def _slot_in(self, entries: DataFrame, label: str | None) -> None:
        """Upsert new history entries and any stored versions whose validity interval they shorten."""
        key_columns = list(self._table.keys)
        entries, metrics = materialize_with_metrics(
            checkpointed, entries, first="coalesce(min(from_seq), 0)"
        )
        recent_versions = self.stored().filter(
            f"to_seq IS NULL OR to_seq >= {metrics['first']}"
        )
        matching_versions = select_columns(
            KeySet(
                select_columns(entries, *key_columns), range_of=key_columns[0]
            ).select(recent_versions),
            *self._table.column_names,
            "from_seq",
            "valid_from",
            _opens=f"NOT {DELETED}",
            _stored="struct(to_seq)",
        )
        window = KeyedWindow.of(
            union([entries, matching_versions]),
            key_columns,
            ["from_seq", "_opens"],
            once_per=["from_seq"],
        )
        entries_with_end = window.later(
            _end=running_last("struct(from_seq AS seq, valid_from AS at)")
        ).rows
        is_new_or_shortened = (
            "_stored IS NULL OR NOT _stored.to_seq <=> least(_stored.to_seq, _end.seq)"
        )
        self.upsert(
            self._versions_of(entries_with_end.filter(is_new_or_shortened)),
            label,
            unique=True,
        )

    def _entries(self, images: DataFrame) -> DataFrame:
        """Convert row images to history entries, setting the non-key columns of before images to null."""
        keys = self._table.keys
        value_exprs = {
            name: f"if({IS_AFTER}, {ident(name)}, NULL)"
            for name in self._table.column_names
            if name not in keys
        }
        return select_columns(
            images,
            *keys,
            **value_exprs,
            from_seq="_seq",
            valid_from="_committed_at",
            _opens=IS_AFTER,
        )

    def _versions_of(self, entries_with_end: DataFrame) -> DataFrame:
        interval_exprs = {
            "from_seq": "from_seq",
            "to_seq": "_end.seq",
            "valid_from": "valid_from",
            "valid_to": "_end.at",
            "is_current": "_end IS NULL",
        }
        value_exprs = {name: ident(name) for name in self._table.column_names}
        return prepare_upserts(
            entries_with_end,
            value_exprs | interval_exprs,
            {"ends_first": "~_end.seq"},
            "NOT _opens",
        )
