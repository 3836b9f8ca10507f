"""Table mirrors that apply schema changes, truncations and row changes in log order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.ddl import build_create_statement
from rowtide.functions.images import parsed
from rowtide.functions.sql import ident, literal
from rowtide.operators.changelog import BEFORE, SNAPSHOT, to_changelog
from rowtide.operators.rows import extend, select_columns, repartition_scan, union
from rowtide.operators.timeline import TableTimeline
from rowtide.operators.validation import rejection_reason_expr
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.keyed_table import DELETED, POSITION, KeyedTable, prepare_upserts
from rowtide.sources.snapshots import (
    SnapshotSource,
    filter_after_marks,
    snapshot_to_envelopes,
)
from rowtide.streaming.changes import load_snapshots, snapshot_to_upserts
from rowtide.streaming.mirror import validate_mirror_tables, get_mirror_path
from rowtide.streaming.progress import Progress
from rowtide.workspace import cached, run_in_parallel

# Truncations have the operation code t. All other schema events carry a DDL statement.
_IS_SCHEMA_EVENT = "(ddl IS NOT NULL OR op <=> 't')"
_IS_ROW_CHANGE = "op != 't'"


def refused_statements(progress: Progress) -> AppendTable:
    """Return the table of statements that ``sync_applying_ddl`` rejected at processing time, each with a ``reason``."""
    return AppendTable(progress.spark, f"{progress.path}/refused_statements", ["seq"])


def sync_applying_ddl(
    feed: DataFrame,
    source: SnapshotSource,
    database: str,
    target: str,
    progress: Progress,
    *,
    tables: str | Sequence[str] | None = None,
) -> StreamingQuery | None:
    """Mirror a database, applying deletes, truncations and column additions, drops, renames and type changes.

    Each row's latest image is stored separately from the mirror and parsed with the schema in effect at its
    log position, so schema events apply in log order even if they arrive out of order. The mirror is rebuilt
    from those images only when an event changes existing rows; a new index or nullable column needs no
    rebuild. Statements that cannot be applied are skipped and recorded in ``refused_statements``.
    """
    captured_tables = source.catalog.tables(database, tables)
    if not captured_tables:
        return None
    validate_mirror_tables(captured_tables)
    mirrors = {
        table: _SchemaEvolvingMirror(table, target, progress)
        for table in captured_tables
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(repartition_scan(batch_df), fill=False) as events:
            table_event_types = set(
                select_columns(
                    events, "db_name", "table_name", is_event=_IS_SCHEMA_EVENT
                )
                .distinct()
                .collect()
            )
            batch_mirrors = [
                mirror
                for table, mirror in mirrors.items()
                if table.identity in {row[:2] for row in table_event_types}
            ]
            altered_mirrors = [
                mirror
                for mirror in batch_mirrors
                if (*mirror.table.identity, True) in table_event_types
            ]
            tasks = (
                partial(
                    mirror.alter if mirror in altered_mirrors else mirror.merge,
                    events,
                    label,
                )
                for mirror in batch_mirrors
            )
            run_in_parallel(progress.spark, tasks)
            if rejected_ddl := [
                (*mirror.table.identity, *entry)
                for mirror in altered_mirrors
                for entry in mirror.timeline.refused
            ]:
                schema = "db_name string, table_name string, seq bigint, ddl string, reason string"
                refused_statements(progress).insert(
                    events.sparkSession.createDataFrame(rejected_ddl, schema)
                )
            rules = [
                rule
                for mirror in batch_mirrors
                for rule in mirror.timeline.validation_rules()
            ]
            validated_df = extend(
                events.filter(_IS_ROW_CHANGE), reason=rejection_reason_expr(rules)
            )
            progress.quarantine().insert(validated_df.filter("reason IS NOT NULL"))

    positions = load_snapshots(
        source,
        captured_tables,
        progress,
        lambda table, snapshot, position: mirrors[table].load(snapshot, position),
    )
    return progress.follow(filter_after_marks(feed, positions), process_batch)


class _SchemaEvolvingMirror:
    """One table's mirror, with the latest row images and schema events needed to rebuild it."""

    def __init__(self, table: SourceTable, target: str, progress: Progress):
        self.table = table
        self._mirror = KeyedTable(
            progress.spark, get_mirror_path(target, table), table.keys
        )
        self._last_images = KeyedTable(
            progress.spark, progress.state_path(f"images.{table.path}"), table.keys
        )
        self._events = AppendTable(
            progress.spark, progress.state_path(f"events.{table.path}"), ["seq"]
        )
        self._quarantine = progress.quarantine()
        self._timeline: TableTimeline | None = None

    @property
    def timeline(self) -> TableTimeline:
        self._timeline = self._timeline or self._read_timeline()
        return self._timeline

    def load(self, snapshot: DataFrame, position: SnapshotPosition) -> None:
        """Store the snapshot and its schema, since the catalog may report a newer schema after a restart."""
        create_event = {
            "seq": f"{position.seq}L",
            "ddl": literal(build_create_statement(self.table)),
            "batch": "'load'",
        }
        self._events.insert(
            select_columns(
                snapshot.sparkSession.range(1, numPartitions=1), **create_event
            )
        )
        unique = self.table.keys_are_unique
        snapshot_images = extend(
            snapshot_to_envelopes(snapshot, self.table, position),
            sub_seq=str(SNAPSHOT),
            image="after_image",
        )
        self._last_images.replace(self._keyed_images(snapshot_images), unique=unique)
        self._mirror.replace(
            snapshot_to_upserts(snapshot, self.table, position), unique=unique
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch that has only row changes for this table."""
        self._mirror.upsert(
            self._typed(self._remember(batch_df, label)), label, unique=True
        )

    def alter(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch with schema events, rewriting only the rows they may affect."""
        schema_events = batch_df.filter(
            f"{self.table.condition} AND {_IS_SCHEMA_EVENT}"
        )
        self._events.insert(
            select_columns(schema_events, "seq", "ddl", batch=literal(label))
        )
        self._timeline = None
        rewrite_condition = self.timeline.rereads_since(
            self._read_timeline(without_batch=label), f"{POSITION}.seq"
        )
        if rewrite_condition is None:
            # Retry quarantined changes, which may have arrived before the schema event that makes them valid.
            retry_dfs = (
                [self._quarantine.read().drop("reason")]
                if self._quarantine.exists()
                else []
            )
            self._remember(union([batch_df, *retry_dfs]), label)
            self._mirror.replace(
                self._typed(self._last_images.versions()), label, unique=True
            )
        else:
            images = union(
                [
                    self._remember(batch_df, label),
                    self._last_images.stored().filter(rewrite_condition),
                ]
            )
            self._mirror.upsert(self._typed(images), label)

    def _remember(self, events: DataFrame, label: str) -> DataFrame:
        changes = events.filter(f"{self.table.condition} AND {_IS_ROW_CHANGE}")
        valid_df = changes.filter(
            f"{rejection_reason_expr(self.timeline.validation_rules())} IS NULL"
        )
        return self._last_images.upsert(
            self._keyed_images(to_changelog(valid_df)), label
        )

    def _keyed_images(self, changelog: DataFrame) -> DataFrame:
        key_fields = parsed("image", self.table.forms(self.table.keys))
        column_exprs = {
            key: f"{key_fields}.{ident(key)}" for key in self.table.keys
        } | {"_image": "image"}
        position = {name: name for name in ("seq", "sub_seq", "committed_at")}
        return prepare_upserts(
            changelog, column_exprs, position, deleted=f"sub_seq = {BEFORE}"
        )

    def _typed(self, versions: DataFrame) -> DataFrame:
        images = select_columns(
            versions, "_image", POSITION, DELETED, _seq=f"{POSITION}.seq"
        )
        return select_columns(
            self.timeline.as_of_today(images),
            *self.timeline.column_names,
            POSITION,
            DELETED,
        )

    def _read_timeline(self, without_batch: str = "") -> TableTimeline:
        """Replay the stored DDL statements without collecting them all at once. Only the latest truncation matters."""
        events = select_columns(
            self._events.read().filter(f"batch != {literal(without_batch)}"),
            "seq",
            "ddl",
        )
        last_truncation = select_columns(
            events.filter("ddl IS NULL"), seq="max(seq)", ddl="'TRUNCATE'"
        ).filter("seq IS NOT NULL")
        statements = (
            events.filter("ddl IS NOT NULL").union(last_truncation).orderBy("seq")
        )
        return TableTimeline(self.table, statements.toLocalIterator())
