"""Replicate source tables to mirror tables in the data lake."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import Catalog, SnapshotPosition, SourceTable
from rowtide.filesystem import escape_path_segment
from rowtide.functions.sql import ident, is_in, literal
from rowtide.functions.wire import default_value
from rowtide.operators.capture import (
    SKIP_DELETES,
    matches_fully,
    filter_events,
    row_changes,
    skip_operations,
)
from rowtide.operators.changelog import (
    IS_AFTER,
    conform_images,
    to_upsert_changelog,
    to_changelog,
)
from rowtide.operators.columns import widen_decimals
from rowtide.operators.rows import extend, select_columns, repartition_scan, update
from rowtide.operators.validation import rejection_reason_expr
from rowtide.sinks.keyed_table import (
    METADATA_COLUMNS,
    DELETED,
    POSITION,
    KeyedTable,
    UpsertTarget,
)
from rowtide.sources.envelopes import parse_messages
from rowtide.sources.snapshots import (
    SnapshotSource,
    filter_after_marks,
    snapshot_to_changelog,
)
from rowtide.streaming.changes import (
    ChangeBatch,
    apply_valid_changes,
    consume_changes,
    load_snapshots,
    changelog_to_upserts,
)
from rowtide.streaming.progress import Progress
from rowtide.workspace import cached, run_in_parallel

# Prepended to the source table name to form the mirror table name.
MIRROR_PREFIX = "ods_sync_"

# Opens a target table given its name and key columns.
TargetFactory = Callable[[str, Sequence[str]], UpsertTarget]

_TABLES_JUDGED_TOGETHER = 8


def get_mirror_name(table: SourceTable) -> str:
    return MIRROR_PREFIX + table.name


def get_mirror_path(base_path: str, table: SourceTable) -> str:
    return f"{base_path}/{escape_path_segment(get_mirror_name(table))}"


def sync_database(
    feed: DataFrame,
    source: SnapshotSource,
    database: str,
    target: str | TargetFactory,
    progress: Progress,
    *,
    tables: str | Sequence[str] | None = None,
    patterns: Sequence[str] | None = None,
    skipped_ops: Collection[str] = SKIP_DELETES,
    primary_keys: bool = False,
    wide_decimals: bool = True,
    fill_defaults: bool = False,
) -> StreamingQuery | None:
    """Sync each table of a database to ``ods_sync_<table>`` using snapshots and a single change stream.

    ``tables`` lists the tables to mirror, and ``patterns`` filters them by a full match on ``db.table``.
    A table's snapshot is loaded if the checkpoint has no snapshot position for it or its mirror is missing. A newly
    added table is therefore backfilled without reloading the others, and any post-snapshot changes that the job
    has already read past are replayed for it. If the checkpoint is lost, new snapshots are upserted into the existing mirrors.

    When deletes are skipped, rows are never removed from a mirror, even if an update changes their key. With
    ``primary_keys``, mirrors are keyed on the source primary key instead of ``id``. With ``fill_defaults``,
    null and missing values get the column default. Does nothing and returns None if no tables match.
    """
    catalog_tables = source.catalog.tables(database, tables)
    captured_tables = [
        table for table in catalog_tables if patterns is None or table.matches(patterns)
    ]
    if primary_keys:
        captured_tables = [table.with_primary_key() for table in captured_tables]
    if not captured_tables:
        return None
    validate_mirror_tables(captured_tables)
    mirrors = {
        table: _open_mirror(progress.spark, target, table) for table in captured_tables
    }
    loaded_positions: dict[SourceTable, SnapshotPosition] = {}

    def upsert_images(
        table: SourceTable,
        images: DataFrame,
        label: str | None = None,
        unique: bool = False,
    ) -> None:
        upserts = changelog_to_upserts(
            _with_defaults(images, table) if fill_defaults else images,
            table.column_names,
        )
        mirrors[table].upsert(
            widen_decimals(upserts) if wide_decimals else upserts, label, unique=unique
        )

    def load_snapshot(
        table: SourceTable, snapshot_df: DataFrame, position: SnapshotPosition
    ) -> None:
        delivery_columns = {"_msg_no": "0L"} if "msg_no" in feed.columns else {}
        upsert_images(
            table,
            extend(
                snapshot_to_changelog(snapshot_df, table, position), **delivery_columns
            ),
            unique=table.keys_are_unique,
        )
        loaded_positions[table] = position

    def apply_batch(batch: ChangeBatch) -> None:
        def merge_table(table: SourceTable) -> None:
            upsert_images(
                table,
                batch.images(table).filter(IS_AFTER if "d" in skipped_ops else "TRUE"),
                batch.label,
            )

        run_in_parallel(
            progress.spark,
            (
                partial(merge_table, table)
                for table in captured_tables
                if batch.has(table)
            ),
        )

    def replay_changes(_: object) -> None:
        _stream_table_changes(
            changes, loaded_positions, progress.from_the_start(), apply_batch
        )

    changes = skip_operations(feed, skipped_ops)
    missing_tables = [table for table, mirror in mirrors.items() if not mirror.exists()]
    on_loaded = replay_changes if progress.has_read() else None
    positions = load_snapshots(
        source,
        captured_tables,
        progress,
        load_snapshot,
        again=missing_tables,
        finish=on_loaded,
    )
    return _stream_table_changes(changes, positions, progress, apply_batch)


def with_last_seq(mirror: KeyedTable) -> DataFrame:
    """Read a mirror with ``last_seq``, the log position of each row's latest change."""
    return extend(mirror.live_versions(), last_seq=f"{POSITION}.seq").drop(
        *METADATA_COLUMNS
    )


def read_with_soft_deletes(mirror: KeyedTable) -> DataFrame:
    """Read a mirror that applies deletes as a soft-delete table: deleted rows are flagged and keep their last values."""
    return select_columns(
        mirror.versions(),
        *mirror.schema.names,
        is_deleted=DELETED,
        deleted_at=f"if({DELETED}, {POSITION}.committed_at, NULL)",
        last_seq=f"{POSITION}.seq",
    )


def sync_shards(
    feed: DataFrame,
    catalog: Catalog,
    database: str,
    pattern: str,
    target: UpsertTarget,
    progress: Progress,
) -> StreamingQuery:
    """Sync all tables whose name fully matches ``pattern`` into one table, keyed on ``shard`` and the source key.

    The schema is the union of the shards' columns in the catalog. Shards not yet in the catalog are
    also synced, with nulls for values that do not conform to that schema.
    """
    shards = catalog.matching(database, pattern)
    if not shards:
        raise LookupError(
            f"the catalog has no table in {database} that matches {pattern}"
        )
    wire_formats = {
        name: wire_format
        for shard in shards
        for name, wire_format in shard.forms().items()
    }
    columns = {"shard": "_table_name"} | {name: ident(name) for name in wire_formats}

    def apply_batch(batch: ChangeBatch) -> None:
        images = conform_images(to_changelog(batch.changes), wire_formats)
        target.upsert(changelog_to_upserts(images, columns), batch.label)

    changes = row_changes(feed).filter(
        f"db_name = {literal(database)} AND {matches_fully('table_name', pattern)}"
    )
    return consume_changes(changes, shards, progress, apply_batch)


def sync_from_messages(
    messages: DataFrame, table: SourceTable, target: UpsertTarget, progress: Progress
) -> StreamingQuery:
    """Sync a mirror, including deletes, from raw CDC envelopes containing both snapshot reads and changes."""
    quarantine = progress.quarantine(["msg_no"])

    def merge_changes(valid_df: DataFrame, label: str) -> None:
        target.upsert(
            changelog_to_upserts(
                to_upsert_changelog(valid_df, table), table.column_names
            ),
            label,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        relevant_df = parse_messages(repartition_scan(batch_df)).filter(
            f"NOT is_envelope OR ({table.condition} AND op IS NOT NULL)"
        )
        reason_expr = f"if(is_envelope, {rejection_reason_expr([('TRUE', table)])}, 'no_envelope')"
        with cached(extend(relevant_df, reason=reason_expr)) as validated_df:
            rejected_df = select_columns(
                validated_df.filter("reason IS NOT NULL"),
                "msg_no",
                "arrived_at",
                "payload",
                "reason",
            )
            tasks = [
                partial(merge_changes, validated_df.filter("reason IS NULL"), label),
                partial(quarantine.insert, rejected_df),
            ]
            run_in_parallel(progress.spark, tasks)

    return progress.follow(messages, process_batch)


def validate_mirror_tables(tables: Sequence[SourceTable]) -> None:
    """Validate key columns and mirror name uniqueness up front, so the job fails before any table is written."""
    tables_by_mirror: dict[str, SourceTable] = {}
    for table in tables:
        table.forms(table.keys)
        if (
            existing := tables_by_mirror.setdefault(get_mirror_name(table), table)
        ) != table:
            raise ValueError(
                f"{existing.path} and {table.path} would share the mirror {get_mirror_name(table)}"
            )


def _stream_table_changes(
    changes: DataFrame,
    positions: Mapping[SourceTable, SnapshotPosition],
    progress: Progress,
    apply_batch: Callable[[ChangeBatch], object],
) -> StreamingQuery:
    """Consume changes after the snapshot positions, like ``consume_changes``, for independent tables.

    Each batch is sorted by table once and validated a few tables at a time. Each chunk skips the cached blocks of
    all other tables, so the per-row cost does not depend on the number of tables.
    """
    if len(positions) <= _TABLES_JUDGED_TOGETHER:
        return consume_changes(
            filter_after_marks(changes, positions), positions, progress, apply_batch
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            repartition_scan(batch_df).sortWithinPartitions("table_name"), fill=False
        ) as sorted_df:
            table_ids = set(
                select_columns(sorted_df, "db_name", "table_name").distinct().collect()
            )
            batch_tables = sorted(
                (table for table in positions if table.identity in table_ids),
                key=lambda table: table.name,
            )
            for start in range(0, max(len(batch_tables), 1), _TABLES_JUDGED_TOGETHER):
                chunk_positions = {
                    table: positions[table]
                    for table in batch_tables[start : start + _TABLES_JUDGED_TOGETHER]
                }
                apply_valid_changes(
                    filter_after_marks(sorted_df, chunk_positions),
                    label,
                    chunk_positions,
                    progress,
                    apply_batch,
                )

    databases, table_names = map(
        sorted, map(set, zip(*(table.identity for table in positions)))
    )
    prefilter = f"{is_in('db_name', databases)} AND {is_in('table_name', table_names)}"
    return progress.follow(filter_events(changes, prefilter), process_batch)


def _with_defaults(images: DataFrame, table: SourceTable) -> DataFrame:
    default_exprs = {
        column.name: f"coalesce({ident(column.name)}, {default_value(column.default, column.form)})"
        for column in table.columns
        if column.default is not None
    }
    return update(images, **default_exprs)


def _open_mirror(
    spark: SparkSession, target: str | TargetFactory, table: SourceTable
) -> UpsertTarget:
    if callable(target):
        return target(get_mirror_name(table), table.keys)
    return KeyedTable(spark, get_mirror_path(target, table), table.keys)
