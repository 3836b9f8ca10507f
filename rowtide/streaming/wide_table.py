"""Join master and detail change streams in tumbling windows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.functions.sql import ident
from rowtide.functions.temporal import MICROS_PER_SECOND
from rowtide.operators.capture import SKIP_DELETES, filter_by_tables, skip_operations
from rowtide.operators.changelog import to_typed_changelog
from rowtide.operators.columns import build_conform_exprs
from rowtide.operators.master_detail import (
    WINDOW_JOIN_KEYS,
    DETAIL_ORDER,
    MASTER_ORDER,
    MasterDetail,
)
from rowtide.operators.rows import extend, get_latest_per_key, select_columns, union
from rowtide.operators.skew import join_in_blocks, lookup_join, covering_range_predicate
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.exports import print_rows
from rowtide.sinks.keyed_table import UpsertTarget, prepare_upserts
from rowtide.sources.snapshots import (
    SnapshotSource,
    filter_after_marks,
    snapshot_to_changelog,
)
from rowtide.streaming.changes import ChangeBatch, consume_changes, load_snapshots
from rowtide.streaming.progress import Progress
from rowtide.workspace import run_in_parallel

# Version ordering for a wide row: the latest window wins, then the latest detail, then the latest master.
PAIR_POSITION_COLUMNS = {
    name.lstrip("_"): name for name in ("_window", *DETAIL_ORDER, *MASTER_ORDER)
}

_EITHER_IS_NEW = "_master_is_new OR _detail_is_new"


def sync_wide_table(
    feed: DataFrame,
    master_detail: MasterDetail,
    target: UpsertTarget,
    progress: Progress,
    *,
    snapshots: SnapshotSource | None = None,
    skipped_ops: Collection[str] = SKIP_DELETES,
    echo: bool = False,
) -> StreamingQuery:
    """Join master and detail images within each window and upsert the results into an existing table.

    The target schema determines the columns, and each upsert replaces the whole row. Unless deletes are skipped,
    a delete on either side of a pair removes the row. Without ``snapshots``, the entire log is consumed. Windows
    never close, so images that arrive late or after a restart are still joined. ``echo`` also
    prints the joined rows.
    """
    schema = target.schema
    join_state = {
        master_detail.master: BatchTable(
            progress.spark,
            progress.state_path("masters"),
            _get_latest_masters,
            sorted_by="_window",
        ),
        master_detail.detail: BatchTable(
            progress.spark, progress.state_path("details"), sorted_by="_window"
        ),
    }

    def upsert_joined_rows(joined_df: DataFrame, label: str | None = None) -> None:
        upserts = prepare_upserts(
            joined_df,
            build_conform_exprs(joined_df, schema),
            PAIR_POSITION_COLUMNS,
            deleted="_master_deleted OR _detail_deleted",
        )
        target.upsert(upserts, label)
        if echo:
            print_rows(upserts)

    def load_snapshot(
        table: SourceTable, snapshot_df: DataFrame, position: SnapshotPosition
    ) -> None:
        images = snapshot_to_changelog(
            snapshot_df, table, position, master_detail.columns_for(table, schema.names)
        )
        join_state[table].append(master_detail.in_cells(images, table, schema.names))

    def join_snapshots(positions: Mapping[SourceTable, SnapshotPosition]) -> None:
        if (
            len(
                {
                    position.micros
                    // (master_detail.window_seconds * MICROS_PER_SECOND)
                    for position in positions.values()
                }
            )
            == 1
        ):
            upsert_joined_rows(
                lookup_join(
                    join_state[master_detail.detail].stored(),
                    join_state[master_detail.master].stored(),
                    WINDOW_JOIN_KEYS,
                    "inner",
                    stored=True,
                )
            )

    def apply_batch(batch: ChangeBatch) -> None:
        def store_new_images(table: SourceTable) -> DataFrame:
            images = batch.images(
                table,
                master_detail.columns_for(table, schema.names),
                also_by=[master_detail.join_column(table)],
            )
            windowed_df = master_detail.in_cells(images, table, schema.names)
            return join_state[table].append(
                (
                    _get_latest_masters(windowed_df)
                    if table == master_detail.master
                    else windowed_df
                ),
                batch.label,
            )

        masters, details = _get_join_candidates(join_state, store_new_images, batch)
        upsert_joined_rows(
            lookup_join(
                details, masters, WINDOW_JOIN_KEYS, "inner", stored=True
            ).filter(_EITHER_IS_NEW),
            batch.label,
        )

    changes = filter_by_tables(skip_operations(feed, skipped_ops), master_detail.tables)
    if snapshots is not None:
        changes = filter_after_marks(
            changes,
            load_snapshots(
                snapshots,
                master_detail.tables,
                progress,
                load_snapshot,
                finish=join_snapshots,
            ),
        )
    return consume_changes(changes, master_detail.tables, progress, apply_batch)


def join_in_windows(
    feed: DataFrame,
    master_detail: MasterDetail,
    columns: Sequence[str],
    target: BatchTable,
    progress: Progress,
) -> StreamingQuery:
    """Append every pair of master and detail images, of any row kind, with the same join key and window.

    Each pair is written once, with both log positions, ``window_start`` and the joined row's ``columns``.
    """
    join_state = {
        master_detail.master: progress.journal("masters", MASTER_ORDER, "_window"),
        master_detail.detail: progress.journal("details", DETAIL_ORDER, "_window"),
    }
    output_exprs = {name.lstrip("_"): name for name in (*MASTER_ORDER, *DETAIL_ORDER)}
    output_exprs |= {"window_start": "timestamp_micros(_window)"} | {
        name: ident(name) for name in columns
    }

    def apply_batch(batch: ChangeBatch) -> None:
        def store_new_images(table: SourceTable) -> DataFrame:
            images = to_typed_changelog(
                batch.changes, table, master_detail.columns_for(table, columns)
            )
            return join_state[table].record(
                master_detail.in_cells(images, table, columns), batch.label
            )

        masters, details = _get_join_candidates(join_state, store_new_images, batch)
        joined_dfs = [
            join_in_blocks(masters.filter("_master_is_new"), details, WINDOW_JOIN_KEYS)
        ]
        if join_state[master_detail.master].stored_before(batch.label) is not None:
            joined_dfs.append(
                join_in_blocks(
                    masters.filter("NOT _master_is_new"),
                    details.filter("_detail_is_new"),
                    WINDOW_JOIN_KEYS,
                )
            )
        target.append(select_columns(union(joined_dfs), **output_exprs), batch.label)

    return consume_changes(
        filter_by_tables(feed, master_detail.tables),
        master_detail.tables,
        progress,
        apply_batch,
    )


def _get_latest_masters(masters: DataFrame) -> DataFrame:
    """Return the latest master per join key and window. It supersedes the rest, so ``sync_wide_table`` need not join all pairs."""
    return get_latest_per_key(masters, WINDOW_JOIN_KEYS, MASTER_ORDER)


def _get_join_candidates(
    join_state: Mapping[SourceTable, BatchTable],
    store_new_images: Callable[[SourceTable], DataFrame],
    batch: ChangeBatch,
) -> tuple[DataFrame, DataFrame]:
    """Store the batch's images and return them as (masters, details), along with earlier images in the other side's new windows."""

    def update_state(table: SourceTable) -> tuple[DataFrame, str]:
        new_df = store_new_images(table)
        return new_df, covering_range_predicate(new_df, "_window")

    def build_join_side(
        flag_column: str, new_df: DataFrame, state_table: BatchTable, window_filter: str
    ) -> DataFrame:
        dfs = [extend(new_df, **{flag_column: "TRUE"})]
        if (previous_df := state_table.stored_before(batch.label)) is not None:
            dfs.append(
                extend(previous_df.filter(window_filter), **{flag_column: "FALSE"})
            )
        return union(dfs)

    results = run_in_parallel(
        batch.changes.sparkSession,
        (partial(update_state, table) for table in join_state),
    )
    (new_masters, master_window_filter), (new_details, detail_window_filter) = results
    master_state, detail_state = join_state.values()
    return (
        build_join_side(
            "_master_is_new", new_masters, master_state, detail_window_filter
        ),
        build_join_side(
            "_detail_is_new", new_details, detail_state, master_window_filter
        ),
    )
