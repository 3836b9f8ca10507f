"""Incrementally maintained materialized views, where each batch rewrites only the affected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.functions.sql import ident
from rowtide.operators.capture import row_changes
from rowtide.operators.rows import aggregate, extend, select_columns, union
from rowtide.operators.skew import KeySet, salted_join, materialize_with_hot_keys
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.keyed_table import DELETED, KeyedTable, prepare_upserts
from rowtide.sources.snapshots import SnapshotSource, filter_after_marks
from rowtide.streaming.changes import (
    ChangeBatch,
    consume_changes,
    load_snapshots,
    changelog_to_upserts,
    snapshot_to_upserts,
)
from rowtide.streaming.progress import Progress
from rowtide.workspace import run_in_parallel


@dataclass(frozen=True)
class JoinStep:
    """One table in a chain of many-to-one joins."""

    table: SourceTable
    columns: Sequence[str]
    """Columns this table contributes to the joined row."""
    foreign_key: str | None = None
    """The column in ``columns`` that references the next table's key."""

    @property
    def key(self) -> str:
        (key,) = self.table.keys
        return key


class SourceReplica(KeyedTable):
    """The current rows of a source table, projected to the columns a view needs and sorted by key.

    Lookups by other columns, such as a foreign key, use a sorted secondary index that maps their values to row keys.
    A batch therefore reads a few pages per affected row instead of scanning the whole table.
    """

    def __init__(
        self,
        progress: Progress,
        table: SourceTable,
        columns: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        super().__init__(
            progress.spark,
            progress.state_path(table.path),
            table.keys,
            for_lookups=True,
        )
        self._table = table
        self._columns = list(dict.fromkeys([*table.keys, *columns]))
        self._pair = list(dict.fromkeys([*found_by, *table.keys]))
        index_path = progress.state_path(f"pairs.{table.path}")
        self._pairs = None
        if found_by:
            self._pairs = BatchTable(
                self.spark, index_path, lambda df: df.distinct(), sorted_by=found_by[0]
            )

    def load(self, snapshot_df: DataFrame, position: SnapshotPosition) -> None:
        upserts = snapshot_to_upserts(snapshot_df, self._table, position, self._columns)
        self._list_pairs(self.upsert(upserts, unique=self._table.keys_are_unique), None)

    def apply(self, batch: ChangeBatch) -> DataFrame:
        """Upsert a batch of changes and return the affected keys."""
        written_df = self.upsert(
            changelog_to_upserts(
                batch.images(self._table, self._columns), self._columns
            ),
            batch.label,
        )
        self._list_pairs(written_df, batch.label)
        return select_columns(written_df, *self.keys)

    def keys_ever_with(self, values: KeySet) -> DataFrame:
        """Return the keys whose ``found_by`` columns match one of ``values`` in any current or past version."""
        return select_columns(values.select(self._pairs.stored()), *self.keys)

    def _list_pairs(self, written_df: DataFrame, label: str | None) -> None:
        if self._pairs:
            self._pairs.append(select_columns(written_df, *self._pair), label)


def _build_key_set(keys_df: DataFrame) -> KeySet:
    return KeySet(keys_df, range_of=keys_df.columns[0])


def maintain_join_view(
    feed: DataFrame,
    source: SnapshotSource,
    join_steps: Sequence[JoinStep],
    target: KeyedTable,
    progress: Progress,
) -> StreamingQuery:
    """Maintain an unwindowed left join over a chain of tables, with one row per current row of the first table.

    A change to any table propagates to every row that references it, directly or transitively. A row that
    arrives before its parent is updated once the parent arrives.
    """
    replicas = {
        step.table: SourceReplica(
            progress,
            step.table,
            step.columns,
            [step.foreign_key] if step.foreign_key else (),
        )
        for step in join_steps
    }
    root = join_steps[0]

    def join_replicas(affected_keys: KeySet | None) -> DataFrame:
        joined_df = select_columns(
            replicas[root.table].versions(affected_keys), *root.columns, DELETED
        )
        for child, parent in pairwise(join_steps):
            joined_df, hot_keys = materialize_with_hot_keys(
                joined_df, [child.foreign_key]
            )
            parent_keys = affected_keys and _build_key_set(
                select_columns(joined_df, **{parent.key: ident(child.foreign_key)})
            )
            parent_df = (
                replicas[parent.table].versions(parent_keys).filter(f"NOT {DELETED}")
            )
            parent_df = select_columns(
                parent_df, *parent.columns, **{child.foreign_key: ident(parent.key)}
            )
            joined_df = salted_join(
                joined_df, parent_df, [child.foreign_key], "left", hot_keys
            )
        return select_columns(
            joined_df, *(name for step in join_steps for name in step.columns), DELETED
        )

    def apply_batch(batch: ChangeBatch) -> None:
        changed_keys = run_in_parallel(
            progress.spark,
            (partial(replicas[step.table].apply, batch) for step in join_steps),
        )
        # Propagate from the last table to the first: a row is affected if it changed or references an affected row.
        affected_keys = changed_keys.pop()
        for step in reversed(join_steps[:-1]):
            referencing_keys = replicas[step.table].keys_ever_with(
                _build_key_set(affected_keys.toDF(step.foreign_key))
            )
            affected_keys = union([changed_keys.pop(), referencing_keys])
        target.upsert(
            join_replicas(_build_key_set(affected_keys)), batch.label, unique=True
        )

    positions = load_snapshots(
        source,
        list(replicas),
        progress,
        lambda table, snapshot_df, position: replicas[table].load(
            snapshot_df, position
        ),
        finish=lambda positions: target.replace(join_replicas(None), unique=True),
    )
    return consume_changes(
        filter_after_marks(row_changes(feed), positions),
        replicas,
        progress,
        apply_batch,
    )


def maintain_aggregate_view(
    feed: DataFrame,
    source: SnapshotSource,
    table: SourceTable,
    input_columns: Sequence[str],
    measures: Mapping[str, str],
    target: KeyedTable,
    progress: Progress,
) -> StreamingQuery:
    """Maintain aggregates of a table's ``input_columns``, grouped by the target's keys and excluding null keys.

    Affected groups are recomputed from their current rows rather than adjusted using before images. As a result, any
    aggregate is supported, a maximum drops when its row is deleted, and a gap in the log causes no permanent drift.
    """
    group_keys = target.keys
    replica = SourceReplica(
        progress, table, [*group_keys, *input_columns], found_by=group_keys
    )
    keys_not_null = " AND ".join(f"{ident(name)} IS NOT NULL" for name in group_keys)

    def compute_aggregates(versions: DataFrame) -> DataFrame:
        return aggregate(
            versions.filter(f"NOT {DELETED} AND {keys_not_null}"),
            group_keys,
            **measures,
        )

    def apply_batch(batch: ChangeBatch) -> None:
        # Include earlier versions of the changed rows to find the groups they previously belonged to.
        affected_groups = _build_key_set(
            select_columns(
                _build_key_set(replica.apply(batch))
                .select(replica.stored())
                .filter(keys_not_null),
                *group_keys,
            )
        )
        group_rows = replica.versions(
            _build_key_set(replica.keys_ever_with(affected_groups))
        )
        recomputed_df = affected_groups.values.join(
            extend(compute_aggregates(group_rows), _has_rows="TRUE"), group_keys, "left"
        )
        target.upsert(
            prepare_upserts(
                recomputed_df, [*group_keys, *measures], deleted="_has_rows IS NULL"
            ),
            batch.label,
            unique=True,
        )

    positions = load_snapshots(
        source,
        [table],
        progress,
        lambda table, snapshot_df, position: replica.load(snapshot_df, position),
        finish=lambda positions: target.replace(
            compute_aggregates(replica.versions()), unique=True
        ),
    )
    return consume_changes(
        filter_after_marks(row_changes(feed), positions), [table], progress, apply_batch
    )
