"""Incremental sessionization of events that may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.sql import ident
from rowtide.operators.capture import SKIP_DELETES, filter_by_tables, skip_operations
from rowtide.operators.changelog import IS_AFTER
from rowtide.operators.cogroup import LineCogroup, ValueBalance, with_report
from rowtide.operators.master_detail import MasterDetail
from rowtide.operators.rows import aggregate, extend, select_columns, union, update
from rowtide.operators.sessions import LAST, START, SessionSummary
from rowtide.operators.skew import (
    KeySet,
    lookup_join,
    salted_join,
    materialize_with_hot_keys,
)
from rowtide.sinks.exports import print_rows
from rowtide.sinks.keyed_table import METADATA_COLUMNS, DELETED, WRITE_NO, KeyedTable
from rowtide.sources.lines import union_sides, with_line_numbers, parse_lines
from rowtide.streaming.changes import ChangeBatch, consume_changes
from rowtide.streaming.progress import Progress
from rowtide.workspace import (
    cached,
    checkpointed,
    run_in_parallel,
    materialize_with_metrics,
)

REPORT_KEYS = ("side", "line_no")

_LATEST_MASTER_AGGREGATES = {
    "master_value": "max_by(master_value, master_seq)",
    "master_seq": "max(master_seq)",
}


class SessionTable(KeyedTable):
    """Summaries of all sessions so far, including open ones. Scoped to a single job's checkpoint."""

    def __init__(self, progress: Progress, summary: SessionSummary):
        super().__init__(
            progress.spark,
            progress.state_path("sessions"),
            summary.row_key,
            for_lookups=True,
        )
        self._summary = summary

    def absorb(self, partial_sessions: DataFrame, label: str) -> DataFrame:
        """Merge a stored or cached batch of new partial sessions into the table and return the changed rows."""
        written_df = self.batch(label)
        if written_df is None:
            upserts = (
                self._revision(partial_sessions)
                if self.exists()
                else self._summary.merge(partial_sessions)
            )
            written_df = self.upsert(upserts, label, unique=True)
        return _get_active_rows(written_df)

    def around(self, changed_df: DataFrame) -> DataFrame:
        """Return all rows of the sessions changed by the last batch, flagging the rows it wrote with ``is_new``."""
        parts = self.parts()
        if len(parts) == 1:
            return extend(changed_df, is_new="TRUE")
        versions = self.versions(
            KeySet(select_columns(changed_df, START, self._summary.key), range_of=START)
        )
        return _get_active_rows(
            extend(versions, is_new=f"{WRITE_NO} = {parts[-1].last}")
        )

    def _revision(self, partial_sessions: DataFrame) -> DataFrame:
        """Build upserts for the rows affected by new partial sessions, re-keying rows whose session now starts earlier.

        A session's other rows are untouched, so a long-running session is not rewritten on every batch.
        """
        summary = self._summary
        session_keys = [START, self._summary.key]
        assigned_df = checkpointed(
            summary.place(
                union(
                    [
                        partial_sessions,
                        extend(self._bounds_near(partial_sessions), _old_start=START),
                    ]
                )
            )
        )
        start_changes = select_columns(
            assigned_df.filter(f"_old_start != {START}"),
            summary.key,
            _new_start=START,
            **{START: "_old_start"},
        )
        stale_df, hot_keys = materialize_with_hot_keys(
            self._rows_with(select_columns(start_changes, *session_keys)), session_keys
        )
        rekeyed_df = update(
            salted_join(stale_df, start_changes, session_keys, "inner", hot_keys),
            **{START: "_new_start"},
        )
        additions = union([assigned_df.filter("_old_start IS NULL"), rekeyed_df])
        merged_df = summary.combine(
            union([additions, self._rows_with(select_columns(additions, *self.keys))])
        )
        return union(
            [
                extend(merged_df, **{DELETED: "FALSE"}),
                select_columns(stale_df, *self.keys, **{DELETED: "TRUE"}),
            ]
        )

    def _bounds_near(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the first and last arrival time of each stored session that may merge with its key's partial sessions."""
        key = self._summary.key
        gap = self._summary.gap_micros
        key_ranges = aggregate(
            partial_sessions,
            [key],
            _low=f"min({START}) - {gap}",
            _high=f"max({LAST}) + {gap}",
        )
        key_ranges, bounds = materialize_with_metrics(
            checkpointed,
            key_ranges,
            low="coalesce(min(_low), 0)",
            high="coalesce(max(_high), 0)",
        )
        candidates = select_columns(self.stored(), key, START, LAST).filter(
            f"{LAST} >= {bounds['low']} AND {START} <= {bounds['high']}"
        )
        overlapping_df = lookup_join(
            candidates, key_ranges, [key], "inner", stored=True
        ).filter(f"{LAST} >= _low AND {START} <= _high")
        return checkpointed(
            aggregate(overlapping_df, [START, key], **{LAST: f"max({LAST})"})
        )

    def _rows_with(self, keys_df: DataFrame) -> DataFrame:
        return _get_active_rows(self.versions(KeySet(keys_df, range_of=START)))


def _get_active_rows(versions: DataFrame) -> DataFrame:
    return versions.filter(f"NOT {DELETED}").drop(*METADATA_COLUMNS)


def process_line_streams(
    left: DataFrame,
    right: DataFrame,
    progress: Progress,
    apply_batch: Callable[[DataFrame, str], object],
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Parse two line streams and pass each batch to ``apply_batch``. Malformed lines are quarantined, or fail the job if ``strict``."""
    quarantine = progress.quarantine(["line_no", "side"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(with_line_numbers(batch_df)) as lines:
            parsed_df, malformed_df = parse_lines(lines, strict=strict)
            run_in_parallel(
                progress.spark,
                [
                    partial(apply_batch, parsed_df, label),
                    partial(quarantine.insert, malformed_df),
                ],
            )

    return progress.follow(union_sides(left, right), process_batch)


def track_line_sessions(
    left: DataFrame,
    right: DataFrame,
    grouping: LineCogroup | ValueBalance,
    progress: Progress,
) -> StreamingQuery:
    """Maintain the sessions of two line streams in ``SessionTable(progress, grouping.summary)``."""
    sessions = SessionTable(progress, grouping.summary)
    return process_line_streams(
        left,
        right,
        progress,
        lambda lines, label: sessions.absorb(grouping.pieces(lines), label),
    )


def report_arrivals(
    left: DataFrame,
    right: DataFrame,
    output_path: str,
    progress: Progress,
    *,
    gap_seconds: int = 30,
    strict: bool = False,
    echo: bool = False,
) -> StreamingQuery:
    """Write a cumulative report for each line, covering both sides of its session up to that line.

    Reports are stored in a ``KeyedTable`` keyed on ``REPORT_KEYS``. A late-arriving line updates the reports of
    subsequent lines; earlier reports are not rewritten. ``echo`` also prints the reports.
    """
    cogroup = LineCogroup(gap_seconds)
    sessions = SessionTable(progress, cogroup.summary)
    reports = KeyedTable(progress.spark, output_path, REPORT_KEYS)

    def apply_batch(lines: DataFrame, label: str) -> None:
        affected_sessions = sessions.around(
            sessions.absorb(cogroup.pieces(lines), label)
        )
        running_reports = with_report(
            cogroup.running(cogroup.gathered(affected_sessions, "is_new"))
        )
        written_df = reports.upsert(
            select_columns(running_reports, *REPORT_KEYS, "line_key", "report"),
            label,
            unique=True,
        )
        if echo:
            print_rows(written_df.drop(*METADATA_COLUMNS))

    return process_line_streams(left, right, progress, apply_batch, strict=strict)


class EditSessions:
    """Sessionizes changes to a master row and its details, so related edits stay together across window boundaries."""

    def __init__(
        self,
        master_detail: MasterDetail,
        master_column: str,
        progress: Progress,
        gap_seconds: int = 30,
    ):
        """``master_column`` is reported with its value from the session's latest master change."""
        self._pair = master_detail
        self._master_column = master_column
        self._progress = progress
        measures = {"n_changes": "sum(n_changes)", **_LATEST_MASTER_AGGREGATES}
        self._summary = SessionSummary(
            "master_id", measures, ("is_master", "row_id"), gap_seconds
        )
        self._sessions = SessionTable(progress, self._summary)

    def follow(
        self, feed: DataFrame, skipped_ops: Collection[str] = SKIP_DELETES
    ) -> StreamingQuery:
        master_detail = self._pair
        progress = self._progress
        (detail_key,) = master_detail.detail.keys
        journal = progress.journal("seen", ["event_id"], START)

        def to_partial_sessions(images: DataFrame, **column_exprs: str) -> DataFrame:
            return self._summary.pieces(
                images.filter(IS_AFTER),
                "_arrived_at",
                "_seq",
                n_changes="1L",
                **column_exprs,
            )

        def apply_batch(batch: ChangeBatch) -> None:
            masters = to_partial_sessions(
                batch.images(
                    master_detail.master,
                    [master_detail.master_key, self._master_column],
                ),
                master_id=ident(master_detail.master_key),
                is_master="TRUE",
                row_id=ident(master_detail.master_key),
                master_seq="_seq",
                master_value=ident(self._master_column),
            )
            details = to_partial_sessions(
                batch.images(
                    master_detail.detail, [detail_key, master_detail.foreign_key]
                ),
                master_id=ident(master_detail.foreign_key),
                is_master="FALSE",
                row_id=ident(detail_key),
            )
            deduplicated_df = journal.record(
                union([masters, details.filter("master_id IS NOT NULL")]), batch.label
            )
            self._sessions.absorb(deduplicated_df, batch.label)

        return consume_changes(
            filter_by_tables(skip_operations(feed, skipped_ops), master_detail.tables),
            master_detail.tables,
            progress,
            apply_batch,
        )

    def read(self) -> DataFrame:
        """Return one row per master and session, with its bounds, ``n_masters`` and ``n_details`` change counts, and ``n_detail_rows``."""
        counts = {
            "n_masters": "sum(if(is_master, n_changes, 0))",
            "n_details": "sum(if(is_master, 0, n_changes))",
            "n_detail_rows": "count_if(NOT is_master)",
        }
        sessions = aggregate(
            self._sessions.read(),
            ["master_id", START],
            **{LAST: f"max({LAST})"},
            **counts,
            **_LATEST_MASTER_AGGREGATES,
        )
        return select_columns(
            sessions,
            **{self._pair.foreign_key: "master_id"},
            **self._summary.bounds,
            **{name: name for name in counts},
            **{self._master_column: "master_value"},
        )
