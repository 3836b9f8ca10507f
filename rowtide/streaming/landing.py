"""Jobs that write each stream event exactly once, despite redeliveries and restarts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import Catalog, SourceTable
from rowtide.functions.sql import is_in
from rowtide.functions.temporal import MILLIS_PER_DAY
from rowtide.operators.capture import (
    SKIP_DELETES,
    is_captured,
    filter_by_tables,
    row_changes,
    schema_changes,
    skip_operations,
)
from rowtide.operators.changelog import to_iso_changelog, to_changelog
from rowtide.operators.rows import (
    aggregate,
    extend,
    select_columns,
    repartition_scan,
    union,
)
from rowtide.operators.validation import validate_changes
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.batch_table import BatchTable
from rowtide.sources.envelopes import parse_envelopes, parse_messages
from rowtide.streaming.changes import ChangeBatch, consume_changes
from rowtide.streaming.progress import Progress
from rowtide.workspace import cached, run_in_parallel

_ARRIVAL = {"arrived_micros": "unix_micros(arrived_at)"}
_DAY_MICROS = 1000 * MILLIS_PER_DAY


def audit_schema_changes(
    feed: DataFrame, database: str, target: AppendTable, progress: Progress
) -> StreamingQuery:
    """Append a database's DDL events, unparsed, to an audit table keyed on ``seq``."""
    events = select_columns(
        schema_changes(feed, database),
        "seq",
        "db_name",
        "table_name",
        "committed_at",
        "ddl",
    )
    return progress.follow(events, lambda batch_df, label: target.insert(batch_df))


def quarantine_changes(
    feed: DataFrame, catalog: Catalog, target: AppendTable, progress: Progress
) -> StreamingQuery:
    """Append invalid changes from all databases, with their images and a ``reason``, to a table keyed on ``seq``."""
    return progress.follow(
        validate_changes(row_changes(feed), catalog).rejected,
        lambda batch_df, label: target.insert(batch_df),
    )


def routes_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for ``route_by_table``, partitioned by ``route=<db>.<table>`` and then by day."""
    return AppendTable(
        spark,
        path,
        ["seq", "sub_seq"],
        stamp="arrived_micros",
        partition_by=["route"],
        stamps_per_folder=_DAY_MICROS,
    )


def route_by_table(
    feed: DataFrame,
    tables: Sequence[SourceTable],
    routes: AppendTable,
    progress: Progress,
) -> StreamingQuery:
    """Fan out a feed into one changelog partition per table. Unlisted tables are skipped; images are not validated."""
    changelog = to_changelog(filter_by_tables(feed, tables))
    routed_df = select_columns(
        changelog,
        "seq",
        "sub_seq",
        "row_kind",
        "image",
        **_ARRIVAL,
        route="concat(db_name, '.', table_name)",
    )
    return progress.follow(routed_df, lambda batch_df, label: routes.insert(batch_df))


def export_iso_changelog(
    feed: DataFrame,
    tables: Sequence[SourceTable],
    target: BatchTable,
    progress: Progress,
    skipped_ops: Collection[str] = SKIP_DELETES,
) -> StreamingQuery:
    """Export the tables' valid changes as a changelog with ISO-formatted dates and times in its row images."""
    journal = progress.journal("seen", ["seq"], "arrived_micros")

    def export_batch(batch: ChangeBatch) -> None:
        changes = extend(batch.changes, **_ARRIVAL)
        batch_tables = [table for table in tables if batch.has(table)] or tables[:1]
        changelogs = (
            to_iso_changelog(
                journal.unseen(changes.filter(table.condition), batch.label), table
            )
            for table in batch_tables
        )
        write_changelog = partial(target.append, union(changelogs), batch.label)
        write_journal = partial(
            journal.append, select_columns(changes, "seq", *_ARRIVAL), batch.label
        )
        run_in_parallel(progress.spark, [write_changelog, write_journal])

    return consume_changes(
        filter_by_tables(skip_operations(feed, skipped_ops), tables),
        tables,
        progress,
        export_batch,
    )


def land_envelopes(
    messages: DataFrame,
    database: str,
    target: BatchTable,
    progress: Progress,
    skipped_ops: Collection[str] = SKIP_DELETES,
    patterns: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append one database's full envelopes, including schema changes, and quarantine malformed messages.

    If ``patterns`` is given, include only tables whose ``db.table`` name fully matches one of them.
    """
    capture_condition = f"{is_captured(database, patterns)} AND (op IS NULL OR NOT {is_in('op', skipped_ops)})"
    columns = (
        "msg_no",
        "table_name",
        "seq",
        "committed_at",
        "op",
        "ddl",
        "before_image",
        "after_image",
        "payload",
    )
    quarantine = progress.quarantine(["msg_no"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            parse_messages(repartition_scan(batch_df)).filter(
                f"NOT is_envelope OR ({capture_condition})"
            )
        ) as parsed_df:
            write_envelopes = partial(
                target.append,
                select_columns(parsed_df.filter("is_envelope"), *columns),
                label,
            )
            rejected_df = select_columns(
                parsed_df.filter("NOT is_envelope"),
                "msg_no",
                "arrived_at",
                "payload",
                reason="'no_envelope'",
            )
            run_in_parallel(
                progress.spark,
                [write_envelopes, partial(quarantine.insert, rejected_df)],
            )

    return progress.follow(messages, process_batch)


class MessageDeduplicator:
    """Deduplicates an at-least-once message stream into a table of unique envelopes and counts their deliveries.

    Duplicates are identified by the SHA-256 digest of the payload. The deduplication window is unbounded.
    """

    def __init__(self, path: str, progress: Progress):
        self.envelopes = AppendTable(
            progress.spark,
            path,
            ["seq", "digest"],
            stamp="committed_micros",
            stamps_per_folder=_DAY_MICROS,
        )
        self._counts = BatchTable(
            progress.spark, progress.state_path("deliveries"), self._merged
        )
        self._progress = progress

    def follow(self, messages: DataFrame) -> StreamingQuery:
        return self._progress.follow(messages, self._on_batch)

    def read(self) -> DataFrame:
        """Return each envelope's first delivery, ``seq``, ``n_deliveries`` and ``last_msg_no``."""
        return self._counts.read().selectExpr(
            "first.*", "seq", "n AS n_deliveries", "last AS last_msg_no"
        )

    def _on_batch(self, batch_df: DataFrame, label: str) -> None:
        envelopes = select_columns(
            parse_envelopes(repartition_scan(batch_df)),
            "msg_no",
            "arrived_at",
            "committed_at",
            "seq",
            "payload",
        )
        with cached(extend(envelopes, digest="unhex(sha2(payload, 256))")) as hashed_df:
            payloads = select_columns(
                hashed_df,
                "seq",
                "digest",
                "payload",
                committed_micros="unix_micros(committed_at)",
            )
            write_envelopes = partial(self.envelopes.insert, payloads)
            deliveries = select_columns(
                hashed_df,
                "seq",
                "digest",
                first="struct(msg_no, arrived_at)",
                n="1L",
                last="msg_no",
            )
            run_in_parallel(
                self._progress.spark,
                [
                    write_envelopes,
                    partial(self._counts.append, self._merged(deliveries), label),
                ],
            )

    @staticmethod
    def _merged(deliveries: DataFrame) -> DataFrame:
        return aggregate(
            deliveries,
            ["seq", "digest"],
            first="min(first)",
            n="sum(n)",
            last="max(last)",
        )
