"""Plans that read, filter, flatten, parse and republish change feeds."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import capture, changelog
from rowtide.operators.columns import widen_decimals
from rowtide.operators.replay import compact_log
from rowtide.operators.rows import extend, select_columns
from rowtide.operators.validation import (
    validate_changes,
    split_by_reason,
    with_rejection_reason,
)
from rowtide.plans.billing import ACCOUNTS, BILLS, CONTRACTS, DATABASE, BillingRun
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.exports import export_parquet
from rowtide.sources.snapshots import read_snapshot_feed
from rowtide.streaming import landing
from rowtide.workspace import checkpointed


def database_snapshot(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    tables: str | None = None,
) -> DataFrame:
    """Read every table of a database into one feed of snapshot envelopes, in the change log's wire format."""
    return read_snapshot_feed(BillingRun(spark, folder), database, tables)


def snapshot_then_log(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the accounts snapshot and all subsequent changes, excluding deletes, into one feed."""
    run = BillingRun(spark, folder)
    images = run.history(ACCOUNTS, distinct=True).filter(changelog.IS_AFTER)
    return images.selectExpr(
        "_seq AS seq",
        "_op AS op",
        "_committed_at AS committed_at",
        *run.table(ACCOUNTS).column_names,
    )


def capture_filter(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    patterns: Sequence[str] | None = (r"billing\.data", r"billing\.acc.*"),
    skipped_ops: Collection[str] = capture.SKIP_DELETES,
) -> DataFrame:
    """Filter the server's change feed by database, table patterns and operation type."""
    filtered = capture.capture(
        BillingRun(spark, folder).log, database, patterns, skipped_ops
    )
    return capture.deduplicate_events(
        select_columns(
            filtered,
            "seq",
            "table_name",
            "op",
            "before_image",
            "after_image",
            "arrived_at",
        )
    )


def skip_operations(
    spark: SparkSession,
    folder: str,
    skipped_ops: Collection[str] = capture.SKIP_DELETES,
) -> DataFrame:
    """Return the changes from all databases, excluding ``skipped_ops`` (deletes by default)."""
    filtered = capture.skip_operations(BillingRun(spark, folder).log, skipped_ops)
    return capture.deduplicate_events(
        select_columns(
            filtered, "seq", "db_name", "table_name", "op", "row_id", "committed_at"
        )
    )


def envelope_to_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the feed into inserts, before images, after images and deletes. Unknown operations are quarantined."""
    run = BillingRun(spark, folder)
    changes = capture.row_changes(run.log)
    run.quarantine().insert(changelog.find_unknown_operations(changes))
    images = changelog.to_changelog(capture.deduplicate_events(changes))
    return select_columns(
        images,
        "seq",
        "sub_seq",
        "db_name",
        "table_name",
        "row_kind",
        "image",
        "arrived_at",
    )


def split_master_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Split the changelog into contract and bill images by join key, dropping bills with no contract id."""
    run = BillingRun(spark, folder)
    join_sides = run.contracts_and_bills.split(
        capture.deduplicate_events(run.valid_changes(CONTRACTS, BILLS))
    )
    return select_columns(
        join_sides, "seq", "sub_seq", "side", "join_key", "row_kind", "image"
    )


def changelog_to_typed(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse the bills changelog with the catalog schema. Invalid changes are quarantined, or fail a ``strict`` run."""
    run = BillingRun(spark, folder)
    table = run.table(BILLS)
    validated = checkpointed(
        with_rejection_reason(capture.filter_by_tables(run.log, [table]), [table])
    )
    valid, rejected = split_by_reason(validated, strict=strict)
    run.quarantine().insert(rejected)
    images = widen_decimals(
        changelog.to_typed_changelog(capture.deduplicate_events(valid), table)
    )
    return images.selectExpr(
        "_seq AS seq",
        "_sub_seq AS sub_seq",
        "_row_kind AS row_kind",
        *table.column_names,
    )


def conform_source_types(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each payment message's row from its declared source types to the corresponding lake types."""
    run = BillingRun(spark, folder)
    table = run.payments
    changes = capture.skip_operations(run.envelopes.filter(table.condition))
    validated = checkpointed(with_rejection_reason(changes.drop("payload"), [table]))
    run.quarantine(["msg_no"]).insert(validated.filter("reason IS NOT NULL"))
    after_images = changelog.to_typed_changelog(
        validated.filter("reason IS NULL"), table
    ).filter(changelog.IS_AFTER)
    return after_images.selectExpr("_msg_no AS msg_no", *table.column_names)


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Conform contract and bill images to the schema of the existing wide table."""
    run = BillingRun(spark, folder)
    target_schema = run.read("dwd_contract_bills").schema
    changes = capture.skip_operations(run.valid_changes(CONTRACTS, BILLS))
    images = capture.deduplicate_events(
        select_columns(changes, "seq", image="after_image")
    )
    return select_columns(
        changelog.conform_to_target(images, target_schema).withColumnRenamed(
            "_seq", "seq"
        ),
        "seq",
        *target_schema.names,
    )


def log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compacted log with the latest image or tombstone per key, partitioned by database and table."""
    run = BillingRun(spark, folder)
    compacted = compact_log(
        validate_changes(capture.row_changes(run.log), run.catalog).accepted
    )
    # Partition on copies of the name columns, since partition paths cannot distinguish empty strings from null.
    with_partition_columns = extend(compacted, database="db_name", table="table_name")
    return export_parquet(
        with_partition_columns, run.output("compacted_log"), ["database", "table"]
    ).drop("database", "table")


def schema_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an audit table of the billing database's DDL events."""
    run = BillingRun(spark, folder)
    audit = AppendTable(spark, run.output("schema_changes"), ["seq"])
    landing.audit_schema_changes(run.log_stream, DATABASE, audit, run.progress())
    return audit.read()


def change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every change that a sync could not apply, with its rejection reason."""
    run = BillingRun(spark, folder)
    quarantine = run.quarantine()
    landing.quarantine_changes(run.log_stream, run.catalog, quarantine, run.progress())
    return select_columns(
        quarantine.read(), "seq", "db_name", "table_name", "op", "reason"
    )


def route_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Route the multi-table change stream to one directory per catalog table."""
    run = BillingRun(spark, folder)
    routes = landing.routes_table(spark, run.output("routes"))
    landing.route_by_table(
        run.log_stream, run.catalog.user_tables(), routes, run.progress()
    )
    return select_columns(routes.read(), "route", "seq", "sub_seq", "row_kind", "image")


def changelog_iso_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the billing changelog as JSON Lines, with dates and timestamps as ISO strings."""
    run = BillingRun(spark, folder)
    sink = BatchTable(spark, run.output("changelog"), file_format="json")
    landing.export_iso_changelog(run.log_stream, run.tables, sink, run.progress())
    return sink.read()


def raw_envelope_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the payment database's raw envelopes without splitting them into row kinds."""
    run = BillingRun(spark, folder)
    sink = BatchTable(spark, run.output("envelopes"))
    landing.land_envelopes(run.stream("wire_messages"), "pay", sink, run.progress())
    return sink.read()


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw envelopes and report the delivery count for each."""
    run = BillingRun(spark, folder)
    deduplicator = landing.MessageDeduplicator(run.output("envelopes"), run.progress())
    deduplicator.follow(run.stream("wire_messages"))
    return deduplicator.read()
