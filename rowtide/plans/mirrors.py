"""Plans that maintain mirrors of source tables from change streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import SourceTable
from rowtide.functions.sql import ident, literal
from rowtide.operators.changelog import to_upsert_changelog
from rowtide.operators.rows import select_columns, union
from rowtide.plans import courier
from rowtide.plans.billing import BILLS, CONTRACTS, DATABASE, BillingRun
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.snapshots import LogOnly, filter_after_marks
from rowtide.streaming.changes import changelog_to_upserts, snapshot_to_upserts
from rowtide.streaming.ddl_sync import sync_applying_ddl
from rowtide.streaming.mirror import (
    get_mirror_name,
    get_mirror_path,
    sync_database,
    sync_from_messages,
    sync_shards,
    read_with_soft_deletes,
    with_last_seq,
)
from rowtide.streaming.new_fields import get_added_columns, sync_with_new_fields
from rowtide.streaming.versions import VersionTable


def database_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every billing table from its snapshot and the change stream. Deletes are skipped, so no row is removed."""
    run = BillingRun(spark, folder)
    sync_database(run.log_stream, run, DATABASE, run.lake, run.progress())
    return run.read_mirrors()


def database_sync_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every billing table, applying deletes and primary key changes."""
    run = BillingRun(spark, folder)
    sync_database(
        run.log_stream, run, DATABASE, run.lake, run.progress(), skipped_ops=()
    )
    return run.read_mirrors()


def ddl_applying_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every billing table, applying all row changes as well as the log's schema changes and truncations."""
    run = BillingRun(spark, folder)
    sync_applying_ddl(run.log_stream, run, DATABASE, run.lake, run.progress())
    return run.read_mirrors()


def migration_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the billing mirrors through a schema migration that renames, swaps and retypes columns and sets defaults."""
    run = BillingRun(spark, folder)
    feed = union(map(run.stream, ("change_log", "migration_log", "migration_ddl")))
    sync_applying_ddl(feed, run, DATABASE, run.lake, run.progress())
    return run.read_mirrors()


def logical_type_sync(
    spark: SparkSession,
    folder: str,
    tables: Sequence[SourceTable] = courier.TABLES,
    patterns: Sequence[str] = (r"courier\.trip_[a-z]+", r"courier\.hand.*"),
) -> DataFrame:
    """Mirror the matching courier tables from their log, decoding temporal logical types and filling in defaults."""
    run = BillingRun(spark, folder)
    source = LogOnly(spark, tables)
    feed = run.stream("migration_log")
    sync_database(
        feed,
        source,
        courier.DATABASE,
        run.lake,
        run.progress(),
        patterns=patterns,
        fill_defaults=True,
    )

    def read_mirror(table: SourceTable) -> DataFrame:
        rows = with_last_seq(
            KeyedTable(spark, get_mirror_path(run.lake, table), table.keys)
        )
        return rows.selectExpr(f"{literal(get_mirror_name(table))} AS mirror", "*")

    return union(read_mirror(table) for table in tables if table.matches(patterns))


def soft_delete_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the bills with soft deletes: rows deleted at the source are retained and flagged."""
    run = BillingRun(spark, folder)
    sync_database(
        run.log_stream,
        run,
        DATABASE,
        run.lake,
        run.progress(),
        tables=[BILLS],
        skipped_ops=(),
        wide_decimals=False,
    )
    return read_with_soft_deletes(run.mirror(BILLS))


def mirror_with_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the contracts, adding a column for each new field. The result includes ``channel`` and ``branch_no``."""
    run = BillingRun(spark, folder)
    table = run.table(CONTRACTS)
    mirror = run.mirror(CONTRACTS)
    sync_with_new_fields(run.log_stream, run, table, mirror, run.progress())
    added_columns = get_added_columns(mirror)
    field_exprs = {
        field: ident(added_columns[field]) if field in added_columns else "string(NULL)"
        for field in ("channel", "branch_no")
    }
    return select_columns(mirror.read(), *table.column_names, **field_exprs)


def sharded_tables_merge(
    spark: SparkSession, folder: str, pattern: str = "notice_[0-9]{2}"
) -> DataFrame:
    """Sync all notice shards into one table, keyed on shard and id."""
    run = BillingRun(spark, folder)
    merged = run.keyed_table("notice", ["shard", "id"])
    sync_shards(run.log_stream, run.catalog, "notify", pattern, merged, run.progress())
    return with_last_seq(merged)


def raw_feed_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the payments directly from raw envelope payloads."""
    run = BillingRun(spark, folder)
    mirror = run.keyed_table(get_mirror_name(run.payments))
    sync_from_messages(
        run.stream("wire_messages"), run.payments, mirror, run.progress()
    )
    output_columns = (
        "detail_id",
        "trace_no",
        "attempts",
        "amount",
        "settled",
        "pay_way",
        "value_day",
        "created_at",
        "paid_at",
    )
    return select_columns(with_last_seq(mirror), "id", *output_columns, "last_seq")


def changelog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the contracts snapshot into a table, then upsert all subsequent changes in one batch."""
    run = BillingRun(spark, folder)
    table = run.table(CONTRACTS)
    target = run.mirror(CONTRACTS)
    snapshot_mark = run.mark(table)
    target.upsert(
        snapshot_to_upserts(run.snapshot(table), table, snapshot_mark), unique=True
    )
    changes = filter_after_marks(run.valid_changes(CONTRACTS), {table: snapshot_mark})
    target.upsert(
        changelog_to_upserts(to_upsert_changelog(changes, table), table.column_names)
    )
    return with_last_seq(target)


def row_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an SCD Type 2 history of the contracts, with a validity interval for each version."""
    run = BillingRun(spark, folder)
    versions = VersionTable(
        spark, run.output("contract_versions"), run.table(CONTRACTS)
    )
    versions.follow(run.log_stream, run, run.progress())
    return versions.read()
