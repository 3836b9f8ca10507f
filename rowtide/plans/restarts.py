"""Plans that stop and restart a sync job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.sql import case_when
from rowtide.operators.capture import filter_by_tables, skip_operations
from rowtide.operators.changelog import IS_AFTER, SNAPSHOT, to_typed_changelog
from rowtide.operators.columns import widen_decimals
from rowtide.operators.rows import select_columns, union
from rowtide.plans.billing import ACCOUNTS, BILLS, CONTRACTS, DATABASE, BillingRun
from rowtide.sinks.keyed_table import POSITION
from rowtide.sources.files import FEED_SCHEMA, read_parquet_stream
from rowtide.streaming.changes import changelog_to_upserts
from rowtide.streaming.mirror import sync_database, with_last_seq
from rowtide.streaming.wide_table import sync_wide_table


def resumable_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the bills, stop, and resume from the checkpoint. Return the mirror's contents at each ``stage``."""
    run = BillingRun(spark, folder)
    before_stop = "arrived_at < TIMESTAMP '2024-03-20 00:00:00Z'"
    stage_dfs = []
    for stage, predicate in (
        ("stopped", before_stop),
        ("resumed", f"NOT ({before_stop})"),
    ):
        sync_database(
            _land_log_portion(run, [BILLS], predicate),
            run,
            DATABASE,
            run.lake,
            run.progress(),
            tables=[BILLS],
        )
        stage_dfs.append(
            with_last_seq(run.mirror(BILLS)).selectExpr(f"'{stage}' AS stage", "*")
        )
    return union(stage_dfs)


def new_table_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Add the accounts table to an existing contracts sync. Only the new table's snapshot is read."""
    run = BillingRun(spark, folder)
    all_tables = [CONTRACTS, ACCOUNTS]
    added_at_seq = run.mark(run.table(ACCOUNTS)).seq
    for tables, predicate in (
        ([CONTRACTS], f"seq <= {added_at_seq}"),
        (all_tables, f"seq > {added_at_seq}"),
    ):
        sync_database(
            _land_log_portion(run, all_tables, predicate),
            run,
            DATABASE,
            run.lake,
            run.progress(),
            tables=tables,
        )
    return run.read_mirrors(all_tables, with_last_seq).selectExpr(
        "* EXCEPT (last_seq)", "last_seq"
    )


def resync_existing_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Sync into an existing accounts mirror without a checkpoint. Return each row with its ``origin``."""
    run = BillingRun(spark, folder)
    table = run.table(ACCOUNTS)
    mirror = run.mirror(ACCOUNTS)
    snapshot_seq = run.mark(table).seq
    pre_snapshot_df = to_typed_changelog(
        skip_operations(run.valid_changes(ACCOUNTS)).filter(f"seq <= {snapshot_seq}"),
        table,
    )
    mirror.upsert(
        widen_decimals(
            changelog_to_upserts(pre_snapshot_df.filter(IS_AFTER), table.column_names)
        )
    )

    sync_database(
        run.log_stream, run, DATABASE, run.lake, run.progress(), tables=[ACCOUNTS]
    )
    origin_expr = case_when(
        [
            (f"{POSITION}.sub_seq = {SNAPSHOT}", "'snapshot'"),
            (f"{POSITION}.seq > {snapshot_seq}", "'log'"),
        ],
        "'earlier'",
    )
    return select_columns(
        mirror.live_versions(), *table.column_names, origin=origin_expr
    )


def resumable_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the window join with bills lagging contracts by a day, then resume and join the delayed bills."""
    run = BillingRun(spark, folder)
    table_pair = run.contracts_and_bills
    target = run.keyed_table("contract_bills")
    schema_ddl = "id bigint, data_id bigint, status string, due decimal(18,2), contract_no string, amount decimal(18,2)"
    target.create(schema_ddl)
    cutoffs = "TIMESTAMP '2024-03-20 00:00:00Z', TIMESTAMP '2024-03-19 00:00:00Z'"
    before_stop = f"arrived_at < if({table_pair.master.condition}, {cutoffs})"
    for predicate in (before_stop, f"NOT ({before_stop})"):
        sync_wide_table(
            _land_log_portion(run, [CONTRACTS, BILLS], predicate),
            table_pair,
            target,
            run.progress(),
        )
    return select_columns(
        target.live_versions(),
        *target.schema.names,
        window_start=f"timestamp_micros({POSITION}.window)",
        master_seq=f"{POSITION}.master_seq",
        detail_seq=f"{POSITION}.detail_seq",
    )


def _land_log_portion(run: BillingRun, tables: list[str], predicate: str) -> DataFrame:
    """Append the raw log records matching ``predicate`` to the job's input directory and return a stream over it."""
    input_path = run.output("inbox")
    filter_by_tables(run.log, map(run.table, tables)).filter(predicate).write.parquet(
        input_path, mode="append"
    )
    return read_parquet_stream(run.spark, input_path, FEED_SCHEMA)
