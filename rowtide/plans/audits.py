"""Audits of change log integrity and of the log's effect on table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.sql import literal
from rowtide.operators import audit, lineage
from rowtide.operators.profile import profile_columns
from rowtide.operators.rows import union
from rowtide.plans.billing import ACCOUNTS, BILLS, CONTRACTS, BillingRun

_MONEY_COLUMNS = {CONTRACTS: "amount", BILLS: "due", ACCOUNTS: "balance"}

# Each table's foreign key and the parent table it references.
_PARENTS = {
    ACCOUNTS: ("parent_id", ACCOUNTS),
    CONTRACTS: ("account_id", ACCOUNTS),
    BILLS: ("data_id", CONTRACTS),
}


def field_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of billing updates with the old and new value of each changed column."""
    run = BillingRun(spark, folder)
    return audit.get_field_changes(run.log, run.tables).drop("db_name")


def change_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps in the log by comparing each change's before image with the row's previous after image."""
    run = BillingRun(spark, folder)
    return audit.find_chain_breaks(run.log, run.tables)


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the changes that would corrupt a mirror written in arrival order."""
    return audit.find_out_of_order_changes(BillingRun(spark, folder).log)


def snapshot_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the accounts change log with a later snapshot to find rows with lost changes."""
    run = BillingRun(spark, folder)
    table = run.table(ACCOUNTS)
    return audit.reconcile_with_snapshot(
        run.log, run.snapshot(table), table, run.mark(table)
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift between the feed's row images and the schemas loaded at startup."""
    run = BillingRun(spark, folder)
    return audit.detect_schema_drift(run.log, list(run.catalog))


def daily_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily row counts and monetary totals per table for reconciling mirrors with the source."""
    run = BillingRun(spark, folder)
    money_columns = {run.table(name): column for name, column in _MONEY_COLUMNS.items()}
    histories = {
        table: run.history(table.name, ["id", column])
        for table, column in money_columns.items()
    }
    return audit.compute_control_totals(histories, money_columns)


def mirror_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of each billing table's current rows."""
    run = BillingRun(spark, folder)
    return union(
        profile_columns(run.current_rows(table.name), table.column_names).selectExpr(
            f"{literal(table.name)} AS table_name", "*"
        )
        for table in run.tables
    )


def key_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace primary key updates to each bill's final id."""
    run = BillingRun(spark, folder)
    return lineage.trace_key_changes(run.log, run.table(BILLS))


def cascade_delete_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows and all their descendants, since cascading deletes are never logged."""
    run = BillingRun(spark, folder)
    return lineage.find_orphans(
        [
            lineage.ChildRows(
                name, run.current_rows(name, ["id", foreign_key]), foreign_key, parent
            )
            for name, (foreign_key, parent) in _PARENTS.items()
        ]
    )


def independent_replay_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log's transactions into groups that share no rows and can be replayed independently."""
    return lineage.assign_replay_groups(BillingRun(spark, folder).log)
