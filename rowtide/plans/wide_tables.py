"""Plans that join contracts and bills: window joins, continuous joins, and batch joins of current rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.json_text import field_names
from rowtide.operators import joins
from rowtide.operators.capture import SKIP_DELETES, skip_operations
from rowtide.operators.changelog import IS_AFTER, conform_images, to_upsert_changelog
from rowtide.operators.rows import aggregate, extend, get_latest_per_key, select_columns
from rowtide.operators.validation import valid_changes
from rowtide.plans.billing import ACCOUNTS, BILLS, CONTRACTS, BillingRun
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.exports import export_json
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.snapshots import filter_after_marks
from rowtide.streaming.views import (
    JoinStep,
    maintain_join_view,
    maintain_aggregate_view,
)
from rowtide.streaming.wide_table import join_in_windows, sync_wide_table

_WIDE_TABLE = "dwd_contract_bills"


def master_detail_wide_table(
    spark: SparkSession, folder: str, skipped_ops: Collection[str] = SKIP_DELETES
) -> DataFrame:
    """Join contract and bill changes in 10-second windows and upsert them into a copy of the wide table."""
    run = BillingRun(spark, folder)
    target = _copy_wide_table(run)
    sync_wide_table(
        run.log_stream,
        run.contracts_and_bills,
        target,
        run.progress(),
        snapshots=run,
        skipped_ops=skipped_ops,
    )
    return target.read()


def wide_table_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the windowed wide-table job with deletes included, so that deletes with a join match remove their rows."""
    return master_detail_wide_table(spark, folder, skipped_ops=())


def tumbling_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each contract row image to the row images of its bills that arrived in the same 10-second window."""
    run = BillingRun(spark, folder)
    target = BatchTable(spark, run.output("pairs"))
    columns = ["id", "data_id", "status", "due", "contract_no", "amount"]
    join_in_windows(
        run.log_stream, run.contracts_and_bills, columns, target, run.progress()
    )
    return target.read()


def window_join_misses(spark: SparkSession, folder: str) -> DataFrame:
    """List the bill changes unmatched by the window join, with the time gap to their contract's nearest change."""
    run = BillingRun(spark, folder)
    return run.contracts_and_bills.misses(
        skip_operations(run.valid_changes(CONTRACTS, BILLS))
    )


def window_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare window sizes by the number of matched bill row images and the number of joined pairs produced."""
    run = BillingRun(spark, folder)
    return run.contracts_and_bills.sweep(
        skip_operations(run.valid_changes(CONTRACTS, BILLS)), [1, 10, 60, 600, 3600]
    )


def wide_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a copy of the wide table from the current contracts and bills, preserving target-only columns."""
    run = BillingRun(spark, folder)
    target = _copy_wide_table(run)
    target.make_equal_to(_build_expected_wide_rows(run, target.read()))
    return target.read()


def wide_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the wide-table rows that are missing, extra or stale relative to the current contracts and bills."""
    run = BillingRun(spark, folder)
    stored_df = run.read(_WIDE_TABLE)
    return joins.drift(_build_expected_wide_rows(run, stored_df), stored_df, ["id"])


def continuous_three_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a join view of bills, contracts and accounts, propagating each change to all affected rows."""
    run = BillingRun(spark, folder)
    join_steps = [
        JoinStep(
            run.table(BILLS), ["id", "data_id", "status", "due"], foreign_key="data_id"
        ),
        JoinStep(
            run.table(CONTRACTS),
            ["contract_no", "amount", "account_id"],
            foreign_key="account_id",
        ),
        JoinStep(run.table(ACCOUNTS), ["holder", "balance"]),
    ]
    target = run.keyed_table("bills_with_accounts")
    maintain_join_view(run.log_stream, run, join_steps, target, run.progress())
    return target.read()


def contract_totals_view(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each contract's bill totals, applying retractions for updates and deletes."""
    run = BillingRun(spark, folder)
    aggregations = {
        "n_bills": "count(*)",
        "n_paid": "count_if(status = 'paid')",
        "total_due": "sum(cast(due AS decimal(38, 2)))",
        "max_due": "max(due)",
    }
    view = run.keyed_table("contract_totals", ["data_id"])
    maintain_aggregate_view(
        run.log_stream,
        run,
        run.table(BILLS),
        ["status", "due"],
        aggregations,
        view,
        run.progress(),
    )
    return view.read()


def master_as_of_detail_change(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each bill change with the version of its contract as of that log position."""
    run = BillingRun(spark, folder)
    contracts_df = run.history(CONTRACTS, ["id", "status", "amount"])
    table = run.table(BILLS)
    changes_df = filter_after_marks(run.valid_changes(BILLS), {table: run.mark(table)})
    bills_df = to_upsert_changelog(changes_df, table, ["id", "data_id", "due"])
    enriched_df = joins.with_master_as_of(
        run.contracts_and_bills, contracts_df, bills_df, ["status", "amount"]
    )
    contract_exprs = [
        "_master._seq AS master_seq",
        "_master.status AS master_status",
        "_master.amount",
    ]
    return enriched_df.selectExpr(
        "_seq AS seq", "id", "data_id", "due", *contract_exprs
    )


def json_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each bill's JSON row image with its contract's latest, without a schema. Bill fields take precedence."""
    run = BillingRun(spark, folder)
    merged_df = joins.overlay_on_latest_master(run.contracts_and_bills, run.log)
    output_fields = run.table(CONTRACTS).forms(["id", "status", "note", "amount"])
    return conform_images(merged_df, output_fields).selectExpr(
        "_seq AS seq",
        "_image AS merged",
        f"sort_array({field_names('_image')}) AS field_names",
        *output_fields,
    )


def nested_contract_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write each current contract, with all its bills nested inside, as one JSON document."""
    run = BillingRun(spark, folder)
    bill_fields = ["id", "period_no", "status", "due"]
    contracts_df = run.current_rows(
        CONTRACTS, ["id", "contract_no", "status", "amount"]
    )
    bills_df = run.current_rows(BILLS, [*bill_fields, "data_id"])
    documents_df = joins.nest_details(
        run.contracts_and_bills,
        contracts_df,
        bills_df,
        "bills",
        bill_fields,
        order=["period_no", "id"],
    )
    return export_json(documents_df, run.output("documents"))


def bill_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the bills from the first server's log against the settled payments in the second server's feed."""
    run = BillingRun(spark, folder)
    changes_df = valid_changes(run.envelopes, run.payments)
    columns = ["id", "detail_id", "amount", "settled"]
    order_by = ["_seq", "_msg_no", "_sub_seq"]
    payments_df = get_latest_per_key(
        select_columns(
            to_upsert_changelog(changes_df, run.payments, columns), *columns, *order_by
        ),
        ["id"],
        order_by,
    )
    settled_df = payments_df.filter(f"{IS_AFTER} AND settled AND detail_id IS NOT NULL")
    payment_totals_df = aggregate(
        settled_df,
        ["detail_id"],
        n="count(*)",
        total="sum(cast(amount AS decimal(38, 2)))",
    )
    bills_df = select_columns(
        run.current_rows(BILLS, ["id", "due"]), "due", detail_id="id", is_bill="TRUE"
    )
    reconciled_df = select_columns(
        bills_df.join(payment_totals_df, "detail_id", "full"),
        "detail_id",
        has_bill="is_bill IS NOT NULL",
        due="due",
        n_payments="coalesce(n, 0)",
        paid="coalesce(total, 0)",
    )
    return extend(reconciled_df, outstanding="due - paid")


def _copy_wide_table(run: BillingRun) -> KeyedTable:
    target = run.keyed_table(_WIDE_TABLE)
    target.upsert(run.read(_WIDE_TABLE), unique=True)
    return target


def _build_expected_wide_rows(run: BillingRun, stored: DataFrame) -> DataFrame:
    table_pair = run.contracts_and_bills
    contracts_df, bills_df = (
        run.current_rows(table.name, table_pair.columns_for(table, stored.columns))
        for table in table_pair.tables
    )
    return joins.build_wide_rows(table_pair, contracts_df, bills_df, stored.schema)
