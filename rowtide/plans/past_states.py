"""Plans for point-in-time reconstruction of tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import replay
from rowtide.operators.rows import select_columns
from rowtide.plans.billing import ACCOUNTS, BILLS, CONTRACTS, SERVER_ZONE, BillingRun
from rowtide.sinks.daily_table import DailyTable
from rowtide.sinks.exports import export_parquet
from rowtide.workspace import written


def table_as_of_time(
    spark: SparkSession,
    folder: str,
    moment: datetime = datetime(2024, 3, 21, 12, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Restore the bills table as of ``moment`` to a new location."""
    run = BillingRun(spark, folder)
    rows = replay.get_rows_as_of(run.history_until(BILLS, moment), moment)
    restored = select_columns(rows, *run.table(BILLS).column_names, last_seq="_seq")
    return export_parquet(restored, target or run.output("restored"))


def daily_table_partitions(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 3, 18),
    last_day: date = date(2024, 3, 31),
    target: str | None = None,
) -> DataFrame:
    """Publish a full end-of-day accounts snapshot per business day. Rerunning a day overwrites only its partition."""
    run = BillingRun(spark, folder)
    history = run.history_until(
        ACCOUNTS, datetime.combine(last_day, time.max, ZoneInfo(SERVER_ZONE))
    )
    snapshots = replay.build_daily_snapshots(
        history, run.table(ACCOUNTS), first_day, last_day, SERVER_ZONE
    )
    daily_table = DailyTable(
        spark, target or run.output("daily_accounts"), "business_day"
    )
    daily_table.publish(snapshots, first_day, last_day)
    return daily_table.read(first_day, last_day)


def net_changes(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 3, 11, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 25, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Export the net effect of a period's contract changes, one row per contract, for incremental consumers."""
    run = BillingRun(spark, folder)
    changes = replay.net_changes(
        run.history_until(CONTRACTS, max(start, end)), run.table(CONTRACTS), start, end
    )
    return export_parquet(changes, target or run.output("net_changes"))


def period_rollback(
    spark: SparkSession,
    folder: str,
    table: str = BILLS,
    start: datetime = datetime(2024, 3, 20, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 21, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Roll back a period's changes to a table, such as a faulty bulk update, while preserving later changes.

    Writes two outputs under ``target``: the ``repaired`` table, and ``conflicts``, which lists for manual review
    the keys that could not be fully rolled back because of later changes.
    """
    run = BillingRun(spark, folder)
    target = target or run.output("rollback")
    source_table = run.table(table)
    rollback_result = written(
        replay.roll_back(run.history(table), source_table, start, end)
    )
    export_parquet(
        select_columns(rollback_result.filter("is_conflict"), *source_table.keys),
        f"{target}/conflicts",
    )
    return export_parquet(
        rollback_result.filter("repair IS NOT NULL").drop("is_conflict"),
        f"{target}/repaired",
    )
