"""Volume, lag and skew metrics for a change feed, used to size and monitor a sync."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import traffic
from rowtide.operators.anomalies import detect_hourly_anomalies
from rowtide.operators.forecast import forecast_volume
from rowtide.operators.rows import select_columns
from rowtide.plans.billing import BillingRun
from rowtide.streaming.rollups import RollupTable


def arrival_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each table's change volume over 10-second tumbling windows by arrival time."""
    return _run_rollup(BillingRun(spark, folder), traffic.window_traffic())


def replication_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median and tail replication lag (commit to arrival) per table and day."""
    return traffic.compute_lag_quantiles(
        _run_rollup(BillingRun(spark, folder), traffic.lag_sketches())
    )


def transaction_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Group the change stream by source transaction and report which transactions span multiple 10-second windows."""
    return traffic.assemble_transactions(
        _run_rollup(
            BillingRun(spark, folder), traffic.transaction_parts(), "txn_id IS NOT NULL"
        )
    )


def replication_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-minute backlog of committed changes that have not yet arrived, to reveal stalls and recovery."""
    return traffic.compute_backlog(BillingRun(spark, folder).log)


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct changed keys per table, by day and overall, to size upserts and compaction."""
    return traffic.estimate_changed_keys(BillingRun(spark, folder).log)


def hot_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each table's ten most frequently changed keys, which skew joins and upserts."""
    hot_keys = traffic.find_most_changed_rows(BillingRun(spark, folder).log)
    return select_columns(
        hot_keys,
        "db_name",
        "table_name",
        "place",
        "row_id",
        approx_changes="row_changes",
        n_changes="n_changes",
    )


def change_volume_forecast(
    spark: SparkSession, folder: str, start: datetime = datetime(2024, 3, 4, tzinfo=UTC)
) -> DataFrame:
    """Train on three weeks of each billing table's hourly change volume and forecast the fourth."""
    run = BillingRun(spark, folder)
    return forecast_volume(run.log, run.tables, start)


def unusual_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each table's hourly volume, operations and changed columns against its baseline, and flag anomalies."""
    run = BillingRun(spark, folder)
    return detect_hourly_anomalies(run.log, run.catalog.user_tables())


def _run_rollup(
    run: BillingRun, rollup: traffic.Rollup, condition: str = "TRUE"
) -> DataFrame:
    table = RollupTable(run.progress(), rollup)
    table.follow(run.log_stream.filter(condition))
    return table.read()
