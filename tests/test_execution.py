"""Test the physical plan properties that keep jobs fast on large inputs."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest

from rowtide.catalog import SnapshotPosition
from rowtide.operators.capture import filter_by_tables
from rowtide.operators.skew import KeySet
from rowtide.plans import (
    audits,
    columns,
    feeds,
    monitoring,
    past_states,
    sessions,
    wide_tables,
)
from rowtide.plans.billing import BILLS, BillingRun
from rowtide.sinks.daily_table import DailyTable
from rowtide.sources.files import FEED_SCHEMA, read_parquet_stream
from rowtide.streaming.views import SourceReplica
from rowtide.workspace import scratch_path, get_shared_dir
from tests.shop import ITEMS, make_event, make_df
from tests.support import physical_plan, settings, collect_sorted_tuples

ROWS_PER_PAGE = 20_000


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("plan", "n_shuffles"),
    [
        (feeds.database_snapshot, 0),
        (columns.normalize_temporals, 0),
        (columns.encode_decimal_binary, 0),
        (feeds.split_master_detail, 1),
        (feeds.conform_to_target, 1),
        (audits.field_level_changes, 1),
        (sessions.cogroup_report, 1),
        (monitoring.hot_row_keys, 3),
        (wide_tables.window_size_sweep, 3),
    ],
)
def test_plans_have_expected_shuffle_count_and_no_python_udfs(
    spark, sample_folder, plan, n_shuffles
):
    operators = get_plan_operators(plan(spark, sample_folder))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_replay_pushes_down_filters_parses_once_and_aggregates_before_single_shuffle(
    spark, sample_folder
):
    df = (
        BillingRun(spark, sample_folder)
        .current_rows(BILLS, ["id", "due"])
        .where("id > 0")
    )
    plan = physical_plan(df)
    assert re.search(
        r"PushedFilters: .*EqualTo\(table_name,data_detail\).*GreaterThan\(seq,", plan
    )
    assert plan.count("from_json(") == 1
    assert "StructField(note" not in plan
    assert "partial_max_by" in plan
    assert get_plan_operators(df).count("Exchange") == 1


@pytest.mark.parametrize(
    "plan",
    [
        past_states.table_as_of_time,
        past_states.daily_table_partitions,
        past_states.net_changes,
        audits.snapshot_log_reconcile,
        monitoring.change_volume_forecast,
    ],
)
def test_time_filters_are_pushed_down(spark, sample_folder, monkeypatch, plan):
    outputs = []
    monkeypatch.setattr(past_states, "export_parquet", lambda df, path: df)
    monkeypatch.setattr(
        DailyTable, "publish", lambda table, df, *days: outputs.append(df)
    )
    monkeypatch.setattr(DailyTable, "read", lambda *args: outputs[0])
    assert re.search(
        r"PushedFilters: .*LessThan(OrEqual)?\(committed_at,",
        physical_plan(plan(spark, sample_folder)),
    )


def test_key_lookups_scan_bounded_rows_as_state_grows(spark, progress):
    def count_scanned_rows(df):
        assert df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    rows_scanned = []
    for size in (200_000, 2_000_000):
        replica = SourceReplica(
            replace(progress, path=f"{progress.path}/{size}"),
            ITEMS,
            ["order_id"],
            found_by=["order_id"],
        )
        replica.load(
            spark.range(size).selectExpr("id", f"id * 7919 % {size} AS order_id"),
            SnapshotPosition(0, 0),
        )
        sparse_keys_df = spark.range(7, size, size - 8)
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            by_key_df = replica.versions(KeySet(sparse_keys_df, range_of="id"))
            by_parent_df = replica.keys_ever_with(
                KeySet(sparse_keys_df.toDF("order_id"), range_of="order_id")
            )
            rows_scanned.append(
                count_scanned_rows(by_key_df) + count_scanned_rows(by_parent_df)
            )
    assert max(rows_scanned) <= 4 * ROWS_PER_PAGE


def test_streams_feed_partitioned_by_table(spark, progress, tmp_path):
    feed_path, received = str(tmp_path / "feed"), []
    make_df(
        spark, [make_event(1, "orders", "c"), make_event(2, "items", "c")]
    ).write.parquet(feed_path, partitionBy=["db_name", "table_name"])
    stream_df = filter_by_tables(
        read_parquet_stream(spark, feed_path, FEED_SCHEMA), [ITEMS]
    ).select("seq", "table_name")
    progress.follow(
        stream_df,
        lambda batch_df, label: received.extend(collect_sorted_tuples(batch_df)),
    )
    assert received == [(2, "items")]


def test_monitoring_prunes_image_columns(spark, sample_folder):
    assert "_image" not in physical_plan(
        monitoring.approx_changed_keys(spark, sample_folder)
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
