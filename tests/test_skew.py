"""Test that splitting hot keys preserves operator results and distributes rows across partitions."""

import pytest

from rowtide.operators.ordered import (
    KeyedWindow,
    highest,
    running_min,
    running_last,
    total,
)
from rowtide.operators.skew import KeySet, find_hot_keys, join_in_blocks, lookup_join
from tests.support import physical_plan, settings, collect_sorted_tuples

N_ROWS = 6000


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    spark_conf = {
        "spark.rowtide.hotKeyRows": "200",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 + 1 END AS key",
        "xxhash64(id) AS place",
        "if(id % 7 < 6 AND xxhash64(id) % 5 != 0 OR xxhash64(id) BETWEEN 0 AND 4e18, NULL, id) AS value",
    )


def largest_task_share(df):
    partition_counts_df = (
        df.checkpoint()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert collect_sorted_tuples(
        rows.filter(hot_keys.hold(["key"])).select("key").distinct()
    ) == [(0,), (None,)]
    assert not find_hot_keys(rows.filter("key > 0"), ["key"])


@pytest.mark.parametrize(
    ("scan", "direction"), [(KeyedWindow.earlier, "ASC"), (KeyedWindow.later, "DESC")]
)
def test_skew_aware_scans_match_plain_window_functions(rows, scan, direction):
    aggregates = {
        "a": running_last("value"),
        "b": total("value"),
        "c": running_min("value"),
        "d": highest("value"),
    }
    result_df = scan(KeyedWindow.of(rows, ["key"], ["place"]), **aggregates).rows
    window = f"OVER (PARTITION BY key ORDER BY place {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_exprs = [
        f"{function} {window}"
        for function in ("last(value, true)", "sum(value)", "min(value)", "max(value)")
    ]
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        rows.selectExpr("*", *window_exprs)
    )
    assert largest_task_share(result_df) < 0.1


def test_keyed_window_deduplicates_hot_key_rows(spark):
    duplicates_df = spark.range(N_ROWS).selectExpr(
        "1 AS key", "if(id % 3 = 0, 3000, id) AS seq"
    )
    result_df = (
        KeyedWindow.of(duplicates_df, ["key"], ["seq"], once_per=["seq"])
        .earlier(previous=running_last("seq"))
        .rows
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        duplicates_df.distinct().selectExpr(
            "*", "lag(seq) OVER (PARTITION BY key ORDER BY seq)"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(400).selectExpr("int(id) AS key", "-id AS found")
    joined_df = lookup_join(rows, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.25


def test_many_to_many_block_join_matches_plain_join_and_limits_skew(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("if(id < 200, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = join_in_blocks(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(("limit", "is_broadcast"), [("50", True), ("49", False)])
def test_key_set_is_broadcast_only_within_limit(spark, rows, limit, is_broadcast):
    with settings(spark, {"spark.rowtide.broadcastKeys": limit}):
        filtered_df = KeySet(
            spark.range(500).selectExpr("id % 50 AS key"), range_of="key"
        ).select(rows)
    assert ("BroadcastHashJoin" in physical_plan(filtered_df)) == is_broadcast
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        rows.filter("key < 50")
    )
