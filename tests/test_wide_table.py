import pytest

from rowtide.operators.master_detail import MasterDetail
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.streaming.views import (
    JoinStep,
    maintain_join_view,
    maintain_aggregate_view,
)
from rowtide.streaming.wide_table import join_in_windows, sync_wide_table
from tests.shop import ITEMS, ORDERS, RecordingSnapshotSource, make_event, make_df
from tests.support import simulate_crash_before_commit, collect_sorted_tuples

PAIR = MasterDetail(ORDERS, ITEMS, foreign_key="order_id")

EVENTS = [
    make_event(1, "orders", "c", None, {"id": 1, "name": "a", "note": "m"}, second=1),
    make_event(2, "items", "c", None, {"id": 10, "order_id": 1, "note": "d"}, second=2),
    make_event(
        3, "items", "c", None, {"id": 11, "order_id": 1, "note": None}, second=3
    ),
    make_event(
        4, "items", "c", None, {"id": 12, "order_id": None, "note": "x"}, second=4
    ),
    make_event(
        5,
        "orders",
        "u",
        {"id": 1, "name": "a"},
        {"id": 1, "name": "b", "note": "m"},
        second=9.999999,
    ),
    make_event(
        6, "items", "c", None, {"id": 13, "order_id": 1, "note": "y"}, second=10
    ),
]


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "wide"))


def test_sync_wide_table_joins_details_to_master_in_same_window(
    inbox, target, progress
):
    target.create("id bigint, order_id bigint, name string, note string, extra string")
    for events in (EVENTS[3:], EVENTS[:3]):
        inbox.deliver(*events)
        sync_wide_table(inbox.stream, PAIR, target, progress)
    assert collect_sorted_tuples(target.read()) == [
        (10, 1, "b", "d", None),
        (11, 1, "b", None, None),
    ]


def test_sync_wide_table_joins_snapshots_in_same_window(spark, inbox, target, progress):
    target.create("id bigint, name string")
    source = RecordingSnapshotSource(
        spark, {ORDERS: [(1, "a")], ITEMS: [(10, 1), (11, 2)]}
    )
    sync_wide_table(inbox.stream, PAIR, target, progress, snapshots=source)
    assert collect_sorted_tuples(target.read()) == [(10, "a")]


def test_sync_wide_table_raises_when_target_is_missing(inbox, target, progress):
    with pytest.raises(FileNotFoundError, match="no table at"):
        sync_wide_table(inbox.stream, PAIR, target, progress)


def test_windowed_join_writes_exactly_once_despite_duplicates_and_crash(
    spark, inbox, progress, tmp_path
):
    pairs_table = BatchTable(spark, str(tmp_path / "pairs"))
    for events in (EVENTS[:2], EVENTS):
        inbox.deliver(*events)
        join_in_windows(inbox.stream, PAIR, ["id", "name"], pairs_table, progress)
    simulate_crash_before_commit(progress)
    join_in_windows(inbox.stream, PAIR, ["id", "name"], pairs_table, progress)
    expected_masters = [(1, 1, "a"), (5, 0, "a"), (5, 1, "b")]
    actual = collect_sorted_tuples(
        pairs_table.read().select("master_seq", "master_sub_seq", "name", "id")
    )
    assert actual == [
        (*master, item_id) for master in expected_masters for item_id in (10, 11)
    ]


def test_sweep_returns_zero_counts_for_empty_changelog(spark):
    assert collect_sorted_tuples(PAIR.sweep(make_df(spark, []), [10, 15])) == [
        (10, 0, 0, 0, 0),
        (15, 0, 0, 0, 0),
    ]


def get_last_batch_keys(table):
    return collect_sorted_tuples(
        table.batch(table.parts()[-1].label).select(*table.keys, "_deleted")
    )


def test_join_view_rewrites_only_affected_rows(spark, inbox, target, progress):
    source = RecordingSnapshotSource(
        spark, {ORDERS: [(1, "a"), (2, "b")], ITEMS: [(10, 1), (11, 2), (12, 3)]}
    )
    join_steps = [
        JoinStep(ITEMS, ["id", "order_id"], "order_id"),
        JoinStep(ORDERS, ["name"]),
    ]
    inbox.deliver(
        make_event(1, "orders", "d", {"id": 1}),
        make_event(2, "orders", "c", None, {"id": 3, "name": "late"}),
    )
    maintain_join_view(inbox.stream, source, join_steps, target, progress)
    assert collect_sorted_tuples(target.read()) == [
        (10, 1, None),
        (11, 2, "b"),
        (12, 3, "late"),
    ]
    assert get_last_batch_keys(target) == [(10, False), (12, False)]


def test_aggregate_view_handles_group_key_change_with_incorrect_before_image(
    spark, inbox, progress, tmp_path
):
    source = RecordingSnapshotSource(
        spark, {ITEMS: [(10, 1, "z"), (11, 2, "b"), (12, 3, "c")]}
    )
    totals_table = KeyedTable(spark, str(tmp_path / "totals"), ["order_id"])
    inbox.deliver(
        make_event(
            1,
            "items",
            "u",
            {"id": 10, "order_id": 99},
            {"id": 10, "order_id": 2, "note": "a"},
        )
    )
    maintain_aggregate_view(
        inbox.stream,
        source,
        ITEMS,
        ["note"],
        {"n": "count(*)", "top": "max(note)"},
        totals_table,
        progress,
    )
    assert collect_sorted_tuples(totals_table.read()) == [(2, 2, "b"), (3, 1, "c")]
    assert get_last_batch_keys(totals_table) == [(1, True), (2, False)]
