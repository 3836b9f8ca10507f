"""Test mirror sync jobs across restarts, crashes and schema changes."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from rowtide.catalog import SourceColumn, SourceTable
from rowtide.ddl import build_create_statement
from rowtide.operators.timeline import TableTimeline
from rowtide.plans.billing_sql import WITH_TABLES
from rowtide.plans.mirrors import ddl_applying_sync
from rowtide.plans.mirrors_sql import MIRROR_WITH_NEW_FIELDS
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.snapshots import LogOnly
from rowtide.streaming.ddl_sync import refused_statements, sync_applying_ddl
from rowtide.streaming.mirror import sync_database
from rowtide.streaming.new_fields import get_added_columns, sync_with_new_fields
from tests.shop import ITEMS, ORDERS, RecordingSnapshotSource, make_event, table
from tests.support import (
    assert_matches_sql,
    simulate_crash_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def source(spark):
    return RecordingSnapshotSource(
        spark, {ORDERS: [(1, "a", None), (2, "b", "x")], ITEMS: [(7, 1, None)]}, seq=10
    )


@pytest.fixture
def orders(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "ods_sync_orders"))


@pytest.fixture
def sync(inbox, source, progress, tmp_path):
    return partial(sync_database, inbox.stream, source, "shop", str(tmp_path), progress)


def test_restart_keeps_initial_snapshot_position_and_snapshots_only_new_tables(
    sync, inbox, source, orders
):
    sync(tables="orders")
    source.seq = 99
    inbox.deliver(
        make_event(11, "orders", "c", None, {"id": 3}),
        make_event(10, "orders", "c", None, {"id": 4}),
    )
    sync()
    assert source.reads == ["orders", "items"]
    assert collect_sorted_tuples(orders.read().select("id")) == [(1,), (2,), (3,)]


def test_newly_added_table_backfills_changes_since_its_snapshot(
    spark, sync, inbox, tmp_path
):
    inbox.deliver(make_event(11, "items", "u", {"id": 7}, {"id": 7, "note": "new"}))
    sync(patterns=[r"shop\.ord.*", "items"])
    assert not (tmp_path / "ods_sync_items").exists()
    inbox.deliver(make_event(13, "items", "c", None, {"id": 8}))
    sync()
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path / "ods_sync_items")).read()
    ) == [(7, None, "new"), (8, None, None)]


def test_fields_exceeding_json_parser_limits_do_not_fail_sync(
    sync, inbox, progress, orders
):
    oversized_fields = [
        f'"x":{"9" * 1001}',
        f'"x":[{{"y":0.{"9" * 1001}}}]',
        f'"{"x" * 60_000}":1',
    ]
    images = [
        f'{{"id":{3 + n},{field},"name":"c"}}'
        for n, field in enumerate(oversized_fields)
    ]
    inbox.deliver(
        *(
            make_event(seq, "orders", "c", None, image)
            for seq, image in enumerate(images, 11)
        )
    )
    sync(tables="orders")
    assert collect_sorted_tuples(orders.read().filter("id > 2")) == [
        (3, "c", None),
        (4, "c", None),
    ]
    assert collect_sorted_tuples(
        progress.quarantine().read().select("seq", "reason")
    ) == [(13, "bad_json")]


def test_each_table_is_validated_against_its_own_schema(
    spark, inbox, progress, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowtide.streaming.mirror._TABLES_JUDGED_TOGETHER", 2)
    source_tables = [
        table(f"t{n}", id="BIGINT", value="INT" if n % 2 else "TEXT") for n in range(5)
    ]
    inbox.deliver(
        *(make_event(n, f"t{n}", "c", None, {"id": n, "value": 1}) for n in range(6))
    )
    sync_database(
        inbox.stream, LogOnly(spark, source_tables), "shop", str(tmp_path), progress
    )
    assert [
        KeyedTable(spark, str(tmp_path / f"ods_sync_t{n}")).read().count()
        for n in range(5)
    ] == [0, 1, 0, 1, 0]
    assert collect_sorted_tuples(progress.quarantine().read().select("seq")) == [
        (0,),
        (2,),
        (4,),
    ]


def test_batch_replay_after_crash_is_idempotent(sync, inbox, progress, orders):
    # The last row image is synthetic and deliberately truncated.
    inbox.deliver(
        make_event(11, "orders", "u", {"id": 1}, {"id": 1, "name": "c"}),
        make_event(12, "orders", "c", None, '{"id":'),
    )
    sync()
    parts = orders.parts()
    simulate_crash_before_commit(progress)
    assert sync().lastProgress["batchId"] == 0
    assert orders.parts() == parts
    assert collect_sorted_tuples(orders.read()) == [(1, "c", None), (2, "b", "x")]
    assert collect_sorted_tuples(
        progress.quarantine().read().select("seq", "after_image", "reason")
    ) == [(12, '{"id":', "bad_json")]


@pytest.mark.parametrize(("skipped_ops", "ids"), [(("d",), [1, 2, 5]), ((), [5])])
def test_deletes_apply_unless_skipped_and_are_not_undone_by_late_changes(
    sync, inbox, orders, skipped_ops, ids
):
    inbox.deliver(
        make_event(20, "orders", "d", {"id": 1}),
        make_event(21, "orders", "u", {"id": 2}, {"id": 5}),
    )
    sync(skipped_ops=skipped_ops)
    inbox.deliver(make_event(15, "orders", "u", {"id": 1}, {"id": 1}))
    sync(skipped_ops=skipped_ops)
    assert [row[0] for row in collect_sorted_tuples(orders.read())] == ids


def test_running_sync_processes_new_files(inbox, source, progress, orders, tmp_path):
    streaming_query = sync_database(
        inbox.stream,
        source,
        "shop",
        str(tmp_path),
        replace(progress, drain=False, interval="1 second"),
    )
    try:
        inbox.deliver(make_event(11, "orders", "c", None, {"id": 3}))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert orders.read().count() == 3


def test_sync_writes_nothing_when_no_tables_match_or_key_is_missing(
    spark, inbox, source, progress, tmp_path
):
    assert sync_database(inbox.stream, source, "depot", str(tmp_path), progress) is None
    keyless_source = RecordingSnapshotSource(
        spark, {ORDERS: [], table("notes", text="TEXT"): []}
    )
    with pytest.raises(LookupError, match="shop.notes has no column id"):
        sync_database(inbox.stream, keyless_source, "shop", str(tmp_path), progress)
    assert list(tmp_path.iterdir()) == [inbox.path]


def test_mirror_supports_composite_primary_key(spark, inbox, progress, tmp_path):
    key_columns = [
        SourceColumn("site", "CHAR", is_primary=True),
        SourceColumn("day", "DATE", is_primary=True),
    ]
    visits = SourceTable("shop", "visits", (*key_columns, SourceColumn("n", "INT")))
    source = RecordingSnapshotSource(
        spark, {visits: [("a", date(1970, 1, 1), 1), ("a", date(1970, 1, 2), 1)]}
    )
    inbox.deliver(
        make_event(
            1, "visits", "u", {"site": "a", "day": 1}, {"site": "b", "day": 1, "n": 2}
        )
    )
    sync_database(
        inbox.stream,
        source,
        "shop",
        str(tmp_path),
        progress,
        skipped_ops=(),
        primary_keys=True,
    )
    mirror = KeyedTable.open(spark, str(tmp_path / "ods_sync_visits"))
    assert collect_sorted_tuples(mirror.read()) == [
        ("a", date(1970, 1, 1), 1),
        ("b", date(1970, 1, 2), 2),
    ]


def test_new_fields_evolve_mirror_schema_across_restarts(
    inbox, source, progress, orders
):
    for seq, image in (
        (11, '{"id":3,"rate":1.50}'),
        (12, '{"id":4,"Name":"other","rate":{"b":1, "a":2}}'),
    ):
        inbox.deliver(make_event(seq, "orders", "c", None, image))
        sync_with_new_fields(inbox.stream, source, ORDERS, orders, progress)
    added_columns = get_added_columns(orders)
    assert list(added_columns) == ["rate", "Name"]
    assert collect_sorted_tuples(
        orders.read().select("id", "name", *added_columns.values())
    ) == [
        (1, "a", None, None),
        (2, "b", None, None),
        (3, None, "1.50", None),
        (4, None, '{"b":1, "a":2}', "other"),
    ]


def test_single_row_image_can_add_thousands_of_columns(inbox, source, progress, orders):
    inbox.deliver(
        make_event(
            11, "orders", "c", None, {"id": 3} | {f"f{i}": i for i in range(4097)}
        )
    )
    sync_with_new_fields(inbox.stream, source, ORDERS, orders, progress)
    assert len(get_added_columns(orders)) == 4097
    assert collect_sorted_tuples(
        orders.read().filter("id = 3").select("f0", "f4096")
    ) == [("0", "4096")]


def make_orders_timeline(statement):
    return TableTimeline(ORDERS, [(0, build_create_statement(ORDERS)), (1, statement)])


@pytest.mark.parametrize(
    ("statement", "columns"),
    [
        ("ALTER TABLE `orders` ADD COLUMN `a b` VARCHAR(9) NULL", "id,name,note,a b"),
        ("alter table shop.orders add a int, drop NOTE /* , drop name */", "id,name,a"),
        (
            "ALTER TABLE orders ADD (a DECIMAL(9,2), b ENUM('x,y', ')')), ADD INDEX by_a (a)",
            "id,name,note,a,b",
        ),
        (
            "ALTER TABLE orders RENAME COLUMN name TO title, CHANGE COLUMN note memo TEXT",
            "id,title,memo",
        ),
        (
            "ALTER TABLE orders DROP INDEX name, DROP PRIMARY KEY, ADD UNIQUE KEY k (id), COMMENT 'a, DROP note'",
            "id,name,note",
        ),
        (
            "ALTER TABLE orders ADD keys_held INT, ADD `index` INT",
            "id,name,note,keys_held,index",
        ),
        (
            "ALTER TABLE orders RENAME COLUMN name TO note, RENAME COLUMN note TO name",
            "id,note,name",
        ),
        (
            "ALTER TABLE orders ADD note INT, DROP note, ADD IF NOT EXISTS name INT, DROP IF EXISTS x",
            "id,name,note",
        ),
        (
            "ALTER TABLE orders ALTER name SET DEFAULT 'x', ALTER INDEX i VISIBLE, RENAME KEY a TO b",
            "id,name,note",
        ),
        ("CREATE TABLE IF NOT EXISTS orders (id INT)", "id,name,note"),
        ("", "id,name,note"),
    ],
)
def test_ddl_statements_produce_expected_columns(statement, columns):
    assert make_orders_timeline(statement).column_names == columns.split(",")
    assert not make_orders_timeline(statement).refused


@pytest.mark.parametrize(
    "clauses",
    [
        "ADD a INT, DROP b",
        "ADD NAME INT",
        "CHANGE name note TEXT",
        "ADD a",
        "RENAME TO old",
        "DROP PARTITION p",
    ],
)
def test_rejected_ddl_is_reported_and_leaves_schema_unchanged(clauses):
    timeline = make_orders_timeline(f"ALTER TABLE orders {clauses}")
    assert timeline.column_names == ORDERS.column_names and [
        seq for seq, *_ in timeline.refused
    ] == [1]


def test_alter_table_applies_after_create_table_like_and_long_ddl_history():
    statements = [
        build_create_statement(ORDERS),
        "DROP TABLE orders",
        "CREATE TABLE orders LIKE other",
    ]
    statements += ["CREATE INDEX i ON orders (id)"] * 10_001 + [
        "ALTER TABLE orders DROP note"
    ]
    timeline = TableTimeline(ORDERS, enumerate(statements))
    assert timeline.column_names == ["id", "name"] and [
        seq for seq, *_ in timeline.refused
    ] == [2]


def test_ddl_rewrites_only_affected_rows(inbox, source, progress, orders, tmp_path):
    def sync_and_get_written_ids(*events):
        inbox.deliver(*events)
        sync_applying_ddl(
            inbox.stream, source, "shop", str(tmp_path), progress, tables="orders"
        )
        return [
            key
            for (key,) in collect_sorted_tuples(
                orders.batch(orders.parts()[-1].label).select("id")
            )
        ]

    def make_ddl_event(seq, statement):
        return make_event(seq, "orders", None, ddl=statement)

    early_event = make_event(14, "orders", "c", None, {"id": 3, "size": 7})
    assert sync_and_get_written_ids(
        make_ddl_event(11, "CREATE INDEX i ON orders (name)"),
        make_ddl_event(12, "ALTER TABLE orders DROP x"),
        early_event,
    ) == [3]
    assert sync_and_get_written_ids(
        make_ddl_event(13, "ALTER TABLE orders ADD size INT")
    ) == [3]
    assert sync_and_get_written_ids(
        make_ddl_event(
            15, "ALTER TABLE orders ADD n INT NOT NULL, ADD desk CHAR(4) NOT NULL"
        )
    ) == [1, 2, 3]
    assert collect_sorted_tuples(orders.read().drop("name", "note")) == [
        (1, None, 0, ""),
        (2, None, 0, ""),
        (3, 7, 0, ""),
    ]
    assert collect_sorted_tuples(
        refused_statements(progress).read().select("seq", "reason")
    ) == [(12, "there is no column x")]


def test_dropping_key_column_raises():
    with pytest.raises(ValueError, match="takes away the key"):
        make_orders_timeline("ALTER TABLE orders DROP id")


SCHEMA_EVOLUTION_EVENTS = [
    make_event(11, "orders", "c", None, {"id": 3, "name": "12", "note": "gone"}),
    make_event(
        12,
        "orders",
        None,
        ddl="ALTER TABLE orders DROP note, ADD price DECIMAL(5,2) NOT NULL DEFAULT '1.5'",
    ),
    make_event(13, "orders", "c", None, {"id": 4, "name": "d", "price": 2.25}),
    make_event(
        14, "orders", None, ddl="ALTER TABLE orders CHANGE name size INT, ADD note TEXT"
    ),
    make_event(15, "orders", "u", {"id": 1}, {"id": 1, "size": 9, "note": "back"}),
    make_event(16, "items", "c", None, {"id": 8}),
    make_event(17, "items", "t"),
    make_event(18, "items", "c", None, {"id": 9}),
]


@pytest.mark.parametrize(
    "deliveries",
    [
        [SCHEMA_EVOLUTION_EVENTS[:2], SCHEMA_EVOLUTION_EVENTS[2:]],
        [SCHEMA_EVOLUTION_EVENTS[::2], SCHEMA_EVOLUTION_EVENTS[1::2]],
    ],
    ids=["in order", "late"],
)
def test_ddl_and_truncate_are_applied_in_log_order(
    spark, inbox, source, progress, orders, tmp_path, deliveries
):
    for events in deliveries:
        inbox.deliver(*events)
        sync_applying_ddl(inbox.stream, source, "shop", str(tmp_path), progress)
    assert (
        orders.schema.simpleString()
        == "struct<id:bigint,size:int,price:decimal(5,2),note:string>"
    )
    assert collect_sorted_tuples(orders.read()) == [
        (1, 9, None, "back"),
        (2, None, Decimal("1.50"), None),
        (3, 12, Decimal("1.50"), None),
        (4, None, Decimal("2.25"), None),
    ]
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path / "ods_sync_items")).read()
    ) == [(9, None, None)]


def test_out_of_order_change_is_applied_once_its_ddl_arrives(
    spark, inbox, source, progress, tmp_path
):
    recreate_events = [
        make_event(seq, "items", None, ddl=ddl)
        for seq, ddl in (
            (11, "DROP TABLE items"),
            (12, "CREATE TABLE items (id BIGINT, order_id TEXT, PRIMARY KEY (id))"),
        )
    ]
    for events in (
        [make_event(13, "items", "c", None, {"id": 8, "order_id": "A-1"})],
        recreate_events,
    ):
        inbox.deliver(*events)
        sync_applying_ddl(
            inbox.stream, source, "shop", str(tmp_path), progress, tables="items"
        )
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path / "ods_sync_items")).read()
    ) == [(8, "A-1")]


def test_ddl_adds_and_drops_columns_in_sample_mirrors(spark, sample_folder):
    expected_sql = f"""
        SELECT 'ods_sync_data' AS mirror, * REPLACE (branch_no::INT AS branch_no) FROM ({MIRROR_WITH_NEW_FIELDS})
        UNION ALL BY NAME
        ({WITH_TABLES} SELECT 'ods_sync_data_detail' AS mirror, * EXCLUDE last_seq FROM bill_now)
        UNION ALL BY NAME
        ({WITH_TABLES} SELECT 'ods_sync_account' AS mirror, * EXCLUDE (last_seq, tier) FROM account_now)
    """
    assert_matches_sql(
        ddl_applying_sync(spark, sample_folder), sample_folder, expected_sql
    )
