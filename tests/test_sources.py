import json
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtide.catalog import Catalog, SourceTable
from rowtide.operators.capture import capture
from rowtide.operators.changelog import to_typed_changelog
from rowtide.operators.rows import extend
from rowtide.operators.validation import valid_changes
from rowtide.plans.billing_sql import WITH_ENVELOPES
from rowtide.plans.feeds import raw_envelope_feed
from rowtide.sources.envelopes import parse_envelopes
from rowtide.sources.snapshots import read_snapshot_feed
from tests.shop import (
    ITEMS,
    ORDERS,
    RecordingSnapshotSource,
    make_event,
    make_df,
    table,
)
from tests.support import collect_dicts, parse_json_exact, query, collect_sorted_tuples


def test_catalog_resolves_table_lists_and_excludes_system_databases():
    catalog = Catalog([ORDERS, ITEMS, SourceTable("mysql", "user", ())])
    assert catalog.tables("shop") == catalog.user_tables() == [ORDERS, ITEMS]
    assert catalog.tables("shop", "shop.items, orders,items") == [ITEMS, ORDERS]
    assert catalog.tables("mysql") == catalog.tables("Shop") == []
    for table_name in ("Orders", "mysql.user"):
        with pytest.raises(LookupError, match="unknown table"):
            catalog.tables("shop", table_name)


def test_capture_matches_full_table_names_and_skips_deletes_by_default(spark):
    table_ops = [
        ("orders", "c"),
        ("orders", "d"),
        ("orders_bak", "t"),
        ("orders\n", "c"),
        ("orders", None),
        (None, "c"),
    ]
    feed_df = make_df(
        spark,
        [
            make_event(seq, table_name, op)
            for seq, (table_name, op) in enumerate(table_ops)
        ],
    )
    assert collect_sorted_tuples(capture(feed_df, "shop").select("seq")) == [
        (0,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        capture(feed_df, "shop", [r"shop\.x|shop\.orders"], skipped_ops=()).select(
            "seq"
        )
    ) == [(0,), (1,)]
    assert capture(feed_df, "it's ${env:HOME}").isEmpty()


def test_snapshot_rows_round_trip_through_envelopes(spark):
    source_table = table(
        "kinds",
        id="BIGINT",
        price="DECIMAL",
        day="DATE",
        made="DATETIME",
        paid="TIMESTAMP",
        raw="BINARY",
        note="TEXT",
    )
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 120_000, UTC)
    rows = [
        (1, Decimal("1e-20"), date(1, 1, 1), timestamp, timestamp, bytes(100), '"\n😀'),
        (2,),
    ]
    source = RecordingSnapshotSource(spark, {source_table: rows, ORDERS: []})
    feed_df = extend(
        read_snapshot_feed(source, "shop", "shop.kinds"), before_image="string(NULL)"
    )
    parsed_df = to_typed_changelog(
        valid_changes(feed_df, source_table), source_table
    ).select(*source_table.column_names)
    assert collect_dicts(parsed_df) == collect_dicts(source.snapshot(source_table))
    with pytest.raises(LookupError, match="unknown database"):
        read_snapshot_feed(source, "depot")


def test_raw_envelopes_are_ingested_without_precision_loss(spark, folder):
    expected = query(
        folder,
        f"{WITH_ENVELOPES} FROM envelopes WHERE db_name = 'pay' AND op IS DISTINCT FROM 'd' ORDER BY msg_no",
    )
    actual = collect_dicts(raw_envelope_feed(spark, folder).orderBy("msg_no"))
    assert len(actual) == len(expected) > 0
    for row, envelope in zip(actual, expected):
        for column in ("msg_no", "table_name", "seq", "op", "ddl", "payload"):
            assert row[column] == envelope[column]
        assert row["committed_at"] == datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            milliseconds=envelope["ts_ms"]
        )
        for side in ("before", "after"):
            assert row[f"{side}_image"] != "null"
            assert parse_json_exact(row[f"{side}_image"]) == parse_json_exact(
                row["payload"]
            ).get(side)


def test_binlog_positions_are_ordered_by_file_then_offset_then_row(spark):
    positions = [
        ("bin.000009", 4, 0),
        ("bin.000009", 4, 1),
        ("bin.000009", 2**32 - 1, 0),
        ("bin.000010", 4, None),
    ]
    sources = [
        {"db": "shop", "table": "orders", "file": file, "pos": pos, "row": row}
        for file, pos, row in positions
    ]
    payloads = [
        (json.dumps({"source": source, "op": "c", "ts_ms": 0}),) for source in sources
    ]
    seqs = [
        row.seq
        for row in parse_envelopes(
            make_df(spark, payloads, "payload string"), binlog_positions=True
        ).collect()
    ]
    assert seqs == sorted(set(seqs))
    assert len(seqs) == len(positions)
