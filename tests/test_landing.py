"""Test quarantine output and crash recovery of the landing jobs."""

import json

import pytest

from rowtide.plans import columns, feeds, mirrors
from rowtide.plans.billing_sql import WITH_ENVELOPES, WITH_IMAGES, WITH_PAYMENTS
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.files import MESSAGES_SCHEMA
from rowtide.streaming import landing
from rowtide.streaming.mirror import sync_from_messages
from tests.shop import ORDERS, StreamInputDir, at, make_event
from tests.support import (
    assert_matches_sql,
    simulate_crash_before_commit,
    collect_sorted_tuples,
)

NO_ENVELOPE_SQL = """
    SELECT msg_no, 'no_envelope' AS reason FROM messages ANTI JOIN envelopes USING (msg_no) WHERE payload NOTNULL"""
INVALID_PAYMENTS_SQL = "SELECT msg_no, reason FROM faults WHERE reason NOTNULL"
UNKNOWN_OP_SQL = "'unknown_op' AS reason FROM {} WHERE op NOT IN ('r', 'c', 'u', 'd')"

EXPECTED_QUARANTINE_SQL = {
    feeds.envelope_to_changelog: f"{WITH_IMAGES} SELECT seq, {UNKNOWN_OP_SQL.format('changes')}",
    feeds.changelog_to_typed: f"""{WITH_IMAGES},
        bills AS (FROM changes WHERE (db_name, table_name) = ('billing', 'data_detail'))
        FROM faults SEMI JOIN bills USING (seq) WHERE reason NOTNULL UNION SELECT seq, {UNKNOWN_OP_SQL.format("bills")}""",
    feeds.raw_envelope_feed: f"{WITH_ENVELOPES} {NO_ENVELOPE_SQL}",
    feeds.conform_source_types: f"""{WITH_PAYMENTS} SELECT msg_no, {UNKNOWN_OP_SQL.format("payment_changes")}
        UNION {INVALID_PAYMENTS_SQL} AND msg_no IN (SELECT msg_no FROM payment_changes WHERE op != 'd')""",
    mirrors.raw_feed_sync: f"""{WITH_PAYMENTS} SELECT msg_no, {UNKNOWN_OP_SQL.format("payment_changes")}
        UNION {INVALID_PAYMENTS_SQL} UNION {NO_ENVELOPE_SQL}""",
}


@pytest.fixture
def quarantine_of(spark, sample_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "rowtide.plans.billing.scratch_path", lambda *args: str(tmp_path)
    )
    return lambda plan: (
        plan(spark, sample_folder),
        spark.read.parquet(str(tmp_path / "quarantine")),
    )


@pytest.fixture
def messages(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "messages", MESSAGES_SCHEMA)


def make_message(msg_no, seq, table="orders"):
    source = {"db": "shop", "table": table, "pos": seq}
    envelope = {
        "source": source,
        "op": "c",
        "ts_ms": 0,
        "after": {"id": 1, "name": str(seq)},
    }
    return msg_no, at(msg_no), json.dumps(envelope)


def run_with_crash_recovery(job, input_dir, progress, first_batch, second_batch):
    input_dir.deliver(*first_batch)
    job()
    simulate_crash_before_commit(progress)
    input_dir.deliver(*second_batch)
    job()


@pytest.mark.parametrize("plan", EXPECTED_QUARANTINE_SQL)
def test_rejected_records_are_quarantined_with_reason(
    quarantine_of, sample_folder, plan
):
    _, rejected_df = quarantine_of(plan)
    key = "msg_no" if "msg_no" in rejected_df.columns else "seq"
    assert_matches_sql(
        rejected_df.select(key, "reason"), sample_folder, EXPECTED_QUARANTINE_SQL[plan]
    )


def test_every_wallet_is_either_filled_or_quarantined(quarantine_of, sample_folder):
    filled_df, rejected_df = quarantine_of(columns.fill_defaults)
    assert (
        rejected_df.filter("missing_column IS NOT NULL").count()
        == rejected_df.count()
        > 0
    )
    assert_matches_sql(
        filled_df.select("id").union(rejected_df.select("id")),
        sample_folder,
        "SELECT id FROM wallet_rows",
    )


def test_images_are_routed_exactly_once_after_crash(spark, inbox, progress, tmp_path):
    def run_job():
        landing.route_by_table(
            inbox.stream,
            [ORDERS],
            landing.routes_table(spark, str(tmp_path / "routes")),
            progress,
        )

    changes = [
        make_event(day, "orders", "c", None, {"id": day}, second=86_400 * day)
        for day in range(3)
    ]
    run_with_crash_recovery(run_job, inbox, progress, changes[1:], changes[:2])
    route_df = spark.read.parquet(str(tmp_path / "routes" / "route=shop.orders"))
    assert collect_sorted_tuples(route_df.select("seq")) == [(0,), (1,), (2,)]


def test_matching_envelopes_land_exactly_once_after_crash(
    spark, messages, progress, tmp_path
):
    def run_job():
        landing.land_envelopes(
            messages.stream, "shop", landing_table, progress, patterns=[r"shop\.ord.*"]
        )

    landing_table = BatchTable(spark, str(tmp_path / "landed"))
    run_with_crash_recovery(
        run_job,
        messages,
        progress,
        [make_message(1, 1), (2, at(2), "junk")],
        [make_message(3, 2), make_message(4, 3, "items")],
    )
    assert collect_sorted_tuples(landing_table.read().select("msg_no")) == [(1,), (3,)]
    assert collect_sorted_tuples(
        progress.quarantine().read().select("msg_no", "payload")
    ) == [(2, "junk")]


def test_sync_from_messages_resumes_after_crash(spark, messages, progress, tmp_path):
    def run_job():
        sync_from_messages(messages.stream, ORDERS, mirror, progress)

    mirror = KeyedTable(spark, str(tmp_path / "mirror"))
    run_with_crash_recovery(
        run_job,
        messages,
        progress,
        [make_message(1, 5)],
        [make_message(2, 9), make_message(3, 7)],
    )
    assert len(mirror.parts()) == 2 and collect_sorted_tuples(mirror.read()) == [
        (1, "9", None)
    ]


def test_redeliveries_are_deduplicated_and_counted_once_after_crash(
    spark, messages, progress, tmp_path
):
    def make_deduplicator():
        return landing.MessageDeduplicator(str(tmp_path / "envelopes"), progress)

    first_batch = [make_message(1, 5), make_message(2, 5)]
    second_batch = [make_message(3, 5), make_message(4, 6)]
    run_with_crash_recovery(
        lambda: make_deduplicator().follow(messages.stream),
        messages,
        progress,
        first_batch,
        second_batch,
    )
    assert collect_sorted_tuples(
        make_deduplicator().read().select("seq", "n_deliveries")
    ) == [(5, 3), (6, 1)]
    assert collect_sorted_tuples(
        make_deduplicator().envelopes.read().select("payload")
    ) == [(row[2],) for row in second_batch]
