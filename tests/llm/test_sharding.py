from collections import Counter

import pytest
import xxhash

from rowtide.llm import plans
from rowtide.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, stored
from tests.support import physical_plan


def expected_shard(doc_id, lookup_table):
    unsigned_hash = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id), 42)
    return lookup_table[
        (unsigned_hash - (unsigned_hash >> 63 << 64)) % len(lookup_table)
    ]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(37), 1009)
    assert set(Counter(lookup_table).values()) == {27, 28}
    assert lookup_table == build_lookup_table(range(36, -1, -1), 1009)


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 20])
    assert sum(old != new for old, new in zip(before, after) if old != 20) < 0.02 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size",
    [([0, 1], 1000), ([], 7), ([1, 1], 7), (range(8), 7), ([0], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_cases_are_assigned_without_shuffle_and_written_intact(
    spark, odd, tmp_path
):
    sharded_df = assign_shards(odd.selectExpr("*", "'old' AS shard"), 5, table_size=101)
    lookup_table = build_lookup_table(range(5), 101)
    assert sharded_df.columns == [*odd.columns, "shard"]
    assert "BroadcastHashJoin" in physical_plan(
        sharded_df
    ) and "hashpartitioning" not in physical_plan(sharded_df)
    write_shards(sharded_df, path := str(tmp_path / "shards"))
    expected = Counter(
        (doc_id, text, "clash", expected_shard(doc_id, lookup_table))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(spark.read.parquet(path), "doc_id", "text", "slot", "shard")
        == expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert not collect_multiset(assign_shards(nothing, 3))


def test_plan_assigns_each_document_to_expected_shard(spark, sample_folder):
    lookup_table = build_lookup_table(range(plans.N_SHARDS))
    rows = stored(sample_folder, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, expected_shard(doc_id, lookup_table), len(text.encode()))
        for doc_id, text in rows
    )
    assert collect_multiset(plans.document_shards(spark, sample_folder)) == expected
