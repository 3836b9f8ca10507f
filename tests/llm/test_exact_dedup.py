import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import exact_dedup, golomb, plans, plans_sql
from rowtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.brute_force import normalised, min_doc_id
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents
from tests.support import assert_matches_sql

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
SKEWED_ROWS = [
    (
        doc_id,
        (
            "hot  text"
            if doc_id % 3 == 1
            else f"text {doc_id // 2 if doc_id < 60 else doc_id}"
        ),
    )
    for doc_id in range(600)
]


def expected_dedup_rows(rows):
    normalized_rows = [(doc_id, normalised(text)) for doc_id, text in rows]
    for doc_id, text in normalized_rows:
        matching_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        yield doc_id, min_doc_id(matching_ids), len(matching_ids), doc_id == min_doc_id(
            matching_ids
        ), hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)))
def test_golomb_codes_round_trip(values):
    packet = golomb.encode(
        np.sort(np.array(values, np.int64)), np.array([0, len(values)])
    )
    assert golomb.decode(packet)[0].tolist() == sorted(values)


def test_golomb_bits_per_fingerprint_are_near_optimal():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    (packet,) = golomb.encode(values, np.array([0, len(values)])).to_pylist()
    assert 8 * len(packet) / len(values) < 11.7


def test_edge_cases_match_brute_force(odd):
    assert collect_multiset(find_exact_duplicates(odd), *COLUMNS) == Counter(
        expected_dedup_rows(EDGE_CASE_ROWS)
    )


def test_dedup_keeps_one_row_per_text(odd):
    deduped_df = drop_exact_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == {
        row: 1
        for row, expected in zip(EDGE_CASE_ROWS, expected_dedup_rows(EDGE_CASE_ROWS))
        if expected[3]
    }


def test_handles_fingerprint_collisions_and_skew(spark, strained):
    result_df = find_exact_duplicates(
        documents(spark, SKEWED_ROWS), false_suspect_rate=1
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter(
        expected_dedup_rows(SKEWED_ROWS)
    )


def test_only_duplicate_candidates_retain_text(spark, monkeypatch):
    prefilter = exact_dedup._with_suspect_texts
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "_with_suspect_texts",
        lambda *args: captured_dfs.append(prefilter(*args)) or captured_dfs[0],
    )
    find_exact_duplicates(documents(spark, SKEWED_ROWS), false_suspect_rate=1e-9)
    assert captured_dfs[0].filter("text IS NOT NULL").count() == sum(
        expected[2] > 1 for expected in expected_dedup_rows(SKEWED_ROWS)
    )


def test_tolerates_repartitioning_between_scans(spark, monkeypatch):
    prefilter = exact_dedup._with_suspect_texts
    monkeypatch.setattr(
        exact_dedup,
        "_with_suspect_texts",
        lambda df, *args: prefilter(df.repartition(5), *args),
    )
    assert collect_multiset(
        find_exact_duplicates(documents(spark, SKEWED_ROWS)), *COLUMNS
    ) == Counter(expected_dedup_rows(SKEWED_ROWS))


def test_empty_input_returns_no_rows(nothing):
    assert not collect_multiset(find_exact_duplicates(nothing))


def test_plan_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        plans.exact_dedup(spark, sample_folder), sample_folder, plans_sql.EXACT_DEDUP
    )
