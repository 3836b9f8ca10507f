from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import plans, plans_sql
from rowtide.llm.decontamination import WuManber, drop_contaminated, find_contamination
from tests.llm.brute_force import contamination
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text
from tests.support import assert_matches_sql

BENCHMARK_ITEMS = [
    (9, generate_text(1, 20).upper().replace(" ", ", ")),
    (10, generate_text(1, 15)),
    (10, generate_text(1, 15)),
    (11, "One!"),
    (12, "漢字 😀"),
    (13, None),
    (14, "?!"),
    (15, generate_text(5, 13)),
    (16, "one Ünïcode stays"),
    (None, generate_text(3, 5)),
]


def benchmark(spark, items):
    return (
        spark.createDataFrame(items, "item_id long, text string")
        .coalesce(1)
        .selectExpr("*", "0 AS doc_id")
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(1, 13), st.integers(0, 800), st.integers(0, 99))
def test_wu_manber_finds_all_matches(pattern_length, n_words, seed):
    rng = np.random.default_rng(seed)
    words = rng.integers(0, 3, n_words + pattern_length, np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(words, pattern_length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 4)], axis=0)
    matches = [
        pair
        for starts, pattern_ids in WuManber(patterns).find(words)
        for pair in zip(starts, pattern_ids)
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero((windows[:, None] == patterns).all(axis=2)))
    )


def test_wu_manber_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (1000, 13), np.uint32))
    assert len(matcher.stops(rng.integers(0, 5000, 100_000, np.uint32))) < 500


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 150])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, odd, bytes_per_pass
):
    result_df = find_contamination(
        odd, benchmark(spark, BENCHMARK_ITEMS), benchmark_bytes_per_pass=bytes_per_pass
    )
    expected = Counter(
        (doc_id, *contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_drops_documents_at_five_percent_contamination(spark):
    docs_df = documents(
        spark,
        [
            (1, "one " + generate_text(8, 19)),
            (2, "one " + generate_text(8, 20)),
            (3, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df, "doc_id"
    ) == {(2,): 1, (3,): 2}


def test_handles_empty_corpus_or_benchmark(spark, odd, nothing):
    assert not collect_multiset(
        find_contamination(nothing, benchmark(spark, BENCHMARK_ITEMS))
    )
    assert collect_multiset(
        find_contamination(odd, benchmark(spark, [])), "contaminated"
    ) == {(False,): len(EDGE_CASE_ROWS)}


def test_plan_matches_reference_sql(spark, sample_folder):
    result_df = plans.benchmark_contamination(spark, sample_folder)
    assert_matches_sql(result_df, sample_folder, plans_sql.BENCHMARK_CONTAMINATION)
