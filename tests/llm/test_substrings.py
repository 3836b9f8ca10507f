import random
from collections import Counter

import pytest

from rowtide.llm import plans, plans_sql
from rowtide.llm.corpus import assign_balanced_groups
from rowtide.llm.substrings import remove_duplicate_substrings
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text
from tests.support import assert_matches_sql

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def test_edge_cases_match_brute_force(odd):
    assert collect_multiset(remove_duplicate_substrings(odd), *COLUMNS) == Counter(
        remove_repeated_substrings(EDGE_CASE_ROWS, 50)
    )


@pytest.mark.parametrize("width", [1, 7, 10])
def test_handles_frequent_blocks_from_two_word_vocabulary(spark, width):
    rows = [(i * 37 % 101, generate_text(i, i % 40, n_kinds=2)) for i in range(100)]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window_words=width, group_bytes=600
    )
    assert collect_multiset(deduped_df, *COLUMNS) == Counter(
        remove_repeated_substrings(rows, width)
    )


def test_handles_all_alignments_periodic_text_and_frequent_passage(spark):
    rng = random.Random(1)
    rows = [
        (
            offset,
            f"{generate_text(offset, offset)} {generate_text(100 + offset, 49 + offset % 2)} end",
        )
        for offset in range(52)
    ]
    rows += [
        (1000 + offset, f"start {generate_text(100 + offset, 49 + offset % 2)}")
        for offset in range(52)
    ]
    rows += [
        (
            2000 + n,
            f"{generate_text(n + 500, rng.randrange(30))} {generate_text(7777, 60 + n % 90)}",
        )
        for n in range(60)
    ]
    rows += [
        (3000, "la " * 60),
        (3001, "la " * 5000),
        (3002, "a b c " * 40),
        (3003, "b c a " * 700),
    ]
    assert collect_multiset(
        remove_duplicate_substrings(documents(spark, rows)), *COLUMNS
    ) == Counter(remove_repeated_substrings(rows, 50))


def test_finds_duplicate_absent_from_first_document_with_matching_blocks(spark):
    passage = generate_text(1, 60).split()
    partial_match = " ".join(
        [*passage[:25], *generate_text(2, 25).split(), *passage[25:50]]
    )
    rows = [
        (1, partial_match),
        (2, " ".join(passage)),
        (3, " ".join(["x", "y", *passage, "z"])),
    ]
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert removed_spans == {1: [], 2: [], 3: [(2, 60)]}


def test_skewed_duplicate_rows_are_balanced_across_groups(spark):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)] + [
        (None, generate_text(3, 60)),
        (-1, generate_text(4, 60)),
    ] * 100
    docs_df = documents(spark, rows)
    group_bytes = 8000
    groups_df, _ = assign_balanced_groups(docs_df, group_bytes)
    assert max(collect_multiset(groups_df, "group").values()) < 50
    assert collect_multiset(
        remove_duplicate_substrings(docs_df, group_bytes=group_bytes), *COLUMNS
    ) == Counter(remove_repeated_substrings(rows, 50))


def test_empty_input_returns_no_rows(nothing):
    assert not collect_multiset(remove_duplicate_substrings(nothing))


def test_plan_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        plans.substring_dedup(spark, sample_folder),
        sample_folder,
        plans_sql.SUBSTRING_DEDUP,
    )
