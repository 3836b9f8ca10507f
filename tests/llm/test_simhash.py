import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import plans
from rowtide.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from rowtide.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import hamming_groups, simhash, min_doc_id
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    stored,
)


def expected_components(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = hamming_groups([fp for _, fp in fingerprints], 4)
    return [
        (
            doc_id,
            fp,
            min_doc_id(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid_levels = [
        levels for levels in itertools.product(range(6), repeat=3) if sum(levels) == 5
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_levels, key=lambda levels: query_costs[range(3), levels].sum()
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = group_correlated_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.6, 0.01), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


@pytest.mark.parametrize(
    "distance, options",
    [(4, {}), (4, {"cell_size": 8}), (6, {"n_partitions": 5}), (1, {})],
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, options):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(14) for _ in range(200)
    ]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = np.unique(np.array(values, np.uint64)).view(np.int64)
    edges = collect_multiset(
        find_hamming_edges(
            spark.createDataFrame(pa.table({"fingerprint": values})),
            distance,
            **options,
        )
    )
    components = {value: frozenset([value]) for value in values.tolist()}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    assert components == hamming_groups(values.tolist(), distance)


def test_edge_cases_and_large_near_duplicate_cluster_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + i, f"{generate_text(9, 300)} {generate_text(i, i % 9)}")
        for i in range(120)
    ]
    result_df = find_near_duplicates(documents(spark, rows), cell_size=16)
    assert collect_multiset(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected_components(rows))


def test_dedup_keeps_one_row_per_component(odd):
    deduped_df = drop_near_duplicates(odd)
    expected = {
        row: 1
        for row, (doc_id, _, component_id) in zip(
            EDGE_CASE_ROWS, expected_components(EDGE_CASE_ROWS)
        )
        if doc_id == component_id
    }
    assert (
        deduped_df.columns == odd.columns
        and collect_multiset(deduped_df, "doc_id", "text") == expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert not collect_multiset(find_near_duplicates(nothing))


def test_plan_matches_brute_force(spark, sample_folder):
    expected = expected_components(stored(sample_folder, "documents", "doc_id", "text"))
    expected_hex = Counter(
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in expected
    )
    assert collect_multiset(plans.simhash_groups(spark, sample_folder)) == expected_hex
