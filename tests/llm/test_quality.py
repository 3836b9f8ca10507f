import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import plans
from rowtide.llm.quality import (
    drop_low_quality,
    fit_hinge_loss,
    log_count_ratios,
    score_quality,
    train_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    labels,
    generate_text,
    stored,
)


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    true_labels = dict(stored(sample_folder, "labels", "doc_id", "quality"))
    scored_rows = plans.quality_scores(spark, sample_folder).collect()
    assert len(scored_rows) == len(stored(sample_folder, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 4))
    targets = np.sign(features @ [1, -2, 0.5, 0] + 0.7 + rng.normal(size=80))
    weights, bias = fit_hinge_loss(
        [(np.arange(4), row) for row in features], targets, 4, cost=0.5, tolerance=1e-6
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - targets * (features @ params[:4] + params[4])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        loss(solution) <= loss(solution + step) + 1e-4
        for step in rng.normal(scale=0.01, size=(500, 5))
    )


def test_log_count_ratios_indicate_class_and_ignore_rare_features():
    ratios = log_count_ratios(
        np.array([9, 0, 10, 1]), np.array([0, 100, 100, 0]), least_documents=2
    )
    assert ratios[0] < -2 < 2 < ratios[1] and ratios[2:].tolist() == [0, 0]


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, odd):
    low_quality = [
        (100 + n, generate_text(n, 30).upper().replace(" ", "!!! ")) for n in range(12)
    ]
    high_quality = [(200 + n, generate_text(50 + n, 30)) for n in range(12)]
    label_rows = [(doc_id, 0) for doc_id, _ in low_quality[2:]] + [
        (doc_id, 1) for doc_id, _ in high_quality[2:]
    ] * 2
    label_rows += [(1, 1), (9, 1), (4, None), (None, 0), (200, 0), (200, 1), (999, 1)]
    docs_df = documents(spark, EDGE_CASE_ROWS + low_quality + high_quality)
    model = train_quality(
        docs_df, labels(spark, "quality", label_rows), sample_bytes=20_000
    )
    expected = Counter(
        (doc_id, float(model.scores(pa.array([text or ""]))[0]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(score_quality(odd, model), "doc_id", "score") == expected

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {
        doc_id
        for (doc_id,) in collect_multiset(
            filtered_df.filter("doc_id BETWEEN 100 AND 299"), "doc_id"
        )
    } == {doc_id for doc_id, _ in high_quality}


@pytest.mark.parametrize("given, predicted", [([], 1), ([(6, 0)], 0)])
def test_predicts_single_class_with_insufficient_labels(spark, odd, given, predicted):
    model = train_quality(odd, labels(spark, "quality", given))
    assert collect_multiset(score_quality(odd, model), "predicted") == {
        (predicted,): len(EDGE_CASE_ROWS)
    }


def test_empty_input_returns_no_rows(spark, nothing):
    assert not collect_multiset(
        score_quality(
            nothing, train_quality(nothing, labels(spark, "quality", [(1, 1)]))
        )
    )
