"""Document quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, ACL 2012).

Features are binary indicators of hashed word n-grams and word-shape n-grams. Shapes such as ``Aa,`` or ``A!``
generalize to unseen words and languages. Each feature is scaled by its naive Bayes log-count ratio, and a linear
hinge-loss model is fitted to the scaled vectors by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    distinct,
    hash_values,
    to_list_array,
    sigmoid,
    lengths_to_offsets,
    to_byte_buffer,
    rolling_hashes,
    mix_hashes,
)
from rowtide.llm.corpus import (
    TEXT_KEY,
    join_labels,
    filter_kept_documents,
    select_texts,
)
from rowtide.llm.tasks import limit_batch_size, map_texts, sum_vectors
from rowtide.operators.rows import aggregate, extend

_FEATURE_BITS = 19
_N_FEATURES = 2 << _FEATURE_BITS
"""Word n-grams hash to the first half and shape n-grams to the second, so collisions cannot mask the fewer shapes."""
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 4, 8)
_BYTE_TO_SHAPE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEAT_MARKER = 1
"""Sentinel shape for a word that repeats the previous word."""
_LOGIT_AT_MARGIN = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Trained NBSVM parameters. The model size is independent of the corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, batch: pa.Array) -> np.ndarray:
        row_indices, features = ngram_indicators(batch)
        products = self.weights[features] * _normalize_features(
            row_indices, features, self.ratios
        )
        return sigmoid(
            _LOGIT_AT_MARGIN
            * (np.bincount(row_indices, products, len(batch)) + self.bias)
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    cost: float = 1.0,
    least_documents: int = 5,
    sample_rows: int = 8_000,
    sample_bytes: int = 24 << 20,
) -> QualityModel:
    """Train a quality model on the documents labeled 1 (good) or 0 (bad) in ``labels``.

    Log-count ratios use all labeled documents; n-grams with a document frequency below ``least_documents`` are
    ignored. The SVM, with penalty parameter ``cost``, is fitted on a deterministic pseudo-random sample of distinct,
    untruncated texts, capped at ``sample_rows`` and ``sample_bytes``. Null and conflicting labels are ignored.
    With no labels every score is 0.5; with a single class, the model always predicts that class.
    """
    examples_df = join_labels(documents, labels, label)

    def count_features(batches):
        for batch in limit_batch_size(batches):
            row_indices, features = ngram_indicators(batch["text"])
            yield np.bincount(
                batch["label"].to_numpy()[row_indices] * _N_FEATURES + features,
                minlength=2 * _N_FEATURES,
            )

    def extract_features(batch):
        row_indices, features = ngram_indicators(batch["text"])
        return (
            batch["rank"],
            batch["label"],
            to_list_array(
                features, np.searchsorted(row_indices, np.arange(len(batch) + 1))
            ),
        )

    ratios = log_count_ratios(
        *sum_vectors(examples_df, count_features, 2 * _N_FEATURES).reshape(2, -1),
        least_documents,
    )
    sample_df = _sample_examples(examples_df, sample_rows, sample_bytes)
    sample = map_texts(
        sample_df, extract_features, "rank long, label int, features array<int>"
    ).toArrow()
    order = np.argsort(sample["rank"].to_numpy())
    sparse_rows = [
        (indices, _normalize_features(np.zeros_like(indices), indices, ratios))
        for indices in sample["features"].to_numpy()[order]
    ]
    signed_labels = 2.0 * sample["label"].to_numpy()[order] - 1
    return QualityModel(
        ratios, *fit_hinge_loss(sparse_rows, signed_labels, _N_FEATURES, cost)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) for each row.

    The score is the sigmoid of the scaled margin and depends only on the text. A null text or one with no words
    has no features, so its score is determined by the bias.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored_df = map_texts(
        select_texts(documents, text_key=TEXT_KEY),
        lambda batch: (
            batch["doc_id"],
            batch["text_key"],
            broadcast_model.value.scores(batch["text"]),
        ),
        "doc_id long, text_key long, score double",
    )
    return extend(scored_df, predicted="CAST(score >= 0.5 AS INT)")


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Filter out documents that the model classifies as low quality, preserving all columns."""
    return filter_kept_documents(
        documents, extend(score_quality(documents, model), kept="predicted = 1")
    )


def ngram_indicators(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs of the batch as two parallel arrays."""
    words = TokenizedTexts(batch)
    encoded_words = words.array().dictionary_encode()
    word_indices, (data, offsets) = encoded_words.indices.to_numpy(), to_byte_buffer(
        encoded_words.dictionary
    )
    word_hashes = hash_values(
        to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    )[word_indices]
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_SHAPE), np.uint8)
    is_run_start = np.diff(char_classes, prepend=np.uint8(ord(" "))) != 0
    encoded_shapes = to_binary_array(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    shape_hashes = hash_values(encoded_shapes.dictionary)[
        encoded_shapes.indices.to_numpy()
    ][word_indices]
    word_rows = words.text_numbers()
    shape_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ] = _REPEAT_MARKER

    pairs = []
    for feature_group, (tokens, ngram_sizes) in enumerate(
        [(word_hashes, _WORD_NGRAMS), (shape_hashes, _SHAPE_NGRAMS)]
    ):
        for n in ngram_sizes:
            buckets = (
                mix_hashes(rolling_hashes(tokens, n) + n) >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            ngram_rows = word_rows[: len(buckets)]
            pairs.append(
                ((2 * ngram_rows + feature_group) << _FEATURE_BITS | buckets)[
                    ngram_rows == word_rows[n - 1 :]
                ]
            )
    pairs = distinct(np.concatenate(pairs))
    return pairs >> (_FEATURE_BITS + 1), pairs & (_N_FEATURES - 1)


def log_count_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray, least_documents: int
) -> np.ndarray:
    """Compute ``log((p / |p|) / (q / |q|))`` from smoothed positive-class counts ``p`` and negative-class counts ``q``.

    Smoothing is proportional to class size, so rare n-grams are not biased toward the minority class.
    """
    if not (neg_counts.any() and pos_counts.any()):
        return np.zeros(len(neg_counts), np.float32)
    smoothing = 2 / (neg_counts.sum() + pos_counts.sum())
    ratios = np.log(
        (pos_counts / pos_counts.sum() + smoothing)
        / (neg_counts / neg_counts.sum() + smoothing)
    )
    return np.where(neg_counts + pos_counts >= least_documents, ratios, 0).astype(
        np.float32
    )


def fit_hinge_loss(
    sparse_rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.01,
    max_iter: int = 1000,
) -> tuple[np.ndarray, float]:
    """Minimize ``(|w|^2 + b^2) / 2 + cost * sum(max(0, 1 - y * (w.x + b)))`` for sparse ``(features, values)`` rows.

    Each step solves the dual exactly for one row's multiplier. A shrinking heuristic removes rows stuck at a bound
    from the active set until the rest converge. All rows are rechecked before declaring convergence.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(sparse_rows))
    hessian_diag = [1 + float(values @ values) for _, values in sparse_rows]
    rng = np.random.default_rng(0)
    active = range(len(sparse_rows))
    for _ in range(max_iter):
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), old_alpha = sparse_rows[i], alphas[i]
            gradient = signed_labels[i] * (weights[features] @ values + bias) - 1
            if (old_alpha == 0 and gradient > 0) or (
                old_alpha == cost and gradient < 0
            ):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
            alphas[i] = min(max(old_alpha - gradient / hessian_diag[i], 0), cost)
            step = (alphas[i] - old_alpha) * signed_labels[i]
            weights[features] += step * values
            bias += step
        if max_gradient <= tolerance and len(active) == len(sparse_rows):
            break
        active = next_active if max_gradient > tolerance else range(len(sparse_rows))
    return weights.astype(np.float32), float(bias)


def _normalize_features(
    row_indices: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text and separately for word and shape features."""
    values = ratios[features]
    group_ids = 2 * row_indices + (features >> _FEATURE_BITS)
    return (
        values / np.sqrt(np.bincount(group_ids, values * values) + 1e-12)[group_ids]
    ).astype(np.float32)


def _sample_examples(
    examples_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct examples by lowest hash ``rank``, up to the limits. Selection uses only ranks and sizes."""
    ranked_df = extend(
        examples_df, rank="xxhash64(text, label)", n_bytes="octet_length(text)"
    )
    sizes_df = aggregate(
        ranked_df.filter(f"n_bytes <= {max_bytes}"), ["rank"], n_bytes="max(n_bytes)"
    )
    candidates_df = sizes_df.orderBy("rank").limit(max_rows)
    selected_df = extend(
        candidates_df, total="sum(n_bytes) OVER (ORDER BY rank)"
    ).filter(f"total <= {max_bytes}")
    return (
        ranked_df.join(F.broadcast(selected_df.select("rank")), "rank")
        .select("rank", "label", "text")
        .distinct()
    )
