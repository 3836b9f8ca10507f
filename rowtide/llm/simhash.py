"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rowtide.llm.arrays import TokenizedTexts, concat_ranges
from rowtide.llm.corpus import TEXT_KEY, filter_kept_documents, select_texts
from rowtide.llm.pigeonhole import find_hamming_edges
from rowtide.llm.tasks import map_texts
from rowtide.operators.graph import find_connected_components
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.operators.skew import lookup_join
from rowtide.workspace import written

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(documents: DataFrame, *, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``fingerprint``, the strict bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are hashed with XXH64 (seed 42), and every
    occurrence counts. A text shorter than ``shingle_words`` is a single shingle; one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        select_texts(documents, text_key=TEXT_KEY),
        lambda batch: (
            batch["doc_id"],
            batch["text_key"],
            _compute_simhash(batch["text"], shingle_words),
        ),
        "doc_id long, text_key long, fingerprint long",
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    For each row, returns the ``compute_fingerprints`` columns plus ``component_id``, the smallest id in its cluster.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. Null and empty texts form a regular
    cluster. ``search_options`` is passed to ``find_hamming_edges`` and does not affect the result.
    """
    fingerprints_df = written(
        compute_fingerprints(documents, shingle_words=shingle_words)
    )
    distinct_df = written(
        aggregate(fingerprints_df, ["fingerprint"], first_id="min(doc_id)")
    )
    components_df = find_connected_components(
        find_hamming_edges(
            distinct_df.select("fingerprint"), max_distance, **search_options
        )
    )
    labeled_df = distinct_df.join(
        select_columns(components_df, "label", fingerprint="node"),
        "fingerprint",
        "left",
    )
    labeled_df = written(
        select_columns(
            labeled_df, "fingerprint", "first_id", label="coalesce(label, fingerprint)"
        )
    )
    min_ids_df = written(aggregate(labeled_df, ["label"], component_id="min(first_id)"))
    clusters_df = lookup_join(
        labeled_df, min_ids_df, ["label"], "inner", stored=True
    ).select("fingerprint", "component_id")
    return lookup_join(
        fingerprints_df, clusters_df, ["fingerprint"], "inner", stored=True
    ).select(*fingerprints_df.columns, "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    flagged_df = extend(
        find_near_duplicates(documents, **options), kept="doc_id <=> component_id"
    )
    return filter_kept_documents(documents, flagged_df, once=True)


def _compute_simhash(batch: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(batch, lower=True)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    all_starts = concat_ranges(words.first[:-1], n_shingles)
    all_row_indices = np.repeat(np.arange(len(batch)), n_shingles)
    bit_counts = np.zeros((len(batch), 8, 8))
    for offset in range(0, len(all_starts), _SHINGLES_PER_BATCH):
        starts = all_starts[offset : offset + _SHINGLES_PER_BATCH]
        row_indices = all_row_indices[offset : offset + _SHINGLES_PER_BATCH]
        shingles = words.joined(
            starts, np.minimum(starts + shingle_words, words.first[row_indices + 1])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                row_indices * 256 + byte_values, minlength=256 * len(batch)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    return np.packbits(
        2 * bit_counts > n_shingles[:, None, None], bitorder="little"
    ).view("<i8")
