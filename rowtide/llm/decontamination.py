"""Benchmark decontamination using word-level Wu-Manber multi-pattern search (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    coverage_mask,
    distinct,
    to_list_array,
    find_indices,
    concat_ranges,
    mix_hashes,
    slice_by_size,
)
from rowtide.llm.corpus import TEXT, TEXT_KEY, filter_kept_documents, select_texts
from rowtide.llm.tasks import map_texts
from rowtide.operators.rows import aggregate, extend, select_columns, union
from rowtide.workspace import written

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 256
_COMPARISONS_PER_BATCH = 1 << 18
_MATCH_SCHEMA = "doc_id long, text_key long, n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    max_words_per_hit: int = 20,
    benchmark_bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Find word n-gram overlap between documents and a benchmark of ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each item is split into
    sliding windows of ``window_words`` words. A shorter item is a single window, and an item that is null or has
    no words produces none.

    Returns one row per input row with ``doc_id``, ``text_key``, ``n_words``, ``hit_words`` (word positions covered
    by a matching window), ``item_ids`` (sorted, distinct strings), ``n_hit`` and ``contaminated``. A document is
    contaminated if at least ``1 / max_words_per_hit`` of its words match; one with no words never is. Items with
    a null id contribute to ``hit_words`` but are omitted from ``item_ids``.

    The search index is broadcast for about ``benchmark_bytes_per_pass`` of items at a time. A larger benchmark
    requires multiple passes over the documents, and the results are merged.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts_df = select_texts(documents, text_key=TEXT_KEY)
    items_df = select_columns(
        benchmark, item_id="CAST(item_id AS STRING)", text=TEXT
    ).distinct()
    n_passes = (
        1
        + items_df.selectExpr("coalesce(sum(octet_length(text) + 1), 0)").first()[0]
        // benchmark_bytes_per_pass
    )
    pass_dfs = (
        _find_benchmark_matches(
            texts_df,
            items_df.filter(
                f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_index}"
            ).toArrow(),
            window_words,
        )
        for pass_index in range(n_passes)
    )
    matches_df = next(pass_dfs)
    if extra_dfs := [
        written(pass_df.filter("size(hit_words) > 0")) for pass_df in pass_dfs
    ]:
        matches_df = _merged(matches_df, union(extra_dfs))
    matches_df = extend(matches_df, n_hit="CAST(size(hit_words) AS BIGINT)")
    return extend(
        matches_df, contaminated=f"n_hit > 0 AND {max_words_per_hit} * n_hit >= n_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return filter_kept_documents(
        documents,
        extend(
            find_contamination(documents, benchmark, **options), kept="NOT contaminated"
        ),
    )


class WuManber:
    """Searches a sequence of token ids for equal-length patterns, given as the rows of a matrix.

    The shift table maps the last block of the current window to the distance to the next possible match. When
    the shift is zero, the suffix block's hash selects a bucket of patterns, the prefix block's hash filters it,
    and the remaining candidates are verified token by token.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        token_ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        self.longest_shift = self.length - self.block + 1
        table_size = 1 << min(22, (8 * token_ids.size).bit_length())
        self.shifts = np.full(
            table_size, self.longest_shift, np.min_scalar_type(self.longest_shift)
        )
        for offset in range(self.longest_shift):
            self.shifts[
                self._block_hashes(token_ids, starts + offset) & (table_size - 1)
            ] = (self.longest_shift - 1 - offset)
        keys = self._bucket_keys(token_ids, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def find(self, token_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern indices of all matches, in batches."""
        starts = self.stops(token_ids)
        keys = self._bucket_keys(token_ids, starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        n_candidates = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        for chunk in slice_by_size(n_candidates, _COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[chunk], n_candidates[chunk])
            pattern_indices = self.by_bucket[
                concat_ranges(bucket_starts[chunk], n_candidates[chunk])
            ]
            for offset in range(self.length):
                is_match = (
                    token_ids[positions + offset]
                    == self.patterns[pattern_indices, offset]
                )
                positions = positions[is_match]
                pattern_indices = pattern_indices[is_match]
            yield positions, pattern_indices

    def stops(self, token_ids: np.ndarray) -> np.ndarray:
        """Return candidate start positions (zero shift). The scan is vectorised, with one cursor per segment."""
        n_starts = len(token_ids) - self.length + 1
        cursors = np.arange(0, n_starts, _WORDS_PER_CURSOR)
        candidates = [np.zeros(0, np.int64)]
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_starts)
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(token_ids, cursors + self.longest_shift - 1)
                & (len(self.shifts) - 1)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _block_hashes(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return mix_hashes(
            token_ids[positions].astype(np.uint64) << 32
            | token_ids[positions + self.block - 1]
        )

    def _bucket_keys(self, token_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = self._block_hashes(token_ids, starts + self.longest_shift - 1)
        prefix = self._block_hashes(token_ids, starts)
        return suffix << 32 | prefix >> 32


class _BenchmarkIndex:
    """Search index of benchmark windows. Uses one matcher per window length so short items do not limit all shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].combine_chunks().drop_null().unique().sort()
        tokens = TokenizedTexts(
            items["text"].combine_chunks(), NON_ALPHANUMERIC, lower=True
        )
        self.vocabulary = tokens.array().unique()
        token_ids = self._numbers(tokens)
        lengths = np.minimum(tokens.counts, window_words)
        item_indices = find_indices(items["item_id"], self.item_ids)
        self.searches = []
        for length in distinct(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, tokens.counts - length + 1, 0)
            windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[
                concat_ranges(tokens.first[:-1], n_windows)
            ]
            patterns, window_to_pattern = np.unique(
                windows, axis=0, return_inverse=True
            )
            window_to_item = np.repeat(item_indices, n_windows)
            pattern_to_items = _collect_sorted_sets(
                window_to_pattern[window_to_item >= 0],
                window_to_item[window_to_item >= 0],
                len(patterns),
            )
            self.searches.append((WuManber(patterns), pattern_to_items))

    def findings(
        self, documents: pa.Array
    ) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return the word count, matched word positions and matched item ids for each document."""
        tokens = TokenizedTexts(documents, NON_ALPHANUMERIC, lower=True)
        token_ids = self._numbers(tokens)
        token_to_doc = tokens.text_numbers()
        empty = np.zeros(0, np.int64)
        starts = [empty]
        ends = [empty]
        hit_docs = [empty]
        hit_items = [empty]
        for matcher, pattern_to_items in self.searches:
            for positions, patterns in matcher.find(token_ids):
                within_doc = (
                    token_to_doc[positions]
                    == token_to_doc[positions + matcher.length - 1]
                )
                positions = positions[within_doc]
                patterns = patterns[within_doc]
                starts.append(positions)
                ends.append(positions + matcher.length)
                doc_pattern_pairs = distinct(token_to_doc[positions] << 32 | patterns)
                items = pattern_to_items.take(doc_pattern_pairs & 0xFFFFFFFF)
                hit_docs.append(
                    np.repeat(doc_pattern_pairs >> 32, items.value_lengths())
                )
                hit_items.append(items.flatten().to_numpy())
        hit_positions = np.flatnonzero(
            coverage_mask(np.concatenate(starts), np.concatenate(ends), len(tokens))
        )
        items = _collect_sorted_sets(
            np.concatenate(hit_docs), np.concatenate(hit_items), len(documents)
        )
        hit_words = to_list_array(
            hit_positions - tokens.first[token_to_doc[hit_positions]],
            np.searchsorted(hit_positions, tokens.first),
        )
        return (
            tokens.counts,
            hit_words,
            to_list_array(self.item_ids.take(items.values), items.offsets),
        )

    def _numbers(self, tokens: TokenizedTexts) -> np.ndarray:
        """Map tokens to vocabulary ids, using 0 for out-of-vocabulary tokens."""
        return (find_indices(tokens.array(), self.vocabulary) + 1).astype(np.uint32)


def _collect_sorted_sets(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return the distinct values of each group in ascending order."""
    pairs = distinct(group_ids.astype(np.int64) << 32 | values)
    return to_list_array(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_groups + 1))
    )


def _find_benchmark_matches(
    texts_df: DataFrame, items: pa.Table, window_words: int
) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items, window_words)
    )
    return map_texts(
        texts_df,
        lambda batch: (
            batch["doc_id"],
            batch["text_key"],
            *broadcast_index.value.findings(batch["text"]),
        ),
        _MATCH_SCHEMA,
    )


def _merged(matches_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Merge in the matches from later passes. Each pass has at most one distinct row per document."""
    array_columns = ("hit_words", "item_ids")
    agg_exprs = {
        f"more_{name}": f"flatten(collect_set({name}))" for name in array_columns
    }
    grouped_df = aggregate(extra_df, ["doc_id", "text_key"], **agg_exprs)
    join_condition = matches_df["doc_id"].eqNullSafe(grouped_df["doc_id"]) & (
        matches_df["text_key"] == grouped_df["text_key"]
    )
    joined_df = matches_df.join(grouped_df, join_condition, "left").drop(
        grouped_df["doc_id"], grouped_df["text_key"]
    )
    union_exprs = {
        name: f"array_sort(array_union({name}, coalesce(more_{name}, array())))"
        for name in array_columns
    }
    return select_columns(joined_df, "doc_id", "text_key", "n_words", **union_exprs)
