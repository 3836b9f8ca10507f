"""A fixed-size cache of token ids for short words, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    mix_hashes,
)
from rowtide.llm.token_ids import flatten_ids

_KEY_BYTES, _IDS_PER_SLOT = 16, 8
_PREFIX_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8")
"""Row ``n`` is a bitmask that selects the first ``n`` bytes of a key."""


class WordCache:
    """A direct-mapped cache for ``encode``, which maps distinct words to token ids. Only cache misses are encoded.

    Each word hashes to one slot and evicts any existing entry. The slot stores the full word, so hash collisions
    never cause false hits. Words over 15 bytes or 8 ids are not cached, and are encoded once per batch.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        vocabulary_size: int,
        slot_bits: int = 21,
    ):
        self._encode = encode
        self._no_id = vocabulary_size
        self._shift = 64 - slot_bits
        self._keys = np.zeros((1 << slot_bits, 2), "<u8")
        self._n_ids = np.zeros(1 << slot_bits, np.uint8)
        self._ids = np.zeros(
            (1 << slot_bits, _IDS_PER_SLOT), np.min_scalar_type(vocabulary_size)
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        keys = _build_cache_keys(data, offsets)
        slots = (mix_hashes(mix_hashes(keys[:, 0]) + keys[:, 1]) >> self._shift).view(
            np.int64
        )
        key_diff = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero((key_diff[:, 0] | key_diff[:, 1]) != 0)
        cached_ids = self._ids.take(slots, axis=0)
        n_ids = self._n_ids.take(slots).astype(np.int64)

        uncached_words = to_binary_array(data, offsets).take(misses).dictionary_encode()
        new_ids, new_offsets = flatten_ids(
            self._encode(uncached_words.dictionary).take(uncached_words.indices)
        )
        cached_ids[misses], n_ids[misses] = self._no_id, np.diff(new_offsets)
        cacheable = np.flatnonzero(
            (offsets[misses + 1] - offsets[misses] < _KEY_BYTES)
            & (n_ids[misses] <= _IDS_PER_SLOT)
        )
        cacheable = cacheable[np.unique(slots[misses[cacheable]], return_index=True)[1]]
        to_cache = misses[cacheable]
        self._store(
            slots[to_cache],
            keys[to_cache],
            n_ids[to_cache],
            new_ids[concat_ranges(new_offsets[cacheable], n_ids[to_cache])],
        )

        id_offsets = lengths_to_offsets(n_ids)
        ids = np.empty(id_offsets[-1], cached_ids.dtype)
        is_cached = np.ones(id_offsets[-1], bool)
        new_positions = concat_ranges(id_offsets[misses], n_ids[misses])
        ids[new_positions], is_cached[new_positions] = new_ids, False
        ids[is_cached] = cached_ids.ravel().compress(cached_ids.ravel() != self._no_id)
        return to_list_array(ids.astype(np.int32), id_offsets)

    def _store(
        self, slots: np.ndarray, keys: np.ndarray, n_ids: np.ndarray, ids: np.ndarray
    ) -> None:
        padded = np.full((len(slots), _IDS_PER_SLOT), self._no_id, self._ids.dtype)
        padded[np.arange(_IDS_PER_SLOT) < n_ids[:, None]] = ids
        self._keys[slots], self._n_ids[slots], self._ids[slots] = keys, n_ids, padded


def _build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build each word's key from its first 15 bytes, zero-padded, followed by its length plus one.

    Adding one ensures that no key matches an empty slot.
    """
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    sliding_windows = np.ndarray(
        len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    keys = sliding_windows[offsets[:-1]].view("<u8").reshape(
        -1, 2
    ) & _PREFIX_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes + 1
    return keys
