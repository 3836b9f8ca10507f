"""Batch-at-a-time building blocks for tasks: bounded slices, words of many texts, and a bounded memo."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``limit``. A larger item is a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each value less the one before it. At every offset this starts again from zero."""
    steps = np.diff(values, prepend=0)
    firsts = offsets[offsets < len(values)]
    steps[firsts] = values[firsts]
    return steps


def delta_decode(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The inverse of ``steps_within``."""
    sums = lengths_to_offsets(steps)
    return sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all keys stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_offsets(ordered)[:-1]]


def sort_and_cap_duplicates(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, of which two copies are enough to show that there are several."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:2], ordered[2:][ordered[2:] != ordered[:-2]]))


def find_indices(values, choices) -> np.ndarray:
    """Where each value stands among ``choices``, or -1."""
    return pc.index_in(values, value_set=pa.array(choices)).fill_null(-1).to_numpy()


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and each value's offset in them."""
    wide = values.cast(pa.large_binary())
    wide = wide.combine_chunks() if isinstance(wide, pa.ChunkedArray) else wide
    offsets = np.frombuffer(wide.buffers()[1], np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(wide.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, as a binary column that shares its memory."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(nested: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(nested.values, nested.offsets.to_numpy()[offsets])


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values after which any of their bits can serve as a hash."""
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> 32)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive hashes, built by doubling."""
    if width == 1 or len(hashes) < width:
        return hashes[width - 1 :]
    if width % 2:
        return (
            rolling_hashes(hashes, width - 1)[:-1] * _HASH_MULTIPLIER
            + hashes[width - 1 :]
        )
    half = width // 2
    halves = rolling_hashes(hashes, width // 2)
    return halves[:-half] * pow(_HASH_MULTIPLIER, half, 1 << 64) + halves[half:]


class TokenizedTexts:
    """The words of some texts, numbered through. ``lower`` folds A-Z only.

    ``data`` holds each word followed by one space, ``starts`` the words' offsets in it, and ``first`` the number
    of each text's first word. Both end with one more entry for the end.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, offsets = to_byte_buffer(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        spaced = np.insert(data, offsets[1:], _SPACE).tobytes()
        folded = np.frombuffer(
            spaced.translate(table.lower() if lower else table), np.uint8
        )
        in_word = folded != _SPACE
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        begins, ends = edges[::2], edges[1::2]
        in_word[ends] = True
        self.data = folded[in_word]
        self.starts = lengths_to_offsets(ends - begins + 1)
        self.first = np.searchsorted(ends, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.first)
        self._spaced_begins = begins

    def __len__(self) -> int:
        return len(self.starts) - 1

    def array(self) -> pa.Array:
        """Each word with its space."""
        return to_binary_array(self.data, self.starts)

    def text_numbers(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def begun_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """How many words begin before each of some offsets into the bytes of the texts."""
        return np.searchsorted(self._spaced_begins - self.text_numbers(), byte_offsets)

    def hashes(self) -> np.ndarray:
        coded = self.array().dictionary_encode()
        return hash_values(coded.dictionary)[coded.indices.to_numpy()]

    def windows(self, width: int) -> np.ndarray:
        """The first word of every ``width`` consecutive words of one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Non-empty ranges of words, each joined by single spaces."""
        bounds = map(
            slice, self.starts[starts].tolist(), (self.starts[stops] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, bounds)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged words each text has."""
        return np.diff(lengths_to_offsets(flags)[self.first])

    def spans(self, flags: np.ndarray) -> pa.ListArray:
        """For each text its longest runs of flagged words, as ``(start, n_words)``."""
        texts = self.text_numbers()
        bounds = find_run_offsets(flags, texts)
        flagged = flags[bounds[:-1]]
        starts = bounds[:-1][flagged]
        lengths = np.diff(bounds)[flagged]
        runs = pa.StructArray.from_arrays(
            [starts - self.first[texts[starts]], lengths], ["start", "n_words"]
        )
        return to_list_array(runs, np.searchsorted(starts, self.first))


class LocalCacheMixin:
    """Base of objects whose memos stay in the process that filled them when the object is broadcast."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, MemoizedFunction)
        }


class MemoizedFunction:
    """Remembers a costly column-to-column function of short byte strings, such as words.

    Beyond ``max_bytes`` the least used keys are forgotten, which costs time but changes no result.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        coded = keys.cast(pa.large_binary()).dictionary_encode()
        asked_as = find_indices(self._keys, coded.dictionary)
        asked = np.flatnonzero(asked_as >= 0)
        self._uses[asked] += 1
        stored_at = np.full(len(coded.dictionary), -1)
        stored_at[asked_as[asked]] = asked

        new = coded.dictionary.filter(stored_at < 0)
        stored_at[stored_at < 0] = len(self._keys) + np.arange(len(new))
        self._values = pa.concat_arrays(
            [self._values, self._compute(new.to_numpy(zero_copy_only=False).tolist())]
        )
        self._keys = pa.concat_arrays([self._keys, new])
        self._uses = np.pad(self._uses, (0, len(new)))

        found = self._values.take(stored_at[coded.indices.to_numpy()])
        while (
            len(self._keys)
            and self._keys.nbytes + self._values.nbytes > self._max_bytes
        ):
            kept = np.argsort(-self._uses, kind="stable")[: len(self._keys) * 3 // 4]
            self._keys, self._values, self._uses = (
                self._keys.take(kept),
                self._values.take(kept),
                self._uses[kept],
            )
        return found
