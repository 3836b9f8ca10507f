import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.arrays import (
    MemoizedFunction,
    TokenizedTexts,
    rolling_hashes,
    slice_by_size,
)
from tests.llm import brute_force


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x1c ", max_size=12), max_size=6))
def test_tokenization_respects_text_boundaries(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    flat = [
        word.decode()
        for word in words.joined(np.arange(len(words)), np.arange(len(words)) + 1)
    ]
    assert [flat[start:stop] for start, stop in zip(words.first, words.first[1:])] == [
        *map(brute_force.words, texts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([3**39, 5**27]), max_size=40), st.integers(1, 12))
def test_rolling_hashes_are_equal_for_equal_windows_only(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = rolling_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slice_by_size_isolates_oversized_item():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_memoization_evicts_rare_keys_without_changing_results():
    cache_misses = []

    def compute_lengths(keys):
        cache_misses.extend(keys)
        return pa.array(map(len, keys), pa.int64())

    memoized = MemoizedFunction(compute_lengths, max_bytes=400)
    for i in [*range(200), 100]:
        keys = [b"common", b"%d" % i, b"common"]
        assert memoized(pa.array(keys)).to_pylist() == list(map(len, keys))
    assert (cache_misses.count(b"common"), cache_misses.count(b"100")) == (1, 2)
