import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.word_cache import WordCache

# Words near the cache key size that differ only in their trailing bytes, and words with too many token IDs to cache.
WORDS = st.one_of(
    st.binary(max_size=12),
    st.builds(
        lambda size, suffix: bytes(size) + suffix,
        st.integers(0, 17),
        st.sampled_from([b"", b"\x01", b"\x10\x11"]),
    ),
)


def fake_token_ids(word, vocabulary_size):
    return [vocabulary_size - byte for byte in word if byte]


def make_cached_encoder(cache_misses, vocabulary_size=256, **options):
    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [fake_token_ids(word, vocabulary_size) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = WordCache(encode, vocabulary_size, **options)
    return lambda words: cache(pa.array(words, pa.binary())).to_pylist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(WORDS)),
    st.sampled_from([255, 256, 65_535, 65_536]),
    st.sampled_from([1, 3, 10]),
)
def test_results_are_independent_of_cache_state(batches, vocabulary_size, slot_bits):
    encode = make_cached_encoder([], vocabulary_size, slot_bits=slot_bits)
    for words in batches * 2:
        assert encode(words) == [
            fake_token_ids(word, vocabulary_size) for word in words
        ]


def test_only_oversized_words_are_reencoded():
    cacheable = [b"", b"a", bytes(15), b"8 tokens"]
    oversized = [bytes(16), b"nine ids!"]
    cache_misses = []
    encode = make_cached_encoder(cache_misses)
    for _ in range(2):
        encode((cacheable + oversized) * 3)
    assert cache_misses == cacheable + oversized + oversized
