import contextlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rowtide.llm import plans
from rowtide.llm.range_coder import Codec, CorruptData
from rowtide.llm.token_files import (
    TextEncoder,
    read_token_files,
    write_id_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    stored,
)
from tests.support import settings as session_settings


@pytest.fixture(scope="module")
def encoder(tokenizer_folder):
    return TextEncoder(tokenizer_folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_ids(tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_layout(rows, library_ids):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    ids_per_doc = [(*library_ids(text), 0) for _, text in rows]
    offsets = itertools.accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, ids, offset in zip(rows, ids_per_doc, offsets)
    ]


def bits_per_id(ids):
    return (
        8
        * sum(len(block.payload) for block in Codec(50_000).compress(np.array(ids)))
        / len(ids)
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.sampled_from([1, 2, 300, 2**22]),
    st.integers(1, 200),
    st.integers(0, 3000),
    st.integers(0, 99),
)
def test_blocks_round_trip_together_and_independently(
    vocabulary_size, ids_per_block, n_ids, seed
):
    codec = Codec(vocabulary_size, ids_per_block)
    ids = -np.random.default_rng(seed).zipf(1.3, n_ids) % vocabulary_size
    blocks = codec.compress(ids)
    assert codec.decompress(blocks).tolist() == ids.tolist()
    assert (
        codec.decompress(blocks[1:2]).tolist()
        == ids[ids_per_block : 2 * ids_per_block].tolist()
    )


@pytest.mark.parametrize("vocabulary_size", [1, 50_000, 2**22])
def test_multi_lane_block_round_trips(vocabulary_size):
    rng, n_ids = np.random.default_rng(0), 100_003
    skewed = -rng.zipf(1.2, n_ids)
    uniform = rng.integers(0, 2**22, n_ids)
    periodic = np.arange(n_ids) % 7
    ids = np.concatenate((skewed, uniform, periodic)) % vocabulary_size
    codec = Codec(vocabulary_size)
    assert np.array_equal(codec.decompress(codec.compress(ids)), ids)


def test_block_encoding_is_stable_for_backward_compatibility():
    positions = np.arange(200_000)
    (block,) = Codec(50_000).compress(
        positions**2 // 7 % 1009 % (positions % 11 + 2) * 4001
    )
    assert (len(block.payload), zlib.crc32(block.payload)) == (82_887, 0x70163BD1)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    second_order_ids = [1, 1]
    while len(second_order_ids) < 4096:
        second_order_ids.append((second_order_ids[-1] + second_order_ids[-2]) % 25)
    assert bits_per_id(rng.integers(0, 50_000, 4096)) < 16
    assert bits_per_id(rng.integers(0, 16, 4096) * 3000) < 4.3
    assert bits_per_id(np.add.outer(rng.integers(0, 16, 2048), [0, 100]).ravel()) < 3.5
    assert bits_per_id(second_order_ids) < 1


def test_corrupt_block_fails_checksum():
    codec = Codec(1000, 200)
    (block,) = codec.compress(np.random.default_rng(0).integers(0, 40, 200))
    # Inject synthetic corruption.
    for payload in (
        b"",
        block.payload[:41],
        b"\xff" * len(block.payload),
        block.payload[::-1],
    ):
        with pytest.raises(CorruptData):
            codec.decompress([block._replace(payload=payload)])


def test_bit_flip_never_decodes_to_wrong_ids():
    codec, rng = Codec(1000), np.random.default_rng(0)
    (block,) = codec.compress(ids := rng.zipf(1.3, 300) % 1000)
    # Inject synthetic corruption. A lane's trailing bits are unused, so flipping them may go undetected.
    for bit in rng.choice(8 * len(block.payload), 100).tolist():
        payload = (int.from_bytes(block.payload) ^ 1 << bit).to_bytes(
            len(block.payload)
        )
        with contextlib.suppress(CorruptData):
            assert np.array_equal(
                codec.decompress([block._replace(payload=payload)]), ids
            )


@settings(deadline=None, database=None, max_examples=200)
@given(
    pieces=st.lists(
        st.sampled_from([*"aé×1 \n\t,.!'s\xa0\u2003\x85漢", " ", "<|endoftext|>"]),
        max_size=25,
    )
)
def test_word_splitting_preserves_token_ids(encoder, library_ids, pieces):
    texts = ["".join(pieces), "", "".join(pieces[::-1])]
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_non_byte_level_tokenizers_encode_unsplit_text(tokenizer_folder):
    path = tokenizer_folder / "word_bpe_49k.json"
    text = "Hello,  big World. It's"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path)(pa.array([text, " ", ""])).to_pylist() == [
        expected,
        [],
        [],
    ]


def test_edge_case_rows_round_trip_in_order(spark, odd, encoder, library_ids, tmp_path):
    write_token_files(
        odd, path := str(tmp_path / "with space [1]"), encoder, block_ids=512
    )
    assert collect_multiset(read_token_files(spark, path)) == Counter(
        expected_token_layout(EDGE_CASE_ROWS, library_ids)
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd, path, encoder)


def test_id_files_round_trip_and_corrupt_files_are_rejected(spark, tmp_path):
    encoded_df = spark.createDataFrame(
        [(2, [7, 0, 7]), (1, None), (3, [9])], "doc_id long, ids array<int>"
    )
    write_id_files(encoded_df, path := str(tmp_path / "ids"), 10)
    assert collect_multiset(read_token_files(spark, path)) == {
        (1, 0, 0, ()): 1,
        (2, 0, 3, (7, 0, 7)): 1,
        (3, 3, 1, (9,)): 1,
    }
    file = max((tmp_path / "ids").glob("*.tok"))
    original = file.read_bytes()
    # Inject synthetic corruption.
    for corrupted in (b"", original[:21] + b"\x55" + original[22:]):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="CorruptData"):
            read_token_files(spark, path).collect()


def test_empty_input_produces_no_rows(spark, nothing, encoder, tmp_path):
    write_token_files(nothing, path := str(tmp_path / "none"), encoder)
    assert not collect_multiset(read_token_files(spark, path))


def test_round_trip_plan_returns_offsets_and_checksums_for_all_documents(
    spark, sample_folder, library_ids
):
    layout = expected_token_layout(
        stored(sample_folder, "documents", "doc_id", "text"), library_ids
    )
    expected = Counter((*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in layout)
    assert (
        collect_multiset(plans.token_file_round_trip(spark, sample_folder)) == expected
    )


def test_rows_with_duplicate_ids_are_split_across_files_in_order(
    spark, encoder, library_ids, tmp_path
):
    rows = [(None if seed % 3 else 7, generate_text(seed, 30)) for seed in range(240)]
    path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), path, encoder)
    assert max(
        collect_multiset(spark.read.parquet(f"{path}/manifest"), "n_documents")
    ) < (60,)
    assert collect_multiset(read_token_files(spark, path)) == Counter(
        expected_token_layout(rows, library_ids)
    )
