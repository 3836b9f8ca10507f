import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rowtide.llm import bpe, plans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    stored,
)
from tests.support import settings as session_settings


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text("'''llsre  \n111é.", min_size=1, max_size=40),
    size=st.integers(1, 9),
    overlap=st.integers(0, 6),
)
def test_chunked_pre_tokenization_matches_unchunked(pattern, text, size, overlap):
    pre_tokenizer = bpe.PreTokenizer(pattern)
    starts = range(0, max(1, len(text) - overlap), size)
    chunks = [
        (
            pos,
            pre_tokenizer.pre_tokenise(
                text[pos : pos + size + overlap], pos == starts[-1]
            ),
        )
        for pos in starts
    ]
    assert (
        pre_tokenizer.stitch(text, chunks).tolist()
        == pre_tokenizer.pre_tokenise(text).tolist()
    )


@pytest.mark.parametrize("options", [{}, {"chunk_chars": 97, "overlap_chars": 9}])
def test_edge_cases_match_tiktoken_and_round_trip(
    odd, vocabulary, tiktoken_ids, options
):
    decoded_df = bpe.decode(bpe.encode(odd, vocabulary, **options), vocabulary)
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, tuple(tiktoken_ids(text)), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_unicode_tokenization_matches_tiktoken(spark, vocabulary, tiktoken_ids):
    text = "".join(
        f"a{chr(code)}'s 1{chr(code)}"
        for code in range(0, 0x40000, 13)
        if not 0xD800 <= code < 0xE000
    )
    encoded_df = bpe.encode(documents(spark, [(1, text)]), vocabulary)
    assert collect_multiset(encoded_df) == {
        (1, len(tiktoken_ids(text)), tuple(tiktoken_ids(text))): 1
    }


def test_duplicate_long_rows_are_stitched_in_multiple_partitions(
    spark, vocabulary, tiktoken_ids
):
    text = generate_text(1, 100)
    duplicates_df = spark.range(0, 48, 1, 6).selectExpr(
        "bigint(NULL) AS doc_id", f"'{text}' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        encoded_df = bpe.encode(
            duplicates_df, vocabulary, chunk_chars=97, overlap_chars=9
        )
        partition_counts = collect_multiset(
            encoded_df.selectExpr("spark_partition_id()", "ids")
        )
    assert {ids for _, ids in partition_counts} == {tuple(tiktoken_ids(text))}
    assert partition_counts.total() == 48 and max(partition_counts.values()) <= 24


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark, vocabulary):
    rows = [(1, [vocabulary.ranks[b"\xc3"]]), (2, None), (3, [10**6])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert collect_multiset(
        bpe.decode(df.filter("doc_id < 3"), vocabulary), "doc_id", "decoded"
    ) == {(1, b"\xc3"): 1, (2, b""): 1}
    with pytest.raises(PythonException, match="IndexError"):
        bpe.decode(df, vocabulary).collect()


def test_empty_input_returns_no_rows(nothing, vocabulary):
    assert not collect_multiset(bpe.decode(bpe.encode(nothing, vocabulary), vocabulary))


def test_plan_reports_token_id_and_text_digests(spark, sample_folder, tiktoken_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(tiktoken_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = stored(sample_folder, "documents", "doc_id", "text")
    assert collect_multiset(plans.bpe_round_trip(spark, sample_folder)) == Counter(
        build_expected_row(*row) for row in rows
    )
