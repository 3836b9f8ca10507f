"""Read and write token ids as compressed binary files, in ascending document order.

An output folder contains ``part-*.tok`` files, whose names sort in document order, and a Parquet ``manifest`` table.
The manifest is written last and records each file's ``start``, the number of ids that precede it. Each file is a
sequence of segments containing whole documents. All numbers are little-endian::

    header     "RTK2", then u32 each: vocabulary size, ids per block, number of documents, number of blocks
    documents  per document: i64 doc_id, u8 doc_id validity flag, u32 number of ids
    blocks     per block: u32 number of ids, u32 CRC-32 of the ids, u32 payload size
    checksum   u32 CRC-32 of all the above
    payloads   the range-coded blocks
"""

from __future__ import annotations

import itertools
import json
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.filesystem import Folder, escape_glob
from rowtide.llm.arrays import (
    to_binary_array,
    distinct,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_lists,
    slice_by_size,
)
from rowtide.llm.corpus import DOC_ID, select_texts
from rowtide.llm.range_coder import DEFAULT_BLOCK_IDS, Block, Codec, CorruptData
from rowtide.llm.storage import (
    create_file,
    resolve_new_output_path,
    open_file,
    part_file_name,
)
from rowtide.llm.tasks import limit_batch_size, map_partitions
from rowtide.llm.token_ids import flatten_ids, build_id_column, id_type
from rowtide.llm.word_cache import WordCache
from rowtide.operators.rows import extend, select_columns

_MAGIC = b"RTK2"
_HEADER = struct.Struct("<4s4I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_BLOCK_DTYPE = np.dtype([("n_ids", "<u4"), ("crc32", "<u4"), ("n_bytes", "<u4")])

_IDS_PER_SEGMENT = 7_500_000
_IDS_PER_BATCH = 1 << 20
_WORDS_PER_TOKENIZER_CALL = 256
_IS_BOUNDARY_BYTE = np.isin(np.arange(256), list(b' \n!"#$%&()*,-.:;?'))

_DocumentBatch = tuple[np.ndarray, np.ndarray]
"""Document table entries and their concatenated token ids."""


class TextEncoder:
    """Encode text with a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer always starts a new pre-token at whitespace that follows non-whitespace, and at
    punctuation that follows a letter. Texts are split at these boundaries so that word encodings can be cached.
    All other tokenizers receive the full texts.
    """

    def __init__(self, path: str | Path, *, special_tokens_as_text: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        self._cuts_words = _is_plain_byte_level(json.loads(self._definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    def __call__(self, batch: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(batch)
        boundaries = distinct(
            np.concatenate((offsets, _find_word_boundaries(data)))
            if self._cuts_words
            else offsets
        )
        return concat_lists(
            self._encode(to_binary_array(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    def __getstate__(self) -> dict:
        """Exclude the process-local tokenizer and its cache when the encoder is pickled for broadcast."""
        return {name: value for name, value in vars(self).items() if name != "_encode"}

    @cached_property
    def _encode(self) -> Callable[[pa.Array], pa.ListArray]:
        # Each task has one core, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()

        token_lengths = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
            token_lengths[token_id] = len(token)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(added_token.content.encode())

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            decoded = map(bytes.decode, texts.to_numpy(zero_copy_only=False))
            encodings = (
                tokenizer.encode_batch_fast([text], add_special_tokens=False)
                for text in decoded
            )
            return pa.array(
                (encoding.ids for (encoding,) in encodings), pa.list_(pa.int32())
            )

        def encode_words(words: pa.Array) -> pa.ListArray:
            """Encode words in batches, concatenating them only where the tokenizer is guaranteed to split."""
            data, offsets = to_byte_buffer(words)
            can_concat = np.isin(offsets, _find_word_boundaries(data))
            can_concat[::_WORDS_PER_TOKENIZER_CALL] = False
            ids = encode_texts(to_binary_array(data, offsets[~can_concat])).flatten()
            return to_list_array(
                ids,
                np.searchsorted(
                    lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets
                ),
            )

        return (
            WordCache(encode_words, self.vocabulary_size)
            if self._cuts_words
            else encode_texts
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    *,
    end_id: int = 0,
    block_ids: int = DEFAULT_BLOCK_IDS,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new folder.

    Texts are sorted before encoding because they are smaller than their token ids. Null or empty text produces
    only ``end_id``. Rows with the same ``doc_id`` are ordered by text, and rows with a null ``doc_id`` sort last.
    Empty input produces an empty manifest.
    """

    def encode_batches(batches):
        for batch in limit_batch_size(batches):
            ids, offsets = flatten_ids(broadcast_encoder.value(batch["text"]))
            yield _build_document_table(
                batch["doc_id"], np.diff(offsets) + 1
            ), np.insert(ids, offsets[1:], end_id)

    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    _write(
        select_texts(documents),
        encode_batches,
        path,
        Codec(max(encoder.vocabulary_size, end_id + 1), block_ids),
    )


def write_id_files(
    encoded_df: DataFrame,
    path: str,
    vocabulary_size: int,
    *,
    block_ids: int = DEFAULT_BLOCK_IDS,
) -> None:
    """Write ``(doc_id, ids)`` rows from any tokenizer unchanged. ``ids`` may be an array or packed; null means empty."""

    def flatten_batches(batches):
        for batch in batches:
            ids, offsets = flatten_ids(batch["ids"])
            yield _build_document_table(batch["doc_id"], np.diff(offsets)), ids

    _write(
        select_columns(encoded_df, doc_id=DOC_ID, ids="ids"),
        flatten_batches,
        path,
        Codec(vocabulary_size, block_ids),
    )


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``. Fails on corrupt data."""
    folder = Folder(spark, path).uri()

    def read_documents(batches):
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["start"]
            for table, ids in _read_segments(f"{folder}/{entry['file']}"):
                offsets = lengths_to_offsets(table["n_ids"])
                for row_slice in slice_by_size(np.diff(offsets), _IDS_PER_BATCH):
                    batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
                    doc_ids = pa.array(
                        table["doc_id"][row_slice].copy(),
                        mask=~table["has_id"][row_slice],
                    )
                    column = build_id_column(
                        ids[batch_offsets[0] : batch_offsets[-1]],
                        batch_offsets - batch_offsets[0],
                        packed,
                    )
                    yield doc_ids, start + batch_offsets[:-1], np.diff(
                        batch_offsets
                    ), column
                start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise CorruptData(
                    f"{entry['file']} does not have the ids that the manifest lists"
                )

    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return map_partitions(
        partitioned_manifest,
        read_documents,
        f"doc_id long, start long, n_tokens long, ids {id_type(packed)}",
    )


def _write(
    df: DataFrame,
    to_ids: Callable[[Iterator[pa.RecordBatch]], Iterable[_DocumentBatch]],
    path: str,
    codec: Codec,
) -> None:
    folder = resolve_new_output_path(df.sparkSession, path)

    def write_partition(batches):
        if (first_batch := next(batches, None)) is None:
            return
        file_name = part_file_name(".tok")
        n_documents = 0
        n_tokens = 0
        n_bytes = 0
        with create_file(folder, file_name) as stream:
            documents = to_ids(itertools.chain([first_batch], batches))
            for table, ids in _batch_into_segments(documents, _IDS_PER_SEGMENT):
                n_bytes += stream.write(
                    _serialize_segment(table, codec.compress(ids), codec)
                )
                n_documents, n_tokens = n_documents + len(table), n_tokens + len(ids)
        yield [file_name], [n_documents], [n_tokens], [n_bytes]

    id_order, (content_col, content_type) = (
        F.col("doc_id").asc_nulls_last(),
        df.dtypes[1],
    )
    # A content prefix preserves sort order, so it can spread a skewed id across tasks while keeping range bounds small.
    prefix = (
        F.slice(content_col, 1, 16)
        if content_type.startswith("array")
        else F.substring(content_col, 1, 64)
    )
    sorted_df = df.repartitionByRange(id_order, prefix).sortWithinPartitions(
        id_order, content_col
    )
    files = map_partitions(
        sorted_df,
        write_partition,
        "file string, n_documents long, n_tokens long, n_bytes long",
    )
    # There is only one row per file, so the unpartitioned window fits in a single task.
    extend(files, start="sum(n_tokens) OVER (ORDER BY file) - n_tokens").write.parquet(
        f"{folder}/manifest"
    )


def _build_document_table(doc_ids: pa.Array, n_ids: np.ndarray) -> np.ndarray:
    table = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    table["doc_id"], table["has_id"], table["n_ids"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        n_ids,
    )
    return table


def _batch_into_segments(
    batches: Iterable[_DocumentBatch], target_size: int
) -> Iterator[_DocumentBatch]:
    """Buffer documents into segments of about ``target_size`` ids, so that most blocks in a segment are full."""
    buffer, size = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            buffer.append(batch)
            size += len(batch[0]) + len(batch[1])
        if buffer and (batch is None or size >= target_size):
            segment = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield segment


def _serialize_segment(table: np.ndarray, blocks: list[Block], codec: Codec) -> bytes:
    header = _HEADER.pack(
        _MAGIC, codec.vocabulary_size, codec.block_ids, len(table), len(blocks)
    )
    entries = np.array(
        [(block.n_ids, block.crc32, len(block.payload)) for block in blocks],
        _BLOCK_DTYPE,
    )
    metadata = header + table.tobytes() + entries.tobytes()
    return b"".join(
        [
            metadata,
            zlib.crc32(metadata).to_bytes(4, "little"),
            *(block.payload for block in blocks),
        ]
    )


def _read_segments(uri: str) -> Iterator[_DocumentBatch]:
    with open_file(uri) as stream:
        while header := stream.read(_HEADER.size):
            if len(header) < _HEADER.size or not header.startswith(_MAGIC):
                raise CorruptData(f"{uri} has a damaged header")
            _, vocabulary_size, block_ids, n_documents, n_blocks = _HEADER.unpack(
                header
            )
            table, entries = stream.read(
                n_documents * _DOCUMENT_DTYPE.itemsize
            ), stream.read(n_blocks * _BLOCK_DTYPE.itemsize)
            if stream.read(4) != zlib.crc32(header + table + entries).to_bytes(
                4, "little"
            ):
                raise CorruptData(f"{uri} has a damaged table")
            block_metadata = np.frombuffer(entries, _BLOCK_DTYPE).tolist()
            blocks = [
                Block(n_ids, crc32, stream.read(n_bytes))
                for n_ids, crc32, n_bytes in block_metadata
            ]
            yield np.frombuffer(table, _DOCUMENT_DTYPE), Codec(
                vocabulary_size, block_ids
            ).decompress(blocks)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits only on the GPT-2 pattern and assigns every byte to exactly one token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    spans_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _IS_BOUNDARY_BYTE[list(token["content"].encode())].any()
        for token in config.get("added_tokens", [])
    )
    modifies_text = (
        config.get("normalizer")
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    return not (spans_boundaries or modifies_text) and all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets where a byte-level tokenizer starts a new pre-token regardless of the surrounding context."""
    candidates = 2 + np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(_IS_BOUNDARY_BYTE.tobytes()), bool)
    )
    prev_byte = data.take(candidates - 1)
    lead_byte = data.take(candidates - 2)
    # uint8 arithmetic wraps, so one comparison checks a range. U+00C0 to U+00FF are letters except U+00D7 and U+00F7.
    after_letter = ((prev_byte | 0x20) - ord("a") < 26) | (
        (lead_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    )
    after_visible = (prev_byte - 0x21 < 0x5E) | (lead_byte - 0xC3 < 0x1D)
    return candidates[after_letter | (after_visible & (data[candidates] <= ord(" ")))]
