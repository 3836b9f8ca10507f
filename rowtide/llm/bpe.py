"""Byte-level BPE over overlapping chunks, producing the same token ids as tiktoken for a given rank file.

Each text is split into overlapping chunks, which are pre-tokenised into pieces independently. The split pattern
has no lookbehind, so once a chunk's scan reaches a correct piece boundary, all its later boundaries are also
correct. Stitching finds that sync point between adjacent chunks. BPE merges then turn each piece into tokens.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    LocalCacheMixin,
    MemoizedFunction,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_lists,
    find_run_offsets,
)
from rowtide.llm.corpus import DOC_ID, select_texts
from rowtide.llm.tasks import (
    TEXT_BYTES_AT_ONCE,
    limit_batch_size,
    map_partitions,
    map_texts,
)
from rowtide.llm.token_ids import flatten_ids, build_id_column, id_type
from rowtide.operators.rows import select_columns

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Subsequent text can extend a chunk's last piece and remove the boundary before it, e.g. "'" and "l" become "'ll".
_UNSTABLE_TAIL_PIECES = 2
_DECODE_BATCH_ROWS = 512


class PreTokenizer:
    """Splits text into pieces using a regex that must match every character and have no lookbehind."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _characters_unknown_to_tiktoken()

    def pre_tokenise(self, chunk: str, is_last: bool = True) -> np.ndarray:
        """Return the end offsets of a chunk's pieces, omitting any that subsequent text could change."""
        ends = np.fromiter(
            map(len, self._pattern.findall(self._masked(chunk))), np.int64
        ).cumsum()
        return ends if is_last else ends[:-_UNSTABLE_TAIL_PIECES]

    def stitch(self, text: str, chunks: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        """Combine each chunk's start offset and piece end offsets into the piece end offsets of the full text."""
        text = self._masked(text)
        stitched = [np.zeros(0, np.int64)]
        pos = 0
        for start, ends in chunks:
            boundaries = start + np.concatenate(([0], ends))
            while pos < boundaries[-1]:
                i = np.searchsorted(boundaries, pos)
                is_aligned = boundaries[i] == pos
                stitched.append(
                    boundaries[i + 1 :]
                    if is_aligned
                    else np.array([self._pattern.match(text, pos).end()])
                )
                pos = int(stitched[-1][-1])
        return np.concatenate(stitched)

    def _masked(self, text: str) -> str:
        return text if text.isascii() else self._too_new.sub("\ufffd", text)


class Vocabulary(LocalCacheMixin):
    """A token-to-rank mapping and its pre-tokenisation pattern. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.splitter = PreTokenizer(pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens by lowest rank, leftmost on ties. A heap keeps runtime near linear on long pieces."""
        get_rank, size = self.ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pair_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(pair_heap)
        while pair_heap:
            _, start, stop = heapq.heappop(pair_heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(pair_heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : ends[stop]])) is not None
            ):
                heapq.heappush(pair_heap, (rank, start, ends[stop]))
        return [get_rank(piece[i : ends[i]]) for i in range(size) if ends[i]]

    @cached_property
    def encode_pieces(self) -> MemoizedFunction:
        return MemoizedFunction(
            lambda pieces: pa.array(map(self.merge, pieces), pa.list_(pa.int32()))
        )

    def tokens(self) -> pa.Array:
        """Return token bytes indexed by id, with nulls for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )


class _PreTokenizedDocument(NamedTuple):
    """A document and the end offsets of its pieces, in characters."""

    doc_id: int | None
    text: str
    ends: np.ndarray


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    packed: bool = False,
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and ``ids`` (32-bit little-endian binary if ``packed``).

    Long texts are chunked and distributed across the cluster; single-chunk texts need no stitching or shuffle.
    Chunk size and overlap do not affect the ids, since a piece longer than the overlap is rescanned in full.
    There are no special tokens. Null or empty text produces no ids, and duplicate rows are each encoded.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks need at least one character, and the overlap cannot be negative"
        )
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    splitter = vocabulary.splitter
    max_chars = chunk_chars + overlap_chars
    schema = f"doc_id long, n_tokens long, ids {id_type(packed)}"

    def encode_short_texts(batch):
        rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        return _encode_documents(
            [
                _PreTokenizedDocument(*row, splitter.pre_tokenise(row[1]))
                for row in rows
            ],
            vocab_bc.value,
            packed,
        )

    def split_into_chunks(batch):
        # Salt by partition id to limit skew: duplicate rows share a shuffle key only within one input partition.
        chunks, salt = [], TaskContext.get().partitionId()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            digest, starts = xxhash.xxh3_128_digest(text, salt), range(
                0, len(text) - overlap_chars, chunk_chars
            )
            chunks += [
                (
                    doc_id,
                    digest,
                    start,
                    start == starts[-1],
                    text[start : start + max_chars],
                )
                for start in starts
            ]
        return list(zip(*chunks))

    def scan_chunks(batch):
        piece_ends = map(
            splitter.pre_tokenise,
            batch["text"].to_pylist(),
            batch["is_last"].to_pylist(),
        )
        return [
            *batch.drop_columns("is_last").columns,
            [np.diff(ends, prepend=0) for ends in piece_ends],
        ]

    def stitch_and_encode(batches):
        for docs in _batch_documents(
            _reassemble_documents(splitter, limit_batch_size(batches))
        ):
            yield _encode_documents(docs, vocab_bc.value, packed)

    texts_df = select_texts(documents)
    is_long = f"octet_length(text) > {max_chars} AND char_length(text) > {max_chars}"
    key_cols = ["doc_id", "digest", "start"]
    key_schema = "doc_id long, digest binary, start long"
    chunks_df = map_texts(
        texts_df.filter(is_long),
        split_into_chunks,
        f"{key_schema}, is_last boolean, text string",
    )
    scanned_df = map_texts(
        chunks_df.repartition(*key_cols),
        scan_chunks,
        f"{key_schema}, text string, lengths array<int>",
    )
    sorted_df = scanned_df.repartition("doc_id", "digest").sortWithinPartitions(
        *key_cols
    )
    return map_texts(
        texts_df.filter(f"NOT ({is_long})"), encode_short_texts, schema
    ).union(map_partitions(sorted_df, stitch_and_encode, schema))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, the concatenated raw bytes of the tokens.

    The result is binary, since a slice of ids may end mid-character. Ids may be arrays or packed binary. Null ids
    decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens())
    ids_sql_type = id_type(packed=dict(encoded_df.dtypes)["ids"] == "binary")

    def decode_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch[start : start + _DECODE_BATCH_ROWS]
                ids, offsets = flatten_ids(rows["ids"])
                tokens = tokens_bc.value.take(ids)
                if tokens.null_count:
                    raise IndexError("an id is not in the vocabulary")
                data, token_offsets = to_byte_buffer(tokens)
                yield [*rows.columns, to_binary_array(data, token_offsets[offsets])]

    ids_df = select_columns(
        encoded_df, doc_id=DOC_ID, ids=f"CAST(ids AS {ids_sql_type})"
    )
    return map_partitions(
        ids_df, decode_batches, f"doc_id long, ids {ids_sql_type}, decoded binary"
    )


@cache
def _characters_unknown_to_tiktoken() -> re.Pattern:
    """Build a regex for letters and digits newer than tiktoken's Unicode version, which it splits as symbols."""
    char_class = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alnum = "".join(regex.findall(f"{char_class}+", all_chars))
    matcher = tiktoken.Encoding(
        "letters",
        pat_str=f"{char_class}{{1,16}}",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    codes = np.array(
        sorted(
            map(
                ord,
                set(alnum) - set(matcher.decode(matcher.encode_ordinary(alnum)))
                | {"\ufffd"},
            )
        )
    )
    bounds = find_run_offsets(codes - np.arange(len(codes)))
    char_ranges = "".join(
        f"{chr(codes[start])}-{chr(codes[stop - 1])}"
        for start, stop in zip(bounds, bounds[1:])
    )
    # Prefilter with one wide range, which rejects Latin text much faster than the many narrow ranges.
    return re.compile(f"[{chr(codes[0])}-{chr(codes[-1])}](?<=[{char_ranges}])")


def _reassemble_documents(
    splitter: PreTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[_PreTokenizedDocument]:
    """Reassemble documents from sorted chunks. Each duplicate row repeats every chunk and yields its own copy."""
    rows = chain.from_iterable(
        zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            batch["lengths"].to_numpy(zero_copy_only=False),
        )
        for batch in batches
    )
    for (doc_id, _), chunks in groupby(rows, key=lambda row: row[:2]):
        parts = []
        ends_by_start = {}
        n_chars = 0
        n_copies = 0
        for *_, start, text, lengths in chunks:
            n_copies += start == 0
            parts.append(text[n_chars - start :])
            ends_by_start[start], n_chars = np.cumsum(
                lengths, dtype=np.int64
            ), start + len(text)
        full_text = "".join(parts)
        yield from [
            _PreTokenizedDocument(
                doc_id, full_text, splitter.stitch(full_text, ends_by_start.items())
            )
        ] * n_copies


def _batch_documents(
    docs: Iterable[_PreTokenizedDocument],
) -> Iterator[list[_PreTokenizedDocument]]:
    batch, n_chars = [], 0
    for doc in docs:
        batch.append(doc)
        n_chars += len(doc.text)
        if n_chars >= TEXT_BYTES_AT_ONCE:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _encode_documents(
    docs: Sequence[_PreTokenizedDocument], vocabulary: Vocabulary, packed: bool
) -> list:
    doc_ids, texts, ends = zip(*docs)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    n_pieces = np.fromiter(map(len, ends), np.int64)
    text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))[:-1]
    boundaries = np.concatenate(
        ([0], np.concatenate(ends) + np.repeat(text_starts, n_pieces))
    )
    ids_by_piece = vocabulary.encode_pieces(
        to_binary_array(data, character_offsets[boundaries])
    )
    ids, offsets = flatten_ids(concat_lists(ids_by_piece, lengths_to_offsets(n_pieces)))
    return [doc_ids, np.diff(offsets), build_id_column(ids, offsets, packed)]
