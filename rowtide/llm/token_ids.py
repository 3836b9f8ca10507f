"""Helpers for token id columns, stored as integer arrays or as packed little-endian uint32 binary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import to_binary_array, to_list_array, to_byte_buffer


def id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def build_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column in which each row holds the ids between two consecutive offsets."""
    return (
        to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
        if packed
        else to_list_array(ids.astype(np.int32), offsets)
    )


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and row offsets of an array or packed column. Null rows are treated as empty."""
    if pa.types.is_list(column.type):
        column = column.fill_null([]) if column.null_count else column
        offsets = column.offsets.to_numpy().astype(np.int64)
        ids = column.flatten()
        if ids.null_count:
            raise ValueError("a token id is null")
        return ids.to_numpy(), offsets - offsets[0]
    data, offsets = to_byte_buffer(column.fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return data.view("<u4"), offsets // 4
