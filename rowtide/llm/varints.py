"""Delta and ZigZag varint encoding for packets of integer rows.

Each byte holds seven bits of a delta, least significant first, and its high bit is the continuation flag. As in
``golomb``, all packets of a task are encoded at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    find_run_offsets,
    delta_encode,
    delta_decode,
)

_CONTINUATION_BIT = 0x80
_BYTE_LENGTH_THRESHOLDS = 1 << np.arange(7, 64, 7, dtype=np.uint64)


def packets(
    destinations: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and one encoded packet of rows for each, preserving row order."""
    order = np.argsort(destinations, kind="stable")
    row_offsets = find_run_offsets(destinations[order])
    deltas = np.stack(
        [
            delta_encode(column[order].astype(np.int64), row_offsets)
            for column in columns
        ],
        axis=1,
    ).ravel()
    # ZigZag encoding moves the sign to the lowest bit, so small negative deltas also take few bytes.
    remaining = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(_BYTE_LENGTH_THRESHOLDS, remaining, "right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        pending = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    data[byte_offsets[1:] - 1] ^= _CONTINUATION_BIT
    return destinations[order[row_offsets[:-1]]], to_binary_array(
        data, byte_offsets[row_offsets * len(columns)]
    )


def decode(
    encoded: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode packets, returning their concatenated columns and the row offset of each packet."""
    data, packet_offsets = to_byte_buffer(encoded)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[end_positions].astype(np.uint64)
    sizes = np.diff(end_positions, prepend=-1)
    pending = np.arange(len(end_positions))
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = pending[sizes[pending] > offset_from_end]
        values[pending] = (
            values[pending] << 7
            | data[end_positions[pending] - offset_from_end] ^ _CONTINUATION_BIT
        )
    deltas = (values >> 1 ^ -(values & 1)).view(np.int64)
    row_offsets = np.searchsorted(end_positions, packet_offsets) // n_columns
    return [
        delta_decode(column, row_offsets) for column in deltas.reshape(-1, n_columns).T
    ], row_offsets
