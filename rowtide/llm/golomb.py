"""Golomb-Rice coding of sorted hashes into packets, which are shuffled to the tasks that own each hash range.

A larger corpus has more hash ranges and fewer hashes per packet. Every function is therefore vectorised over a
whole column of packets, which keeps the cost per hash independent of packet size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_run_offsets,
    delta_encode,
    delta_decode,
)

_HEADER = np.dtype([("count", "<u4"), ("width", "u1")])
_MAX_BIT_WIDTH = 56
"""A remainder of this width fits in one eight-byte read, regardless of its starting bit offset."""


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of ascending, non-negative integers as a packet, at about log2(mean delta) + 1.5 bits per value.

    Each delta is divided by a power of two. A packet contains a header, the fixed-width remainders and, starting
    at the next byte boundary, the unary-coded quotients.
    """
    counts = np.diff(offsets)
    deltas = delta_encode(values.astype("<i8"), offsets)
    width = (
        min(_MAX_BIT_WIDTH, round(math.log2(max(1, math.log(2) * deltas.mean()))))
        if len(deltas)
        else 0
    )
    unary_ends = lengths_to_offsets((deltas >> width) + 1)
    n_bits = (
        np.full(len(counts), 8 * _HEADER.itemsize),
        counts * width,
        np.diff(unary_ends[offsets]),
    )
    section_offsets = lengths_to_offsets(
        _bytes_for_bits(np.stack(n_bits, axis=1).ravel())
    )
    packet_offsets = section_offsets[::3]
    remainder_offsets = section_offsets[1::3]
    unary_offsets = section_offsets[2::3]

    bits = np.zeros(8 * section_offsets[-1], np.uint8)
    section_lengths = np.stack(
        (
            n_bits[0],
            n_bits[1],
            8 * (packet_offsets[1:] - remainder_offsets) - n_bits[1],
        ),
        axis=1,
    )
    remainder_mask = np.tile([False, True, False], len(counts)).repeat(
        section_lengths.ravel()
    )
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    bits[remainder_mask] = remainders.ravel()
    bits[
        (8 * unary_offsets - unary_ends[offsets[:-1]]).repeat(counts)
        + unary_ends[1:]
        - 1
    ] = 1

    data = np.packbits(bits, bitorder="little")
    headers = np.empty(len(counts), _HEADER)
    headers["count"], headers["width"] = counts, width
    data[_header_byte_indices(packet_offsets)] = headers.view(np.uint8)
    return to_binary_array(data, packet_offsets)


def decode(packets: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into a flat array of values and the offset of each packet in that array."""
    data, packet_offsets = to_byte_buffer(packets)
    headers = data[_header_byte_indices(packet_offsets)].view(_HEADER)
    counts = headers["count"].astype(np.int64)
    widths = headers["width"].astype(np.int64)
    offsets = lengths_to_offsets(counts)
    remainder_offsets = packet_offsets[:-1] + _HEADER.itemsize
    index_in_packet = concat_ranges(np.zeros_like(counts), counts)
    width = widths.repeat(counts)

    bit_offsets = 8 * remainder_offsets.repeat(counts) + index_in_packet * width
    int64_windows = np.ndarray(len(data) + 1, "<i8", np.pad(data, (0, 8)), strides=1)
    remainders = int64_windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1

    unary_offsets = remainder_offsets + _bytes_for_bits(counts * widths)
    unary_sizes = packet_offsets[1:] - unary_offsets
    stop_bit_positions = np.flatnonzero(
        np.unpackbits(
            data[concat_ranges(unary_offsets, unary_sizes)], bitorder="little"
        ).view(bool)
    )
    cumulative_quotients = (
        stop_bit_positions
        - 8 * lengths_to_offsets(unary_sizes)[:-1].repeat(counts)
        - index_in_packet
    )
    return (cumulative_quotients << width) + delta_decode(remainders, offsets), offsets


def encode_packets(keys: np.ndarray, bits: int) -> tuple[np.ndarray, pa.Array]:
    """Partition ascending keys into ranges of size ``2**bits``. Return each non-empty range's owner and packet."""
    offsets = find_run_offsets(keys >> bits)
    return keys[offsets[:-1]] >> bits, encode(keys & ((1 << bits) - 1), offsets)


def bitmaps(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack per-key flags into one bitmap per packet, with packet boundaries given by ``offsets``."""
    bitmap_offsets = lengths_to_offsets(_bytes_for_bits(np.diff(offsets)))
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    bits[concat_ranges(8 * bitmap_offsets[:-1], np.diff(offsets))] = flags
    return to_binary_array(np.packbits(bits), bitmap_offsets)


def unpack_bitmaps(
    packed_bitmaps: pa.Array | pa.ChunkedArray, offsets: np.ndarray
) -> np.ndarray:
    """Unpack the output of ``bitmaps`` into the original flags."""
    data, bitmap_offsets = to_byte_buffer(packed_bitmaps)
    return np.unpackbits(data).view(bool)[
        concat_ranges(8 * bitmap_offsets[:-1], np.diff(offsets))
    ]


def _bytes_for_bits(n_bits: np.ndarray) -> np.ndarray:
    return (n_bits + 7) // 8


def _header_byte_indices(packet_offsets: np.ndarray) -> np.ndarray:
    return np.add.outer(packet_offsets[:-1], np.arange(_HEADER.itemsize)).ravel()
