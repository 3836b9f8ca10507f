"""Test that packets batch-encoded by one sender can be decoded with other senders' packets in any order."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import golomb, varints
from rowtide.llm.arrays import to_list_array, lengths_to_offsets

SORTED_INT_LISTS = st.lists(
    st.integers(0, 2**63 - 1) | st.integers(0, 9), max_size=12
).map(sorted)
ANY_LONG = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-(2**63), -65, -64, 0, 63, 64, 2**63 - 1]
)


def flatten_with_offsets(runs, dtype):
    return np.array(
        [value for run in runs for value in run], dtype
    ), lengths_to_offsets([len(run) for run in runs])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(SORTED_INT_LISTS, max_size=5), max_size=4))
def test_decodes_golomb_packets_from_multiple_senders(runs_by_sender):
    packets = pa.chunked_array(
        [
            golomb.encode(*flatten_with_offsets(runs, np.int64))
            for runs in runs_by_sender
        ],
        pa.large_binary(),
    )
    expected = [run for runs in runs_by_sender for run in runs]
    assert to_list_array(*golomb.decode(packets)).to_pylist() == expected
    assert (
        to_list_array(
            *golomb.decode(pa.array(packets.to_pylist()[::-2], pa.binary()))
        ).to_pylist()
        == expected[::-2]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.booleans(), max_size=20)))
def test_per_packet_bitmaps_round_trip(runs):
    flags, offsets = flatten_with_offsets(runs, bool)
    bitmaps = golomb.bitmaps(flags, offsets)
    assert bitmaps.to_pylist() == [
        np.packbits(np.array(run, bool)).tobytes() for run in runs
    ]
    assert golomb.unpack_bitmaps(bitmaps, offsets).tolist() == flags.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 4), ANY_LONG, ANY_LONG)))
def test_varint_packets_preserve_row_order_per_receiver(rows):
    receivers, packets = varints.packets(*np.array(rows, np.int64).reshape(-1, 3).T)
    columns, offsets = varints.decode(
        pa.array(packets.to_pylist()[::-1], pa.binary()), 2
    )
    decoded_rows = zip(receivers[::-1].repeat(np.diff(offsets)), *columns)
    assert list(decoded_rows) == sorted(rows, key=lambda row: -row[0])


def test_small_deltas_encode_to_one_byte_per_value():
    values = 10**15 + np.arange(1000)
    (packet,) = varints.packets(np.zeros(1000, np.int64), values, -values)[
        1
    ].to_pylist()
    assert len(packet) < 2020
