"""An adaptive context-mixing range coder for blocks of token ids.

Each id is encoded with a weighted mixture of four models: a prediction from the previous two ids (order 2), a
prediction from the previous id (order 1), unigram frequencies (order 0), and a uniform fallback for ids that get zero
probability from the others. The weights adapt to each model's contribution to the probability of the observed ids.

Every block starts from an empty model and has a checksum, so blocks can be decoded and verified independently.
Range coding is serial, so each block is split into lanes of consecutive ids that are coded in lockstep with vectorized
operations. The lanes share one model, so they benefit from each other's statistics and the tables stay in the CPU
cache. All arithmetic is exact, so the output is byte-identical across platforms.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DEFAULT_BLOCK_IDS = 1 << 21

_IDS_PER_LANE = 512

# Probabilities are fixed-point values with one digit of precision. A lane's range is at most two digits wide.
_DIGIT_BITS = 24
_TOTAL_FREQUENCY = 1 << _DIGIT_BITS

_COUNT_SLOTS = 0xFFFF
_PAIR_HASH_BITS = 18
_MAX_CONFIDENCE = 3

_N_WEIGHT_SETS = 2 * (_MAX_CONFIDENCE + 1) ** 2
_INITIAL_WEIGHTS = (
    _TOTAL_FREQUENCY // 2,
    _TOTAL_FREQUENCY // 32,
    _TOTAL_FREQUENCY // 32,
)
_MIN_WEIGHT = 1 << 16
_WEIGHT_SMOOTHING = 16
"""Pseudo-count given to the previous weights when they are refitted to a step's ids."""


class Block(NamedTuple):
    n_ids: int
    crc32: int
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    payload: bytes


class CorruptData(ValueError):
    """Raised when stored ids fail checksum validation or their framing is corrupt."""


@dataclass(frozen=True)
class Codec:
    """Block codec for token ids. Large blocks compress better and much faster; small ones limit loss on corruption."""

    vocabulary_size: int
    block_ids: int = DEFAULT_BLOCK_IDS

    def __post_init__(self):
        if not (0 < self.vocabulary_size <= 1 << 22 and 0 < self.block_ids <= 1 << 24):
            raise ValueError(
                "a vocabulary may have up to 2**22 ids, and a block up to 2**24"
            )

    def compress(self, ids: np.ndarray) -> list[Block]:
        """Split the ids into blocks and encode each block."""
        if len(ids) and (ids.min() < 0 or ids.max() >= self.vocabulary_size):
            raise ValueError("an id is outside the vocabulary")
        return [
            self._encode(ids[offset : offset + self.block_ids])
            for offset in range(0, len(ids), self.block_ids)
        ]

    def decompress(self, blocks: Sequence[Block]) -> np.ndarray:
        """Decode any sequence of blocks and concatenate their ids."""
        return np.concatenate([np.zeros(0, np.int32), *map(self._decode, blocks)])

    def _encode(self, ids: np.ndarray) -> Block:
        n_lanes, n_steps = _block_shape(len(ids))
        ids_by_lane = np.zeros((n_lanes, n_steps), np.uint32)
        ids_by_lane.ravel()[: len(ids)] = ids
        model = _MixtureModel(self.vocabulary_size, n_lanes)
        encoder = _RangeEncoder(n_lanes)
        for step_ids in _transpose_blocked(ids_by_lane):
            model.predict()
            encoder.write(*model.learn(step_ids))
        return Block(
            len(ids), _checksum(ids_by_lane.ravel()[: len(ids)]), encoder.finish()
        )

    def _decode(self, block: Block) -> np.ndarray:
        n_lanes, n_steps = _block_shape(block.n_ids)
        ids_by_step = np.empty((n_steps, n_lanes), np.uint32)
        model = _MixtureModel(self.vocabulary_size, n_lanes)
        decoder = _RangeDecoder(n_lanes, block.payload)
        for step_ids in ids_by_step:
            model.predict()
            step_ids[:] = model.invert(decoder.peek())
            decoder.consume(*model.learn(step_ids))
        ids = _transpose_blocked(ids_by_step).ravel()[: block.n_ids]
        if _checksum(ids) != block.crc32:
            raise CorruptData("a block does not match its checksum")
        return ids.view(np.int32)


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for a block, which is zero-padded to that shape. Small blocks use shorter lanes."""
    n_lanes = max(math.ceil(n_ids / _IDS_PER_LANE), min(8, math.isqrt(n_ids)))
    return n_lanes, math.ceil(n_ids / n_lanes)


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for offset in range(0, len(matrix), 32):
        transposed[:, offset : offset + 32] = matrix[offset : offset + 32].T
    return transposed


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be in range. Skipping the bounds check halves the run time."""
    return table.take(indices, mode="wrap")


def _branchless_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """``np.where`` without branches, which is faster when the condition is unpredictable."""
    return if_false + (if_true - if_false) * condition


class _ContextPredictor:
    """Predicts one id per context. Each table entry packs that id with a confidence counter in the two low bits."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.uint32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, _at(self._table, contexts)
        self.guess, self.confidence = (
            self._entries >> 2,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the table with the observed ids and return a mask of the correct predictions.

        A hit increments the confidence. A miss decrements it, and replaces the prediction if it would reach zero.
        When several lanes share a context, the last write wins.
        """
        is_hit = ids == self.guess
        is_miss = ~is_hit
        updated_entries = (
            self._entries + (is_hit & (self.confidence < _MAX_CONFIDENCE)) - is_miss
        )
        self._table[self._contexts] = _branchless_where(
            is_miss & (self.confidence <= 1), ids << 2 | 1, updated_entries
        )
        return is_hit


class _MixtureModel:
    """Models each lane's next id by dividing ``_TOTAL_FREQUENCY`` into one interval per id.

    The order-0 model allocates a fixed number of slots in proportion to the observed counts, and is rebuilt whenever
    the total count doubles. An id's cell packs its first slot in the high half and its slot count in the low half.
    Intervals are ordered by cell, and a prediction's weight extends its id's interval at the low end. If both
    predictions have equal cells, order 1 comes first. Ids with zero frequency fall back to a uniform distribution
    over the remaining range.

    The weight set is selected by the two confidence values and by whether the two predictions agree.
    """

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self.vocabulary_size = vocabulary_size
        self.history = []
        self.one = _ContextPredictor(vocabulary_size)
        self.two = _ContextPredictor(1 << _PAIR_HASH_BITS)
        self.cells = np.zeros(vocabulary_size, np.uint32)
        self.id_in_slot = np.zeros(1, np.uint32)
        self.weight_sets = [
            np.full(_N_WEIGHT_SETS, weight, np.uint32) for weight in _INITIAL_WEIGHTS
        ]
        self.last = np.zeros(n_lanes, np.uint32)
        self.contexts = np.zeros((2, n_lanes), np.intp)
        # More lanes give more ids per step, so fewer steps are needed to fit the weights.
        self.steps_per_fit = 1 + n_lanes // 256

    def predict(self) -> None:
        order1, order2 = self.one, self.two
        order1.predict(self.contexts[0])
        order2.predict(self.contexts[1])
        self.cell_one, self.cell_two = _at(self.cells, order1.guess), _at(
            self.cells, order2.guess
        )
        self.sets = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        ).astype(np.intp)
        weight0, self.weight_one, self.weight_two = [
            _at(weights, self.sets) for weights in self.weight_sets
        ]
        self.per_slot = weight0 >> 16
        self.rest_from = (
            self.per_slot * _COUNT_SLOTS + self.weight_one + self.weight_two
        )

    def invert(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets. Unsigned wraparound allows one-comparison range checks."""
        weight1 = self.weight_one
        weight2 = self.weight_two
        is_order1_above = self.cell_one > self.cell_two
        start1 = self.per_slot * (self.cell_one >> 16) + weight2 * is_order1_above
        start2 = self.per_slot * (self.cell_two >> 16) + weight1 * ~is_order1_above
        in_order1 = targets - start1 < weight1
        in_order2 = targets - start2 < weight2
        slots = (
            targets - weight1 * (targets >= start1) - weight2 * (targets >= start2)
        ) // self.per_slot
        ids = self.id_in_slot.take(slots, mode="clip")
        (fallback_lanes,) = (targets >= self.rest_from).nonzero()
        fallback_start, size_per_id = self._rest(fallback_lanes)
        ids[fallback_lanes] = (
            (targets[fallback_lanes] - fallback_start)
            // size_per_id
            % self.vocabulary_size
        )
        return _branchless_where(
            in_order1, self.one.guess, _branchless_where(in_order2, self.two.guess, ids)
        )

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return the start and size of their pre-update intervals."""
        pair_hashes = (
            self.last * 0x2C1B3C6D + ids
        ) * 0x9E3779B1 >> 32 - _PAIR_HASH_BITS
        self.last, self.contexts = ids, (
            ids.astype(np.intp),
            pair_hashes.astype(np.intp),
        )
        cells = _at(self.cells, self.contexts[0])
        weight1 = self.weight_one
        weight2 = self.weight_two
        freqs = (
            self.per_slot * (cells & 0xFFFF),
            weight1 * self.one.learn(ids),
            weight2 * self.two.learn(ids),
        )
        preceding_weight = (
            weight1 * (cells >= self.cell_one)
            - freqs[1]
            + weight2 * (cells > self.cell_two)
        )
        start = self.per_slot * (cells >> 16) + preceding_weight
        size = freqs[0] + freqs[1] + freqs[2]
        (fallback_lanes,) = (size == 0).nonzero()
        fallback_start, size_per_id = self._rest(fallback_lanes)
        start[fallback_lanes], size[fallback_lanes] = (
            fallback_start + size_per_id * ids[fallback_lanes],
            size_per_id,
        )

        self.history.append(ids)
        has_doubled = len(self.history).bit_count() == 1
        if has_doubled or len(self.history) % self.steps_per_fit == 0:
            self._reweigh(freqs, size)
        if has_doubled and len(self.history) < _IDS_PER_LANE:
            self._recount()
        return start, size

    def _rest(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of the uniform fallback range and the interval size per id for the given lanes."""
        fallback_start = self.rest_from[lanes]
        return (
            fallback_start,
            (_TOTAL_FREQUENCY - fallback_start) // self.vocabulary_size,
        )

    def _reweigh(self, freqs: Sequence[np.ndarray], size: np.ndarray) -> None:
        """Move each mixture weight toward its component's mean responsibility, as in expectation-maximization."""
        n_ids = np.bincount(self.sets, minlength=_N_WEIGHT_SETS)
        available_mass = (
            _TOTAL_FREQUENCY - len(freqs) * _MIN_WEIGHT - self.vocabulary_size
        )
        for weights, freq in zip(self.weight_sets, freqs):
            responsibilities = np.bincount(
                self.sets, (freq << 8) // size, _N_WEIGHT_SETS
            ).astype(np.int64)
            observed_mass = (
                responsibilities * available_mass >> 8
            ) + n_ids * _MIN_WEIGHT
            weights[:] = (weights * _WEIGHT_SMOOTHING + observed_mass) // (
                _WEIGHT_SMOOTHING + n_ids
            )

    def _recount(self) -> None:
        """Rebuild the order-0 frequency table from the history. Rare ids may get no slots."""
        ids, counts = np.unique(np.concatenate(self.history), return_counts=True)
        slot_ends = counts.cumsum() * _COUNT_SLOTS // counts.sum()
        n_slots = np.diff(slot_ends, prepend=0)
        self.cells[ids], self.id_in_slot = (
            slot_ends - n_slots
        ) << 16 | n_slots, ids.repeat(n_slots)


class _RangeState:
    """Tracks each lane's range, of width ``unit * _TOTAL_FREQUENCY``. The encoder and decoder narrow it identically."""

    def __init__(self, n_lanes: int):
        self.unit = np.full(n_lanes, _TOTAL_FREQUENCY, np.int64)

    def narrow(self, size: np.ndarray) -> np.ndarray:
        """Narrow each range to ``size`` units. Return the lanes that underflowed and were renormalized by one digit."""
        ranges = self.unit * size
        self.unit = ranges >> _DIGIT_BITS
        (lanes,) = (self.unit == 0).nonzero()
        self.unit[lanes] = _at(ranges, lanes)
        return lanes


class _RangeEncoder(_RangeState):
    """Encodes each lane as the sum of its interval starts, added in reverse order to propagate carries."""

    def __init__(self, n_lanes: int):
        super().__init__(n_lanes)
        self._steps: list[tuple[np.ndarray, np.ndarray]] = []

    def write(self, start: np.ndarray, size: np.ndarray) -> None:
        self._steps.append((self.unit * start, self.narrow(size)))

    def finish(self) -> bytes:
        """Serialize the digits of all lanes, three bytes each, in the order the decoder reads them."""
        code, digits = np.zeros_like(self.unit), []
        for scaled_start, lanes in reversed(self._steps):
            digits.append(_at(code, lanes))
            code[lanes] = digits[-1] >> _DIGIT_BITS
            code += scaled_start
        ordered_digits = np.concatenate(
            [code >> _DIGIT_BITS, code, *reversed(digits)],
            dtype="<u4",
            casting="unsafe",
        )
        return np.ndarray(
            len(ordered_digits), "V3", ordered_digits, strides=4
        ).tobytes()


class _RangeDecoder(_RangeState):
    """Replays the encoder's intervals, tracking the offset of each lane's code from the lower bound."""

    def __init__(self, n_lanes: int, payload: bytes):
        super().__init__(n_lanes)
        self._digits = np.ndarray(
            len(payload) // 3, "<u4", payload + b"\0", strides=3
        ) & np.int64(_TOTAL_FREQUENCY - 1)
        self._above = self._read(n_lanes) << _DIGIT_BITS | self._read(n_lanes)

    def peek(self) -> np.ndarray:
        """Return each lane's target cumulative frequency. Truncated float division is exact for 48-bit operands."""
        return (self._above / self.unit).astype(np.uint32)

    def consume(self, start: np.ndarray, size: np.ndarray) -> None:
        self._above -= self.unit * start
        lanes = self.narrow(size)
        self._above[lanes] = _at(self._above, lanes) << _DIGIT_BITS | self._read(
            len(lanes)
        )
        if (self._above >> _DIGIT_BITS >= self.unit).any():
            raise CorruptData("a block's code lies outside its range")

    def _read(self, n_digits: int) -> np.ndarray:
        if n_digits > len(self._digits):
            raise CorruptData("a block ends too early")
        digits, self._digits = self._digits[:n_digits], self._digits[n_digits:]
        return digits
