"""Exact Hamming-distance search by the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign thresholds that sum to ``max_distance - m + 1``, where -1 skips a
partition. Any two fingerprints within ``max_distance`` are then within the threshold of at least one partition.
Every such allocation finds all neighbours, so each fingerprint uses the one with the lowest estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)
from rowtide.llm.corpus import broadcast_if_small
from rowtide.llm.tasks import map_partitions, sum_vectors
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.settings import shuffle_partitions
from rowtide.workspace import materialize_with_metrics, written

_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_BATCH_SIZE = 1 << 19
_SAMPLES_PER_CELL = 64


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_partitions: int = 3,
    cell_size: int = 2048,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of pairs within ``max_distance``.

    ``fingerprints`` must contain distinct values and be cheap to rescan. Every candidate is verified, but each task
    emits only a spanning forest of its matches, so a dense cluster produces no more edges than it has probes.
    Buckets with more than ``cell_size`` members or probes are split into a grid of cells of about that size.
    More bit partitions mean fewer probes and more candidates; three suit up to about ten billion fingerprints.
    """
    if max_distance < 0 or not 2 <= n_partitions <= 64:
        raise ValueError(
            "the distance cannot be negative, and there must be 2 to 64 partitions"
        )
    partitions = group_correlated_bits(
        _compute_bit_correlations(fingerprints), n_partitions
    )
    planner = ProbePlanner(
        partitions, _compute_histograms(fingerprints, partitions), max_distance
    )

    def build_entries(df: DataFrame) -> DataFrame:
        return map_partitions(
            df.repartition(shuffle_partitions(df.sparkSession), "fingerprint"),
            lambda batches: (
                chunk
                for batch in batches
                for chunk in planner.entries(batch["fingerprint"].to_numpy())
            ),
            "bucket long, fingerprint long, is_member boolean",
        )

    sample_modulus = max(1, cell_size // _SAMPLES_PER_CELL)
    sample_df = build_entries(
        fingerprints.filter(f"pmod(hash(fingerprint), {sample_modulus}) = 0")
    )
    cells_df = _assign_grid_cells(
        build_entries(fingerprints),
        _estimate_grid_sizes(sample_df, cell_size // sample_modulus),
    )
    return map_partitions(
        cells_df.repartition("cell").sortWithinPartitions(
            "cell", "fingerprint", "is_member"
        ),
        lambda batches: (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_cell(batches)
        ),
        "a long, b long",
    )


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build evenly sized partitions by greedily adding the unassigned bit most correlated with the current members.

    This concentrates skew in a few partitions, which fingerprints in hot buckets can then skip.
    """
    weights = np.abs(correlations) * (1 - np.eye(64))
    unassigned = list(range(64))
    partitions = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        members = []
        while len(members) < size:
            members.append(
                unassigned.pop(
                    int(
                        weights[np.ix_(unassigned, members or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming over the partitions.

    ``costs[p, t + 1, i]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``i``, with ``t`` from
    -1 to the maximum distance. Returns the thresholds indexed by partition and fingerprint.
    """
    _, n_levels, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining_budget = np.full(n_fingerprints, n_levels - 1)
    levels = []
    for choice in reversed(choices):
        levels.append(choice[remaining_budget, np.arange(n_fingerprints)])
        remaining_budget = remaining_budget - levels[-1]
    return np.array([remaining_budget, *reversed(levels)]) - 1


class ProbePlanner:
    """Estimates candidate counts from exact histograms over small groups of bits, and generates fingerprint probes."""

    def __init__(
        self,
        partitions: Sequence[Sequence[int]],
        histograms: Iterable[np.ndarray],
        max_distance: int,
    ):
        self.partitions, self.max_distance, histograms = (
            partitions,
            max_distance,
            list(histograms),
        )
        self.n_fingerprints = max(1, int(histograms[0].sum()))
        self.rings = {
            tuple(bits): self._rings(histogram / self.n_fingerprints)
            for bits, histogram in zip(
                _sub_partitions(partitions), histograms, strict=True
            )
        }

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the expected candidate count plus probe cost, in the layout that ``allocate_thresholds`` expects."""
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for cost, partition in zip(costs, self.partitions):
            distributions = (
                self.rings[tuple(bits)][:, _extract_bits(fingerprints, bits)]
                for bits in _sub_partitions([partition])
            )
            n_probes = np.array(
                [
                    [math.comb(len(partition), n_flips)]
                    for n_flips in range(self.max_distance + 1)
                ]
            )
            cost[1:] = np.cumsum(
                self.n_fingerprints * reduce(_convolve, distributions)
                + _PROBE_COST * n_probes,
                axis=0,
            )
        return costs

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one member entry per fingerprint and partition, plus a probe for each bucket within the threshold."""
        for partition_index, thresholds in enumerate(
            allocate_thresholds(self.costs(fingerprints))
        ):
            bits = self.partitions[partition_index]
            buckets = partition_index << 32 | _extract_bits(fingerprints, bits)
            yield buckets, fingerprints, np.ones(len(buckets), bool)
            for n_flips in range(min(thresholds.max(), len(bits)) + 1):
                masks = _bit_flip_masks(len(bits), n_flips)
                probe_indices = np.flatnonzero(thresholds >= n_flips)
                for chunk in np.array_split(
                    probe_indices, 1 + len(probe_indices) * len(masks) // _BATCH_SIZE
                ):
                    probes = (buckets[chunk, None] ^ masks).ravel()
                    yield probes, np.repeat(fingerprints[chunk], len(masks)), np.zeros(
                        len(probes), bool
                    )

    def _rings(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the fraction of fingerprints at each Hamming distance from each value, indexed ``[distance, value]``."""
        distribution = np.zeros((self.max_distance + 1, len(frequencies)))
        distribution[0] = frequencies
        for bit in range(_HISTOGRAM_BITS):
            distribution[1:] += distribution[
                :-1, np.arange(len(frequencies)) ^ 1 << bit
            ]
        return distribution


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.array(
        [
            (first[: total + 1] * second[total::-1]).sum(axis=0)
            for total in range(len(first))
        ]
    )


@cache
def _bit_flip_masks(width: int, n_flips: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), n_flips)]
    )


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _sub_partitions(partitions: Sequence[Sequence[int]]) -> list[Sequence[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for bits in partitions
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _compute_bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """Return P(equal) - P(different) for each bit pair, from -1 to 1. Near-constant bits count as correlated."""

    def compute_gram_matrices(batches):
        for batch in batches:
            signs = (
                2.0 * (batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1)
                - 1
            )
            yield (signs.T @ signs).astype(np.int64).ravel()

    gram_matrix = sum_vectors(fingerprints, compute_gram_matrices, 64 * 64).reshape(
        64, 64
    )
    return gram_matrix / max(1, gram_matrix[0, 0])


def _compute_histograms(
    fingerprints: DataFrame, partitions: Sequence[Sequence[int]]
) -> np.ndarray:
    sub_partitions = _sub_partitions(partitions)
    n_bins = 1 << _HISTOGRAM_BITS

    def compute_batch_histograms(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            yield np.concatenate(
                [
                    np.bincount(_extract_bits(values, bits), minlength=n_bins)
                    for bits in sub_partitions
                ]
            )

    return sum_vectors(
        fingerprints, compute_batch_histograms, len(sub_partitions) * n_bins
    ).reshape(-1, n_bins)


def _estimate_grid_sizes(sample_df: DataFrame, samples_per_cell: int) -> DataFrame:
    """Estimate grid sizes for hot buckets. Sampling affects only where pairs are compared, never whether they are."""
    n_rows, n_columns = (
        f"greatest(ceil(count_if({predicate}) / {samples_per_cell}), 1)"
        for predicate in ("is_member", "NOT is_member")
    )
    hot_buckets_df = aggregate(
        sample_df, ["bucket"], n_rows=n_rows, n_columns=n_columns
    ).filter("n_rows * n_columns > 1")
    hot_buckets_df, metrics = materialize_with_metrics(
        written, hot_buckets_df, n="count(*)"
    )
    return broadcast_if_small(hot_buckets_df, metrics["n"])


def _assign_grid_cells(entries_df: DataFrame, grid_sizes_df: DataFrame) -> DataFrame:
    """Replicate members across one row of their bucket's grid and probes across one column, so each pair shares one cell."""
    salted_df = entries_df.join(grid_sizes_df, "bucket", "left").fillna(
        1, ["n_rows", "n_columns"]
    )
    salted_df = extend(
        salted_df, own="pmod(xxhash64(fingerprint), if(is_member, n_rows, n_columns))"
    )
    salted_df = extend(
        salted_df, other="explode(sequence(0, if(is_member, n_columns, n_rows) - 1))"
    )
    cell_expr = "xxhash64(bucket, if(is_member, own, other), if(is_member, other, own))"
    return select_columns(salted_df, "fingerprint", "is_member", cell=cell_expr)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by cell so that no cell spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_cell_start = int(find_run_offsets(batch["cell"].to_numpy())[-2])
        pending = [batch[last_cell_start:]]
        yield batch[:last_cell_start]
    yield from pending


def _build_spanning_forest(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the smaller member fingerprints in its cell and return a spanning forest of the matches."""
    values = batch["fingerprint"].to_numpy()
    is_member = batch["is_member"].to_numpy(zero_copy_only=False)
    cell_offsets = find_run_offsets(batch["cell"].to_numpy())
    member_offsets = lengths_to_offsets(is_member)[:-1]
    first_member = np.repeat(member_offsets[cell_offsets[:-1]], np.diff(cell_offsets))[
        ~is_member
    ]
    n_candidates = member_offsets[~is_member] - first_member
    nodes, node_indices = np.unique(values, return_inverse=True)
    members = node_indices[is_member]
    probes = node_indices[~is_member]
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(n_candidates, _BATCH_SIZE):
        src = np.repeat(probes[chunk], n_candidates[chunk])
        dst = members[concat_ranges(first_member[chunk], n_candidates[chunk])]
        is_match = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= max_distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components with vectorised union-find: link larger roots to smaller ones, then compress paths."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
