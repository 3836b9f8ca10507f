"""Skew-resistant joins for data where a few keys account for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and most
joins here have an aggregate on one side. Hot keys are therefore detected by sampling and salted. Sampling
affects only partitioning, never the join result.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import settings
from rowtide.functions.sql import (
    any_of,
    case_when,
    ident,
    quote_identifiers,
    is_in,
    literal,
)
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.workspace import checkpointed, materialize_with_metrics

# Any key outside the top 4096 has at most about 1/4096 of the rows and is joined without salting.
_MAX_HOT_KEYS = 4096
_SAMPLED_ROWS_AT_LIMIT = 100

# Larger key sets touch nearly every page, so only their min and max are pushed down to the scan.
_MAX_LISTED_KEYS = 10_000
_RANGES_PER_SCAN = 32


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, identified by hash."""

    hashes_by_ways: Mapping[int, Sequence[int]] = field(default_factory=dict)
    """Key hashes grouped by their number of salt buckets."""
    key_types: Sequence[str] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes_by_ways)

    def hold(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate matching rows with a hot key."""
        return is_in(
            self._hash(keys), chain.from_iterable(self.hashes_by_ways.values())
        )

    def ways(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for the number of salt buckets assigned to a row's key."""
        return case_when(
            (
                (is_in(self._hash(keys), hashes), str(n_buckets))
                for n_buckets, hashes in self.hashes_by_ways.items()
            ),
            "1",
        )

    def _hash(self, keys: Sequence[str]) -> str:
        """Cast keys before hashing, since the other side of a join may use types that hash differently."""
        cast_keys = (
            f"try_cast({ident(key)} AS {key_type})"
            for key, key_type in zip(keys, self.key_types)
        )
        return f"xxhash64({', '.join(cast_keys)})"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HotKeys:
    """Estimate which keys have more than ``limit`` rows.

    The limit defaults to the larger of the session setting and the average row count per shuffle partition.
    """
    n_partitions = settings.shuffle_partitions(df.sparkSession)
    min_limit = limit or settings.hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / min_limit)
    # Count each row twice: under its key hash, and under null for the total.
    sample_df = select_columns(
        df.sample(fraction, seed=0),
        key=f"explode(array(xxhash64({quote_identifiers(keys)}), NULL))",
    )
    counts_df = aggregate(
        sample_df, ["key"], n=f"count(*) / {literal(fraction)}"
    ).filter(f"n > {min_limit}")
    top_counts = dict(counts_df.orderBy(F.desc("n")).take(_MAX_HOT_KEYS))
    limit = limit or max(min_limit, top_counts.get(None, 0) / n_partitions)

    hashes_by_bucket_count = defaultdict(list)
    for key_hash, row_count in top_counts.items():
        if key_hash is not None and row_count > limit:
            # Size buckets to at most a quarter of the limit, because several may hash to the same task.
            n_buckets = 2 ** math.ceil(math.log2(4 * row_count / limit))
            hashes_by_bucket_count[min(n_buckets, 4 * n_partitions)].append(key_hash)
    return HotKeys(
        hashes_by_bucket_count, [df.schema[key].dataType.simpleString() for key in keys]
    )


def materialize_with_hot_keys(
    df: DataFrame, keys: Sequence[str], stored: bool = False
) -> tuple[DataFrame, HotKeys]:
    """Return a materialized DataFrame and its hot keys, checkpointing it unless it is already ``stored``."""
    if not stored:
        df, metrics = materialize_with_metrics(checkpointed, df, n="count(*)")
        if metrics["n"] <= settings.hot_key_rows(df.sparkSession):
            return df, HotKeys()
    return df, find_hot_keys(df, keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    stored: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key (inner, left, semi or anti)."""
    df, hot_keys = materialize_with_hot_keys(df, keys, stored)
    return salted_join(df, lookup_df, keys, how, hot_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Perform a ``lookup_join`` with precomputed hot keys."""
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    df, lookup_df = _salt_hot_keys(df, lookup_df, keys, hot_keys, "_salt")
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized DataFrames, either of which may be skewed.

    Salting both sides splits a hot key's cross product into blocks, so no single task produces all of it.
    """
    limit = 4 * math.isqrt(settings.hot_key_rows(left.sparkSession))
    left_hot_keys, right_hot_keys = (
        find_hot_keys(side, keys, limit=limit) for side in (left, right)
    )
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("_left_salt")
        left, right = _salt_hot_keys(left, right, keys, left_hot_keys, "_left_salt")
    if right_hot_keys:
        salt_columns.append("_right_salt")
        right, left = _salt_hot_keys(right, left, keys, right_hot_keys, "_right_salt")
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


class KeySet:
    """A set of distinct keys used to filter large tables with a semi join."""

    def __init__(self, keys_df: DataFrame, range_of: str | None = None):
        """``range_of`` names a key column. If it is an integer column, scans skip pages with no matching keys."""
        self.columns = keys_df.columns
        range_of = (
            range_of
            if dict(keys_df.dtypes).get(range_of) in ("int", "bigint")
            else None
        )
        bounds = (
            {"low": f"min({ident(range_of)})", "high": f"max({ident(range_of)})"}
            if range_of
            else {}
        )
        # Count long values as several keys, so the broadcast threshold also bounds the size in bytes.
        varlen_columns = [
            ident(name)
            for name, dtype in keys_df.dtypes
            if dtype in ("string", "binary")
        ]
        weight = " + ".join(
            [
                "1",
                *(
                    f"coalesce(octet_length({column}), 0) div 32"
                    for column in varlen_columns
                ),
            ]
        )
        self.values, metrics = materialize_with_metrics(
            checkpointed,
            keys_df.distinct(),
            weight=f"coalesce(sum({weight}), 0)",
            **bounds,
        )
        self.is_small = metrics["weight"] <= settings.broadcast_keys(
            keys_df.sparkSession
        )
        self._in_range = (
            range_predicate(range_of, metrics["low"], metrics["high"])
            if range_of
            else "TRUE"
        )
        if (
            range_of
            and metrics["low"] != metrics["high"]
            and metrics["weight"] <= _MAX_LISTED_KEYS
        ):
            key_values = {
                key for (key,) in select_columns(self.values, range_of).collect()
            } - {None}
            self._in_range = any_of(
                range_predicate(range_of, *key_range)
                for key_range in _find_covering_ranges(sorted(key_values))
            )

    def select(self, stored: DataFrame) -> DataFrame:
        """Return rows with a matching key. The set is broadcast if within the threshold, and shuffled otherwise."""
        stored = stored.filter(self._in_range)
        if self.is_small:
            return stored.join(F.broadcast(self.values), self.columns, "semi")
        return lookup_join(stored, self.values, self.columns, "semi", stored=True)


def range_predicate(column: str, low: int | None, high: int | None) -> str:
    """Return an inclusive range predicate for an integer column, or ``FALSE`` if there are no bounds."""
    return (
        "FALSE"
        if low is None
        else f"{ident(column)} >= {low} AND {ident(column)} <= {high}"
    )


def covering_range_predicate(df: DataFrame, column: str) -> str:
    """Return a predicate spanning an integer column's min and max in ``df``, for Parquet data skipping."""
    return range_predicate(
        column, *df.selectExpr(f"min({ident(column)})", f"max({ident(column)})").first()
    )


def _find_covering_ranges(keys: Sequence[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover the ascending ``keys``, split at the largest gaps."""
    split_indices = heapq.nlargest(
        _RANGES_PER_SCAN - 1, range(1, len(keys)), key=lambda i: keys[i] - keys[i - 1]
    )
    return [
        (keys[start], keys[stop - 1])
        for start, stop in pairwise([0, *sorted(split_indices), len(keys)])
    ]


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot-key row and replicate its matches for every salt. Salts are stable across task retries."""
    n_buckets = hot_keys.ways(keys)
    return (
        extend(
            skewed_df,
            **{
                salt_column: f"pmod(hash(spark_partition_id(), {quote_identifiers(skewed_df.columns)}), {n_buckets})"
            },
        ),
        extend(other_df, **{salt_column: f"explode(sequence(0, {n_buckets} - 1))"}),
    )
