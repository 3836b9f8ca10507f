"""Skew-aware running aggregates over each key's ordered rows.

Non-skewed keys use a plain window. Hot keys are range-partitioned into slices to spread them across tasks:
each slice is scanned independently, then combined with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.sql import ident, quote_identifiers
from rowtide.operators.rows import aggregate, extend, select_columns, update
from rowtide.operators.skew import materialize_with_hot_keys
from rowtide.settings import shuffle_partitions
from rowtide.workspace import checkpointed

# A slice is one key's rows in one range partition. The key is wrapped in a struct to make joins null-safe.
_SLICE_KEYS = ["_range", "_hot_key"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over consecutive slices can be merged. Nulls are ignored."""

    function: str
    value: str

    def over(self, window_spec: str) -> str:
        return f"{self.function}({self.value}){' IGNORE NULLS' if self.function == 'last' else ''} OVER ({window_spec})"

    def of_slice(self, order: Sequence[str], direction: str) -> str:
        if self.function != "last":
            return f"{self.function}({self.value})"
        sort_key = (
            f"if(({self.value}) IS NULL, NULL, struct({quote_identifiers(order)}))"
        )
        return (
            f"{'max_by' if direction == 'ASC' else 'min_by'}({self.value}, {sort_key})"
        )

    def combined(self, local: str, carried: str) -> str:
        if self.function == "sum":
            return f"coalesce({local} + {carried}, {local}, {carried})"
        return {"last": "coalesce", "min": "least", "max": "greatest"}[
            self.function
        ] + f"({local}, {carried})"


def running_last(expr: str) -> RunningAggregate:
    return RunningAggregate("last", expr)


def total(expr: str) -> RunningAggregate:
    return RunningAggregate("sum", expr)


def running_min(expr: str) -> RunningAggregate:
    return RunningAggregate("min", expr)


def highest(expr: str) -> RunningAggregate:
    return RunningAggregate("max", expr)


@dataclass(frozen=True)
class KeyedWindow:
    """Rows partitioned by key and sorted by ``order``, which should be unique within each key.

    >>> KeyedWindow.of(df, ["id"], ["seq"]).earlier(previous_seq=running_last("seq")).rows
    """

    keys: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _sliced: DataFrame | None
    _once_per: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        stored: bool = False,
        once_per: Sequence[str] = (),
    ) -> KeyedWindow:
        """Build a window over ``df``, checkpointing it first unless ``stored`` marks it as cheap to re-read.

        ``once_per`` is a prefix of ``order`` to deduplicate on within each key. The first scan keeps only
        the first row of each duplicate group in scan order, so deduplication needs no extra shuffle.
        """
        if once_per:
            # A unique tiebreaker lets a large group of duplicates be split across slices too.
            df = extend(df, _copy="monotonically_increasing_id()")
            order = [*order, "_copy"]
            stored = False
        df, hot_keys = materialize_with_hot_keys(df, keys, stored)
        if not hot_keys:
            return cls(keys, order, df, None, once_per)
        non_skewed = df.filter(f"NOT {hot_keys.hold(keys)}")
        sliced = _assign_slices(df.filter(hot_keys.hold(keys)), keys, order)
        return cls(keys, order, non_skewed, sliced, once_per)

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._ordinary.drop("_copy")
        return self._ordinary.unionByName(self._sliced.drop(*_SLICE_KEYS)).drop("_copy")

    def earlier(self, **aggregates: RunningAggregate) -> KeyedWindow:
        """Add aggregates over the preceding rows with the same key; null where there are none."""
        return self._scan("ASC", aggregates)

    def later(self, **aggregates: RunningAggregate) -> KeyedWindow:
        """Add aggregates over the following rows with the same key; null where there are none."""
        return self._scan("DESC", aggregates)

    def reordered(self, order: Sequence[str]) -> KeyedWindow:
        """Return the window with a new sort order. Non-skewed keys are not shuffled again."""
        sliced = (
            None
            if self._sliced is None
            else _assign_slices(self._sliced.drop(*_SLICE_KEYS), self.keys, order)
        )
        return replace(self, order=order, _sliced=sliced)

    def _scan(
        self, direction: str, aggregates: Mapping[str, RunningAggregate]
    ) -> KeyedWindow:
        if self._once_per:
            return self._scan_dropping_copies(direction, aggregates)
        non_skewed = extend(
            self._ordinary,
            **_build_window_exprs(aggregates, self.keys, self.order, direction),
        )
        sliced = (
            None if self._sliced is None else self._scan_slices(direction, aggregates)
        )
        return replace(self, _ordinary=non_skewed, _sliced=sliced)

    def _scan_dropping_copies(
        self, direction: str, aggregates: Mapping[str, RunningAggregate]
    ) -> KeyedWindow:
        if any(agg.function == "sum" for agg in aggregates.values()):
            raise ValueError(
                "the scan that drops copies would still count them in a total"
            )
        dedup_key = f"struct({quote_identifiers(self._once_per)})"
        scanned = replace(self, _once_per=())._scan(
            direction, {**aggregates, "_last_place": running_last(dedup_key)}
        )

        def deduplicate(df: DataFrame | None) -> DataFrame | None:
            return (
                None
                if df is None
                else df.filter(f"NOT _last_place <=> {dedup_key}").drop("_last_place")
            )

        return replace(
            scanned,
            _ordinary=deduplicate(scanned._ordinary),
            _sliced=deduplicate(scanned._sliced),
        )

    def _scan_slices(
        self, direction: str, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        partitioned = self._sliced.repartitionById(
            shuffle_partitions(self._sliced.sparkSession), "_range"
        )
        local_results = extend(
            partitioned,
            **_build_window_exprs(aggregates, _SLICE_KEYS, self.order, direction),
        )
        partial_exprs = {}
        prefix_aggs = {}
        combined_exprs = {}
        for name, agg in aggregates.items():
            carry_column = f"_carried_{name}"
            partial_exprs[carry_column] = agg.of_slice(self.order, direction)
            prefix_aggs[carry_column] = replace(agg, value=ident(carry_column))
            combined_exprs[name] = agg.combined(ident(name), ident(carry_column))
        partials = aggregate(self._sliced, _SLICE_KEYS, **partial_exprs)
        # Safe to broadcast: one row per slice, so at most the number of hot keys plus the number of ranges.
        prefixes = F.broadcast(
            select_columns(
                partials,
                *_SLICE_KEYS,
                **_build_window_exprs(prefix_aggs, ["_hot_key"], ["_range"], direction),
            )
        )
        return update(local_results.join(prefixes, _SLICE_KEYS), **combined_exprs).drop(
            *partial_exprs
        )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition each key's rows into numbered slices. The checkpoint pins the sampled range bounds."""
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *map(ident, [*keys, *order])
    )
    return checkpointed(
        extend(
            partitioned,
            _range="spark_partition_id()",
            _hot_key=f"struct({quote_identifiers(keys)})",
        )
    )


def _build_window_exprs(
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    direction: str,
) -> dict[str, str]:
    order_by = ", ".join(f"{ident(name)} {direction}" for name in order)
    window_spec = f"PARTITION BY {quote_identifiers(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return {name: agg.over(window_spec) for name, agg in aggregates.items()}
