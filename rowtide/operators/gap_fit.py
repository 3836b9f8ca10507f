"""Estimate the session gap threshold from the inter-arrival times of lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rowtide.functions.sql import literal
from rowtide.functions.temporal import MICROS_PER_SECOND
from rowtide.operators.ordered import KeyedWindow, highest
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.workspace import checkpointed, materialize_with_metrics

_BINS = 8192


def fit_session_gap(lines: DataFrame) -> DataFrame:
    """Find the ``gap_seconds`` that best separates short and long inter-arrival times of stored, parsed lines.

    The ``cost`` of a split is the within-group sum of squares of ``x = log1p(pause)``, where ``pause`` is the
    inter-arrival time. The split is chosen on a fixed-size histogram (Otsu's method); ``n_short`` and
    ``cost`` are then computed exactly.
    """
    arrivals = select_columns(
        lines, "line_key", "side", "line_no", at="unix_micros(arrived_at)"
    )
    window = KeyedWindow.of(
        arrivals, ["line_key"], ["at", "side", "line_no"], stored=True
    )
    with_previous = window.earlier(previous=highest("at")).rows.filter(
        "previous IS NOT NULL"
    )
    intervals = extend(
        select_columns(with_previous, pause=f"(at - previous) / {MICROS_PER_SECOND}"),
        x="log1p(pause)",
    )
    intervals, metrics = materialize_with_metrics(
        checkpointed,
        intervals,
        low="min(x)",
        high="max(x)",
        longest="coalesce(max(pause), 0)",
    )

    gap = (
        metrics["longest"]
        if metrics["low"] == metrics["high"]
        else _find_best_split(intervals, metrics["low"], metrics["high"])
    )
    is_short = f"pause <= {literal(gap)}"
    cost = f"{_squared_error(is_short)} + {_squared_error(f'NOT {is_short}')}"
    return select_columns(
        intervals,
        n_pauses="count(*)",
        gap_seconds=literal(gap),
        n_short=f"count_if({is_short})",
        cost=cost,
    )


def _squared_error(condition: str) -> str:
    return f"coalesce(var_pop(x) FILTER (WHERE {condition}) * count_if({condition}), 0)"


def _find_best_split(intervals: DataFrame, low: float, high: float) -> float:
    """Return the threshold, midway between two inter-arrival times, that maximizes between-group variance."""
    scaled = extend(intervals, place=f"(x - {literal(low)}) / {literal(high - low)}")
    binned = extend(scaled, bin=f"floor(place * {_BINS})")
    histogram = aggregate(
        binned,
        ["bin"],
        n="count(*)",
        total="sum(place)",
        shortest="min(pause)",
        longest="max(pause)",
    )
    _, counts, totals, min_intervals, max_intervals = np.array(
        sorted(histogram.collect()), dtype=float
    ).T
    n_short = counts.cumsum()[:-1]
    short_total = totals.cumsum()[:-1]
    n_long = counts.sum() - n_short
    long_total = totals.sum() - short_total
    split_index = np.argmax(
        n_short * n_long * (short_total / n_short - long_total / n_long) ** 2
    )
    return float(max_intervals[split_index] + min_intervals[split_index + 1]) / 2
