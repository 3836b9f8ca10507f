"""Hourly anomaly detection on the volume and distribution of each table's changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.functions.temporal import floor_to
from rowtide.operators.audit import with_differences
from rowtide.operators.capture import filter_by_tables, deduplicate_events
from rowtide.operators.rows import aggregate, extend, select_columns, union
from rowtide.operators.validation import with_rejection_reason
from rowtide.workspace import checkpointed

_TABLE_KEYS = ["db_name", "table_name"]
_COMMIT_HOUR = f"{floor_to('unix_seconds(committed_at)', 3600)} div 3600"
_HOUR_OF_DAY = "pmod(hour, 24)"
_WEEKDAY = "pmod(hour, 168) div 24"

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def detect_hourly_anomalies(
    feed: DataFrame, tables: Sequence[SourceTable], threshold: float = 5.0
) -> DataFrame:
    """Score every commit hour from a table's first change to the feed's last, and flag those above ``threshold``.

    Each hour has several signals: its ``volume``, the count per operation (``op:u``) and the update count per
    column (``column:status``). The expected volume is the table's median for that hour of day, scaled by a weekday
    factor. The other signals are expected to make up their usual share of the hour's changes. A signal's score is
    its residual in standard deviations. Volume uses the absolute residual, so outages are flagged as well as
    spikes. Each hour is reported with its highest-scoring signal. Medians keep anomalous hours from skewing
    the baseline.
    """
    # From here on, each table has one row per hour and signal, regardless of its change volume.
    signals = _with_expected_counts(
        _count_signals(feed, tables).repartition(*_TABLE_KEYS)
    )
    # The Anscombe transform gives counts of any size a standard deviation of about one.
    residuals = extend(
        signals, excess="2 * (sqrt(observed + 0.375) - sqrt(expected + 0.375))"
    )
    robust_stddev = (
        f"greatest(1, {_MAD_TO_SIGMA} * median(abs(excess)) {_over_clause('kind')})"
    )
    scored = extend(
        residuals, score=f"if(kind = 'volume', abs(excess), excess) / {robust_stddev}"
    )
    top_signals = aggregate(
        scored,
        [*_TABLE_KEYS, "hour", "n_changes"],
        top="max(struct(score, signal, observed, expected))",
    )
    return top_signals.selectExpr(
        *_TABLE_KEYS,
        "timestamp_seconds(hour * 3600) AS hour_start",
        "n_changes",
        "top.signal",
        "top.observed",
        "top.expected",
        "top.score",
        f"top.score > {threshold} AS is_unusual",
    )


def _count_signals(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    changes = with_differences(
        with_rejection_reason(filter_by_tables(feed, tables), tables),
        tables,
        "op = 'u' AND reason IS NULL",
    )
    deduplicated = deduplicate_events(
        select_columns(
            changes,
            "seq",
            *_TABLE_KEYS,
            "op",
            hour=_COMMIT_HOUR,
            columns="coalesce(differences.col_name, array())",
        )
    )
    change_counts = checkpointed(
        aggregate(deduplicated, [*_TABLE_KEYS, "hour", "op", "columns"], n="count(*)")
    )
    signals_expr = "concat(array('volume', concat('op:', op)), transform(columns, name -> concat('column:', name)))"
    zero_counts = extend(_build_hour_spine(change_counts), signal="'volume'", n="0L")
    occurrences = union(
        [extend(change_counts, signal=f"explode({signals_expr})"), zero_counts]
    )
    signal_counts = aggregate(
        occurrences, [*_TABLE_KEYS, "hour", "signal"], observed="sum(n)"
    )
    return extend(signal_counts, kind="substring_index(signal, ':', 1)")


def _build_hour_spine(change_counts: DataFrame) -> DataFrame:
    (last_hour,) = change_counts.selectExpr("coalesce(max(hour), 0)").first()
    return select_columns(
        aggregate(change_counts, _TABLE_KEYS, first="min(hour)"),
        *_TABLE_KEYS,
        hour=f"explode(sequence(first, {last_hour}L))",
    )


def _with_expected_counts(signal_counts: DataFrame) -> DataFrame:
    def build_count_expr(signal: str, *partition_cols: str) -> str:
        return (
            f"sum(if(signal = '{signal}', observed, 0)) {_over_clause(*partition_cols)}"
        )

    def build_denominator_expr(*partition_cols: str) -> str:
        """Return SQL for the denominator of a signal's share: updates for column signals, otherwise all changes."""
        return f"if(kind = 'column', {build_count_expr('op:u', *partition_cols)}, {build_count_expr('volume', *partition_cols)})"

    baselines = extend(
        signal_counts,
        n_changes=build_count_expr("volume", "hour"),
        base=build_denominator_expr("hour"),
        overall_share=f"sum(observed) {_over_clause('signal')} / {build_denominator_expr()}",
        typical=f"median(observed) {_over_clause('signal', _HOUR_OF_DAY)}",
    )
    weekday_factor = f"coalesce(median(try_divide(observed, typical)) {_over_clause('signal', _WEEKDAY)}, 1)"
    # The median only covers hours in which the signal occurs and overstates rare ones, so cap it using the overall share.
    expected_share = f"least(median(try_divide(observed, base)) {_over_clause('signal')}, 2 * overall_share)"
    return extend(
        baselines,
        expected=f"if(kind = 'volume', typical * {weekday_factor}, base * {expected_share})",
    )


def _over_clause(*partition_cols: str) -> str:
    return f"OVER (PARTITION BY {', '.join([*_TABLE_KEYS, *partition_cols])})"
