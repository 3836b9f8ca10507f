"""Forecast each table's hourly change volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.functions.sql import literal
from rowtide.operators.capture import filter_by_tables
from rowtide.operators.rows import aggregate, extend, select_columns, union

_WEEK_HOURS = 168

# Hourly counts are capped at this many Poisson standard deviations above the median for that hour of the week.
_BULK_RUN_SIGMAS = 4


def forecast_volume(
    feed: DataFrame, tables: Sequence[SourceTable], start: datetime, weeks: int = 3
) -> DataFrame:
    """Train on ``weeks`` weeks from ``start`` and return the next week's ``predicted`` and ``actual`` counts.

    The baseline is a day-of-week level times an hour-of-day profile, fitted with outliers from one-off bulk
    runs capped. Each hour's mean is shrunk toward the baseline, and the weekly trend toward zero, according
    to their signal-to-noise ratios. The forecast week is held out from training.
    """
    if start.tzinfo is None or weeks < 2:
        raise ValueError(
            "the forecast needs a start with a time zone, and at least two weeks to learn from"
        )
    start_seconds = int(start.timestamp())
    hourly_counts = _count_hourly_changes(
        feed, tables, start_seconds, (weeks + 1) * _WEEK_HOURS
    )
    # Aggregate to one row per table and hour of the week.
    slots = aggregate(
        extend(
            hourly_counts, slot=f"hour % {_WEEK_HOURS}", week=f"hour div {_WEEK_HOURS}"
        ).repartition("table_name"),
        ["table_name", "slot"],
        actual=f"max(n) FILTER (WHERE week = {weeks})",
        past=f"sort_array(collect_list(struct(week, n)) FILTER (WHERE week < {weeks})).n",
        typical=f"median(n) FILTER (WHERE week < {weeks})",
    )
    capped = extend(
        slots,
        usual=f"transform(past, n -> least(n, typical + {_BULK_RUN_SIGMAS} * sqrt(typical + 1)))",
    )

    def sum_over_weeks(term: str) -> str:
        return f"aggregate(transform(usual, (n, week) -> {term}), 0D, (total, term) -> total + term)"

    mean_week = (weeks - 1) / 2
    week_sum_squares = sum((week - mean_week) ** 2 for week in range(weeks))
    moments = extend(
        capped,
        mean=f"{sum_over_weeks('n')} / {weeks}",
        variance=f"({sum_over_weeks('n * n')} - pow({sum_over_weeks('n')}, 2) / {weeks}) / {weeks - 1}",
        slope=f"{sum_over_weeks(f'n * (week - {mean_week})')} / {week_sum_squares}",
        bulk=f"{sum_over_weeks('past[week] - n')} / {weeks}",
    )

    def average(value: str, *partition_by: str) -> str:
        return f"avg({value}) OVER (PARTITION BY {', '.join(['table_name', *partition_by])})"

    weekday_level = average("mean", "slot div 24")
    hour_level = average("mean", "slot % 24")
    components = extend(
        moments,
        smooth=f"coalesce(try_divide({weekday_level} * {hour_level}, {average('mean')}), 0)",
        growth=f"coalesce(try_divide({average('slope')}, {average('mean')}), 0)",
        growth_noise=f"1 / greatest({average('mean')} * {_WEEK_HOURS * week_sum_squares}, 1)",
    )
    slot_weight = f"greatest(1 - try_divide({average('variance')} / {weeks}, {average('pow(mean - smooth, 2)')}), 0)"
    trend = f"greatest(1 + {weeks - mean_week} * pow(growth, 3) / (pow(growth, 2) + 2 * growth_noise), 0)"
    return select_columns(
        components,
        "table_name",
        hour_start=f"timestamp_seconds({start_seconds} + 3600 * ({weeks * _WEEK_HOURS} + slot))",
        actual="actual",
        predicted=f"(smooth + {slot_weight} * (mean - smooth)) * {trend} + {average('bulk')}",
    )


def _count_hourly_changes(
    feed: DataFrame, tables: Sequence[SourceTable], start_seconds: int, n_hours: int
) -> DataFrame:
    """Count distinct changes per table and commit hour since Unix time ``start_seconds``, zero-filling empty hours."""
    elapsed_seconds = f"(unix_seconds(committed_at) - {start_seconds})"
    start, end = (
        f"timestamp_seconds({start_seconds + 3600 * hour})" for hour in (0, n_hours)
    )
    in_range = filter_by_tables(feed, tables).filter(
        f"committed_at >= {start} AND committed_at < {end}"
    )
    changes = select_columns(
        in_range, "table_name", "seq", hour=f"{elapsed_seconds} div 3600"
    ).distinct()
    table_names = (
        f"explode(array({', '.join(literal(table.name) for table in tables)}))"
    )
    calendar = select_columns(
        feed.sparkSession.range(n_hours, numPartitions=1),
        hour="id",
        table_name=table_names,
    )
    return aggregate(union([changes, calendar]), ["table_name", "hour"], n="count(seq)")
