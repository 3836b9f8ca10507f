"""Change feed metrics: volume, lag and changed keys. Row images are not read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.functions.temporal import utc_date, window_start
from rowtide.operators.capture import deduplicate_events, row_changes
from rowtide.operators.ordered import KeyedWindow, total
from rowtide.operators.rows import aggregate, extend, select_columns

_TABLE_KEYS = ["db_name", "table_name"]

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The KLL sketch is exact up to this many values, with a rank error of about 0.02% beyond that.
_KLL_SIZE = 16384


class Measure(NamedTuple):
    name: str
    of_changes: str
    merged: str
    """The aggregate expression that merges partial results of ``of_changes``."""


@dataclass(frozen=True)
class Rollup:
    """A grouped aggregation whose partial results can be merged across batches."""

    keys: Mapping[str, str]
    measures: Sequence[Measure]

    def of(self, changes: DataFrame) -> DataFrame:
        keyed_df = extend(
            changes, **{name: expr for name, expr in self.keys.items() if expr != name}
        )
        return aggregate(
            keyed_df,
            list(self.keys),
            **{measure.name: measure.of_changes for measure in self.measures},
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return aggregate(
            partials,
            list(self.keys),
            **{measure.name: measure.merged for measure in self.measures},
        )


_BY_TABLE = {name: name for name in _TABLE_KEYS}
_COUNT = Measure("n_changes", "count(*)", "sum(n_changes)")
_SEQ_RANGE = [
    Measure("first_seq", "min(seq)", "min(first_seq)"),
    Measure("last_seq", "max(seq)", "max(last_seq)"),
]


def lag_sketches() -> Rollup:
    """Return a rollup of commit-to-arrival lag per table and UTC arrival day, for ``compute_lag_quantiles``."""
    lag = "unix_micros(arrived_at) - unix_micros(committed_at)"
    max_lag = Measure("max_micros", f"max({lag})", "max(max_micros)")
    sketch = Measure(
        "lags",
        f"kll_sketch_agg_bigint({lag}, {_KLL_SIZE})",
        f"kll_merge_agg_bigint(lags, {_KLL_SIZE})",
    )
    return Rollup(
        _BY_TABLE | {"arrival_day": utc_date("arrived_at")}, [_COUNT, max_lag, sketch]
    )


def compute_lag_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Replace each sketch with its quantiles, which are observed lags rather than interpolated values."""
    quantiles = {
        f"p{percentile}_micros": f"kll_sketch_get_quantile_bigint(lags, {percentile / 100}D)"
        for percentile in percentiles
    }
    return extend(sketches, **quantiles).drop("lags")


def window_traffic(window_seconds: int = 10) -> Rollup:
    """Return a rollup of changes per table and arrival-time window."""
    start = window_start("arrived_at", window_seconds)
    end = f"timestamp_seconds(unix_seconds({start}) + {window_seconds})"
    return Rollup(
        {"window_start": start, "window_end": end} | _BY_TABLE, [_COUNT, *_SEQ_RANGE]
    )


def transaction_parts(window_seconds: int = 10) -> Rollup:
    """Return a rollup of changes per transaction, table and arrival-time window, for ``assemble_transactions``."""
    keys = {
        "txn_id": "txn_id",
        "window_start": window_start("arrived_at", window_seconds),
    } | _BY_TABLE
    return Rollup(
        keys,
        [
            _COUNT,
            *_SEQ_RANGE,
            Measure("complete_at", "max(arrived_at)", "max(complete_at)"),
        ],
    )


def assemble_transactions(partials: DataFrame) -> DataFrame:
    """Return one row per transaction. If ``n_windows`` exceeds one, windowed jobs see it split across windows."""
    return aggregate(
        partials,
        ["txn_id"],
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        n_changes="sum(n_changes)",
        table_paths="sort_array(collect_set(concat(db_name, '.', table_name)))",
        complete_at="max(complete_at)",
        n_windows="count(DISTINCT window_start)",
    )


def compute_backlog(feed: DataFrame) -> DataFrame:
    """Count committed, arrived and still in-flight changes per database and minute."""
    changes = deduplicate_events(
        select_columns(
            row_changes(feed), "seq", "db_name", "committed_at", "arrived_at"
        )
    )
    minute_exprs = ", ".join(
        window_start(time_column, 60) for time_column in ("committed_at", "arrived_at")
    )
    counts_df = aggregate(
        changes.selectExpr(
            "db_name", f"posexplode(array({minute_exprs})) AS (clock, minute_start)"
        ),
        ["db_name", "minute_start"],
        n_committed="count_if(clock = 0)",
        n_arrived="count_if(clock = 1)",
    )
    cumulative_df = (
        KeyedWindow.of(counts_df, ["db_name"], ["minute_start"])
        .earlier(waiting=total("n_committed - n_arrived"))
        .rows
    )
    return select_columns(
        cumulative_df,
        *counts_df.columns,
        backlog="coalesce(waiting, 0) + n_committed - n_arrived",
    )


def estimate_changed_keys(feed: DataFrame) -> DataFrame:
    """Count changes and approximate distinct keys per table, by UTC commit day and overall (``all``)."""
    changes = deduplicate_events(
        select_columns(
            _get_keyed_changes(feed),
            "seq",
            *_TABLE_KEYS,
            "row_id",
            day=utc_date("committed_at"),
        )
    )
    daily_df = aggregate(
        changes,
        [*_TABLE_KEYS, "day"],
        n="count(*)",
        sketch=f"hll_sketch_agg(row_id, {HLL_PRECISION})",
    )
    return aggregate(
        extend(daily_df, span="explode(array(string(day), 'all'))"),
        [*_TABLE_KEYS, "span"],
        n_changes="sum(n)",
        approx_keys="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def find_most_changed_rows(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each table's most frequently changed rows, ranked by ``place``, with ``row_changes`` and the table total."""
    changes = select_columns(
        _get_keyed_changes(feed), "seq", *_TABLE_KEYS, "row_id"
    ).distinct()
    # A null row_id represents the table total. It has the highest count, so it sorts first (place 0).
    with_total_df = select_columns(
        changes, *_TABLE_KEYS, row_id="explode(array(row_id, NULL))"
    )
    counts_df = aggregate(
        with_total_df, [*_TABLE_KEYS, "row_id"], row_changes="count(*)"
    )
    # Spark keeps only the top rows of each task before it shuffles them by table.
    partition_clause = "PARTITION BY db_name, table_name"
    ranked_df = extend(
        counts_df,
        rank=f"row_number() OVER ({partition_clause} ORDER BY row_changes DESC, row_id NULLS FIRST)",
    )
    top_df = extend(
        ranked_df.filter(f"rank <= {top_n + 1}"),
        n_changes=f"max(row_changes) OVER ({partition_clause})",
    )
    return select_columns(
        top_df.filter("rank > 1"),
        *_TABLE_KEYS,
        "row_id",
        "row_changes",
        "n_changes",
        place="rank - 1",
    )


def _get_keyed_changes(feed: DataFrame) -> DataFrame:
    return row_changes(feed).filter("row_id IS NOT NULL")
