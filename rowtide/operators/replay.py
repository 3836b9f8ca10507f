"""Reconstruct table state from a typed changelog.

During replay, a before image deletes the row with its key and an after image upserts the whole row. Only
the latest image per key matters, so replay is an aggregation rather than a loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from rowtide.catalog import DEFAULT_KEYS, SourceTable
from rowtide.functions import wire
from rowtide.functions.images import parsed
from rowtide.functions.sql import (
    any_of,
    case_when,
    ident,
    quote_identifiers,
    literal,
    struct,
)
from rowtide.functions.temporal import utc_date
from rowtide.operators.changelog import (
    BEFORE,
    IS_AFTER,
    IS_SNAPSHOT,
    LOG_ORDER,
    to_changelog,
)
from rowtide.operators.rows import aggregate, extend, get_latest_per_key, select_columns


def current_rows(images: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Replay the images and return the current rows with ``_seq``, the log position of each row's last write."""
    columns = [
        name
        for name in images.columns
        if name not in ("_op", "_committed_at", "_arrived_at")
    ]
    return (
        get_latest_per_key(select_columns(images, *columns), keys, LOG_ORDER)
        .filter(IS_AFTER)
        .drop("_sub_seq")
    )


def get_rows_as_of(
    history: DataFrame, as_of: datetime, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Apply the changes committed at or before ``as_of`` to the snapshot, regardless of arrival time."""
    return current_rows(
        history.filter(
            f"{IS_SNAPSHOT} OR _committed_at <= {_timestamp_literal(as_of)}"
        ),
        keys,
    )


def build_daily_snapshots(
    history: DataFrame,
    table: SourceTable,
    first_day: date,
    last_day: date,
    time_zone: str,
) -> DataFrame:
    """Build a full end-of-day snapshot for each ``business_day``, a calendar day in ``time_zone``, in one pass."""
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    first_day_expr = literal(first_day)
    last_day_expr = literal(last_day)
    commit_date = utc_date(f"from_utc_timestamp(_committed_at, {literal(time_zone)})")
    effective_date = f"if({IS_SNAPSHOT}, {first_day_expr}, greatest({commit_date}, {first_day_expr}))"
    images = select_columns(
        history, *LOG_ORDER, *table.column_names, _day=effective_date
    ).filter(f"_day <= {last_day_expr}")
    # Reduce to at most one row per key and day so that a window over a hot key stays small.
    daily_latest = get_latest_per_key(images, [*table.keys, "_day"], LOG_ORDER)
    window_spec = f"PARTITION BY {quote_identifiers(table.keys)} ORDER BY _day"
    # Commit times are not necessarily monotonic in log order, so an earlier day's image may supersede a later day's.
    intervals = select_columns(
        daily_latest,
        "_day",
        _row=f"max(struct({quote_identifiers([*LOG_ORDER, *table.column_names])})) OVER ({window_spec})",
        _until=f"coalesce(date_sub(lead(_day) OVER ({window_spec}), 1), {last_day_expr})",
    )
    daily_rows = extend(
        intervals.filter(f"_row.{IS_AFTER}"),
        _offset="explode(sequence(0, datediff(_until, _day)))",
    )
    column_exprs = {name: f"_row.{ident(name)}" for name in table.column_names}
    return select_columns(
        daily_rows, business_day="date_add(_day, _offset)", **column_exprs
    )


def net_changes(
    history: DataFrame, table: SourceTable, start: datetime, end: datetime
) -> DataFrame:
    """Return one ``insert``, ``update`` or ``delete`` for each key with a net change over ``[start, end)``."""
    states = aggregate(
        history,
        table.keys,
        _old=_row_before(table, start),
        _new=_row_before(table, end),
    )
    return select_columns(
        states.filter("NOT _old <=> _new"),
        net_op=case_when(
            [("_old IS NULL", "'insert'"), ("_new IS NULL", "'delete'")], "'update'"
        ),
        **{name: f"coalesce(_new, _old).{ident(name)}" for name in table.column_names},
    )


def roll_back(
    history: DataFrame, table: SourceTable, start: datetime, end: datetime
) -> DataFrame:
    """Roll back the changes committed in ``[start, end)``, preserving later changes.

    A column changed in the interval is reverted if it still has its end-of-interval value. A deleted row is
    restored unless its key is in use again, and an inserted row is removed unless it has since been modified.
    Returns one row per key. ``repair`` is ``restored``, ``reverted``, ``none``, or null if the key is absent from the
    repaired table. ``is_conflict`` indicates whether later changes prevented a full rollback.
    """
    if end < start:
        raise ValueError(f"the period ends at {end}, before its start")
    cutoffs = {"_old": start, "_bad": end, "_now": None}
    states = aggregate(
        history,
        table.keys,
        **{name: _row_before(table, cutoff) for name, cutoff in cutoffs.items()},
    )
    column_versions = {
        name: tuple(f"{state}.{ident(name)}" for state in cutoffs)
        for name in table.column_names
    }
    merged_row = struct(
        {
            name: f"if({current} <=> {bad}, {old}, {current})"
            for name, (old, bad, current) in column_versions.items()
        }
    )
    exists_in_all_states = "_old IS NOT NULL AND _bad IS NOT NULL AND _now IS NOT NULL"

    def conflict_expr(old: str, bad: str, current: str) -> str:
        return f"NOT ({old} <=> {bad} OR {current} <=> {bad} OR {current} <=> {old})"

    repaired = extend(
        states,
        _new=case_when(
            [("_now <=> _bad", "_old"), (exists_in_all_states, merged_row)], "_now"
        ),
    )
    has_column_conflict = any_of(
        conflict_expr(*versions) for versions in column_versions.values()
    )
    return select_columns(
        repaired,
        **{
            name: ident(name) if name in table.keys else f"_new.{ident(name)}"
            for name in table.column_names
        },
        repair=case_when(
            [
                ("_new IS NULL", "NULL"),
                ("_now IS NULL", "'restored'"),
                ("_new <=> _now", "'none'"),
            ],
            "'reverted'",
        ),
        is_conflict=f"if({exists_in_all_states}, {has_column_conflict}, {conflict_expr(*cutoffs)})",
    )


def filter_committed_by(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep changes committed at or before ``cutoff``. Unlike a filter on images, this is pushed down to the scan."""
    return feed.filter(f"committed_at <= {_timestamp_literal(cutoff)}")


def compact_log(valid_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest image per table and key. A before image is kept as a tombstone with a null payload."""
    images = select_columns(
        to_changelog(valid_df),
        "db_name",
        "table_name",
        **{key: f"{parsed('image', {key: wire.BIGINT})}.{ident(key)}"},
        seq="seq",
        sub_seq="sub_seq",
        row_kind="row_kind",
        image=f"if(sub_seq = {BEFORE}, NULL, image)",
    )
    return get_latest_per_key(
        images, [key, "db_name", "table_name"], ["seq", "sub_seq"]
    ).drop("sub_seq")


def _row_before(table: SourceTable, cutoff: datetime | None) -> str:
    """Build an aggregate for a key's row just before ``cutoff`` (latest if ``None``); null if there is no row."""
    is_included = (
        "TRUE"
        if cutoff is None
        else f"{IS_SNAPSHOT} OR _committed_at < {_timestamp_literal(cutoff)}"
    )
    row_expr = f"if({IS_AFTER}, struct({quote_identifiers(table.column_names)}), NULL)"
    return f"max_by({row_expr}, if({is_included}, struct({quote_identifiers(LOG_ORDER)}), NULL))"


def _timestamp_literal(timestamp: datetime) -> str:
    if timestamp.tzinfo is None:
        raise ValueError(f"the moment {timestamp} needs a time zone")
    return literal(timestamp)
