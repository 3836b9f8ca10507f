"""Batch and streaming filters for a server's change feed.

A *feed* has one row per event: ``seq``, ``db_name``, ``table_name``, ``op``, ``before_image``,
``after_image``, ``ddl``, ``committed_at`` and ``arrived_at``. ``seq`` is the log position, and rows with
the same ``seq`` are duplicates. A *change* is an event with an operation and a table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.functions.sql import any_of, is_in, literal

SKIP_DELETES = ("d",)


def filter_events(feed: DataFrame, condition: str) -> DataFrame:
    """Filter events by a condition. Unparseable messages are kept so they can be quarantined downstream."""
    return feed.filter(
        f"NOT is_envelope OR ({condition})"
        if "is_envelope" in feed.columns
        else condition
    )


def row_changes(feed: DataFrame) -> DataFrame:
    """Return the feed's row-level changes, excluding schema change events."""
    return filter_events(feed, "op IS NOT NULL AND table_name IS NOT NULL")


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate events by log position."""
    return feed.dropDuplicates(["seq"])


def skip_operations(
    feed: DataFrame, skipped_ops: Collection[str] = SKIP_DELETES
) -> DataFrame:
    """Return the changes whose operation code is not in ``skipped_ops``."""
    return filter_events(row_changes(feed), f"NOT {is_in('op', skipped_ops)}")


def filter_by_tables(feed: DataFrame, tables: Iterable[SourceTable]) -> DataFrame:
    """Return the changes for the given tables."""
    return filter_events(
        feed, f"op IS NOT NULL AND {any_of(table.condition for table in tables)}"
    )


def capture(
    feed: DataFrame,
    database: str,
    patterns: Sequence[str] | None = None,
    skipped_ops: Collection[str] = SKIP_DELETES,
) -> DataFrame:
    """Return one database's changes whose ``db.table`` fully matches a pattern. Defaults to all tables."""
    return filter_events(
        skip_operations(feed, skipped_ops), is_captured(database, patterns)
    )


def is_captured(database: str, patterns: Sequence[str] | None = None) -> str:
    """Build a predicate for events in the database whose ``db.table`` matches one of ``patterns``, if given."""
    in_database = f"db_name = {literal(database)}"
    qualified_name = "concat(db_name, '.', table_name)"
    if patterns is None:
        return in_database
    return f"{in_database} AND {any_of(matches_fully(qualified_name, pattern) for pattern in patterns)}"


def schema_changes(feed: DataFrame, database: str) -> DataFrame:
    """Return one database's DDL events. ``table_name`` is null for database-level statements."""
    return feed.filter(f"db_name = {literal(database)} AND ddl IS NOT NULL")


def matches_fully(text: str, pattern: str) -> str:
    """Build a predicate that tests whether a regular expression matches the entire string."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"
