"""Non-windowed joins between master and detail tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.functions.json_text import merge_objects
from rowtide.functions.sql import case_when, ident, quote_identifiers, literal
from rowtide.operators.changelog import AFTER, IS_AFTER, LOG_ORDER
from rowtide.operators.columns import build_conform_exprs
from rowtide.operators.master_detail import MasterDetail
from rowtide.operators.ordered import KeyedWindow, running_last
from rowtide.operators.rows import aggregate, select_columns, union
from rowtide.operators.skew import find_hot_keys, lookup_join, salted_join
from rowtide.operators.validation import valid_changes


def build_wide_rows(
    pair: MasterDetail,
    masters: DataFrame,
    details: DataFrame,
    target_schema: StructType,
) -> DataFrame:
    """Join each detail row to its master row, selecting the target columns present in either table.

    Detail columns take precedence on name conflicts. Details without a master are dropped.
    """
    master_columns = [
        name
        for name in masters.columns
        if name in target_schema.names and name not in pair.detail.column_names
    ]
    masters = select_columns(
        masters, *master_columns, **{pair.foreign_key: ident(pair.master_key)}
    )
    joined = lookup_join(
        details.filter(f"{ident(pair.foreign_key)} IS NOT NULL"),
        masters,
        [pair.foreign_key],
        "inner",
    )
    return select_columns(
        joined,
        **build_conform_exprs(
            joined,
            StructType(
                [field for field in target_schema if field.name in joined.columns]
            ),
        ),
    )


def drift(expected: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose stored row is ``missing``, ``extra`` or ``stale``, with ``stale_columns`` for stale rows."""
    columns = expected.columns
    joined = select_columns(
        expected, *keys, _expected=f"struct({quote_identifiers(columns)})"
    ).join(
        select_columns(stored, *keys, _stored=f"struct({quote_identifiers(columns)})"),
        list(keys),
        "full",
    )
    diff_exprs = (
        f"if(_expected.{ident(name)} <=> _stored.{ident(name)}, NULL, {literal(name)})"
        for name in columns
    )
    stale_columns = f"array_compact(array({', '.join(diff_exprs)}))"
    return select_columns(
        joined.filter("NOT _expected <=> _stored"),
        *keys,
        finding=case_when(
            [("_stored IS NULL", "'missing'"), ("_expected IS NULL", "'extra'")],
            "'stale'",
        ),
        stale_columns=f"if(_stored IS NULL OR _expected IS NULL, array(), {stale_columns})",
    )


def with_master_as_of(
    pair: MasterDetail,
    master_history: DataFrame,
    detail_images: DataFrame,
    master_columns: Sequence[str],
) -> DataFrame:
    """As-of join each detail after image to the version of its master at that log position.

    Adds ``_master``, a struct of ``_seq`` and ``master_columns`` that is null where the master did not exist.
    """
    version_expr = (
        f"if({IS_AFTER}, struct({quote_identifiers(['_seq', *master_columns])}), NULL)"
    )
    masters = select_columns(
        master_history,
        *LOG_ORDER,
        _key=ident(pair.master_key),
        _state=f"struct({version_expr} AS version)",
    )
    columns = [
        name for name in pair.detail.column_names if name in detail_images.columns
    ]
    details = select_columns(
        detail_images.filter(IS_AFTER),
        *LOG_ORDER,
        *columns,
        _key=ident(pair.foreign_key),
    )
    # A snapshot row at the same log position as a change sorts after it, so it does not count as earlier.
    window = KeyedWindow.of(
        union([details, masters]), ["_key"], LOG_ORDER, once_per=LOG_ORDER
    )
    timeline = window.earlier(_held=running_last("_state")).rows
    return select_columns(
        timeline.filter("_state IS NULL"), "_seq", *columns, _master="_held.version"
    )


def overlay_on_latest_master(pair: MasterDetail, feed: DataFrame) -> DataFrame:
    """Merge each valid detail after image over its master's latest after image, returning ``seq`` and ``image``.

    Hot keys are estimated from the join keys alone, before validation, to avoid materializing any images.
    """

    def select_after_images(changes: DataFrame) -> DataFrame:
        return select_columns(
            pair.split(changes).filter(f"sub_seq = {AFTER}"), "seq", "join_key", "image"
        )

    masters = aggregate(
        select_after_images(valid_changes(feed, pair.master)),
        ["join_key"],
        master_image="max_by(image, seq)",
    )
    details = select_after_images(valid_changes(feed, pair.detail)).dropDuplicates(
        ["seq"]
    )
    detail_keys = select_columns(
        feed.filter(pair.detail.condition),
        join_key=f"json_tuple(after_image, {literal(pair.foreign_key)})",
    )
    joined = salted_join(
        details,
        masters,
        ["join_key"],
        "inner",
        find_hot_keys(detail_keys, ["join_key"]),
    )
    return select_columns(joined, "seq", image=merge_objects("master_image", "image"))


def nest_details(
    pair: MasterDetail,
    masters: DataFrame,
    details: DataFrame,
    output_column: str,
    fields: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add to each master an array of its details' ``fields``, sorted by ``order`` with nulls last.

    Arrays are never truncated, so the largest must fit in a single row.
    """
    sort_key = ", ".join(
        f"{ident(column)} IS NULL, {ident(column)}" for column in order
    )
    sortable_entry = f"struct(struct({sort_key}) AS sort_key, struct({quote_identifiers(fields)}) AS entry)"
    entries_expr = f"sort_array(collect_list({sortable_entry})).entry"
    detail_arrays = aggregate(
        details.filter(f"{ident(pair.foreign_key)} IS NOT NULL"),
        [pair.foreign_key],
        _entries=entries_expr,
    )
    detail_arrays = select_columns(
        detail_arrays, "_entries", **{pair.master_key: ident(pair.foreign_key)}
    )
    return select_columns(
        masters.join(detail_arrays, pair.master_key, "left"),
        *masters.columns,
        **{output_column: "coalesce(_entries, array())"},
    )
