"""Convert changes to row images, and row images to typed rows.

A *changelog* has one row per image, ordered by ``seq`` and then ``sub_seq``. In a *typed changelog* the
image's fields are columns, and metadata columns are prefixed with ``_`` to avoid name collisions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.catalog import SourceTable
from rowtide.functions.images import (
    WireFormats,
    parsed,
    leading_fields_match,
    drop_invalid_fields,
)
from rowtide.functions.json_encode import json_object
from rowtide.functions.sql import case_when, ident, is_in
from rowtide.functions.wire import format_for_lake_type, is_integer
from rowtide.operators.columns import normalize_temporals
from rowtide.operators.rows import extend, select_columns, unpack, update
from rowtide.operators.validation import KNOWN_OPS

# Values of ``sub_seq``. A snapshot row sorts after any change at the same log position.
BEFORE, AFTER, SNAPSHOT = 0, 1, 2

IS_BEFORE = f"_sub_seq = {BEFORE}"
IS_AFTER = f"_sub_seq != {BEFORE}"
IS_SNAPSHOT = f"_sub_seq = {SNAPSHOT}"
LOG_ORDER = ("_seq", "_sub_seq")


def to_changelog(changes: DataFrame, omit_before: str = "FALSE") -> DataFrame:
    """Explode each change into its row images, with ``sub_seq``, ``row_kind`` and ``image`` columns.

    Reads and inserts emit an ``INSERT``, deletes a ``DELETE``, and updates an ``UPDATE_BEFORE`` and an
    ``UPDATE_AFTER``. Updates matching ``omit_before`` emit only the latter. Other operations are dropped.
    """

    def build_image_struct(sub_seq: int, row_kind: str) -> str:
        image_column = "before_image" if sub_seq == BEFORE else "after_image"
        return f"struct({sub_seq} AS sub_seq, '{row_kind}' AS row_kind, {image_column} AS image)"

    images_expr = case_when(
        [
            (
                f"op = 'u' AND {omit_before}",
                f"array({build_image_struct(AFTER, 'UPDATE_AFTER')})",
            ),
            (
                "op = 'u'",
                f"array({build_image_struct(BEFORE, 'UPDATE_BEFORE')}, {build_image_struct(AFTER, 'UPDATE_AFTER')})",
            ),
            ("op IN ('r', 'c')", f"array({build_image_struct(AFTER, 'INSERT')})"),
            ("op = 'd'", f"array({build_image_struct(BEFORE, 'DELETE')})"),
        ]
    )
    return changes.selectExpr(
        "* EXCEPT (before_image, after_image)", f"inline({images_expr})"
    )


def find_unknown_operations(changes: DataFrame) -> DataFrame:
    """Return the changes that ``to_changelog`` cannot map to a row kind, with a ``reason`` column."""
    return extend(
        changes.filter(f"NOT {is_in('op', KNOWN_OPS)}"), reason="'unknown_op'"
    )


def to_typed_changelog(
    valid_df: DataFrame, table: SourceTable, columns: Iterable[str] | None = None
) -> DataFrame:
    """Decode the images of one table's valid changes to lake types. Only the requested columns are parsed."""
    wire_formats = table.forms(columns)
    return decode(
        _parse_images(
            to_changelog(valid_df.filter(table.condition)), "_image", wire_formats
        ),
        wire_formats,
    )


def to_upsert_changelog(
    valid_df: DataFrame,
    table: SourceTable,
    columns: Iterable[str] | None = None,
    extra_keys: Collection[str] = (),
) -> DataFrame:
    """Like ``to_typed_changelog``, for callers that need only the latest image per key and ``extra_keys``.

    If an update leaves those columns unchanged, its after image supersedes its before image. When a cheap
    check of the raw text confirms this, the before image is omitted, which saves nearly half of the parsing.
    """
    key_columns = {*table.keys, *extra_keys}
    leading_columns = table.columns[
        : max(
            position
            for position, name in enumerate(table.column_names, 1)
            if name in key_columns
        )
    ]
    omit_before = "FALSE"
    if all(is_integer(column.type_name) for column in leading_columns):
        omit_before = leading_fields_match(
            "before_image", "after_image", [column.name for column in leading_columns]
        )
    wire_formats = table.forms(columns)
    return decode(
        _parse_images(
            to_changelog(valid_df.filter(table.condition), omit_before),
            "_image",
            wire_formats,
        ),
        wire_formats,
    )


def conform_images(changelog: DataFrame, wire_formats: WireFormats) -> DataFrame:
    """Parse images with a schema they were not validated against. Incompatible values become null."""
    return decode(
        _parse_images(
            changelog, drop_invalid_fields("_image", wire_formats), wire_formats
        ),
        wire_formats,
    )


def conform_to_target(changelog: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform images to an existing table's schema. Extra fields are dropped and missing fields become null."""
    return conform_images(
        changelog,
        {field.name: format_for_lake_type(field.dataType) for field in target_schema},
    )


def decode(df: DataFrame, wire_formats: WireFormats) -> DataFrame:
    """Convert columns from their wire formats to their lake types."""
    return update(
        df,
        **{
            name: wire_format.decode(ident(name))
            for name, wire_format in wire_formats.items()
        },
    )


def deduplicate_images(typed_changelog: DataFrame) -> DataFrame:
    """Deduplicate row images by ``_seq`` and ``_sub_seq``."""
    return typed_changelog.dropDuplicates(list(LOG_ORDER))


def to_iso_changelog(valid_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return one table's changelog, with exactly the catalog's columns in each image and ISO dates and times."""
    wire_formats = table.forms()
    df = _parse_images(
        to_changelog(valid_df.filter(table.condition)), "_image", wire_formats
    )
    df = normalize_temporals(
        df,
        {
            name: wire_format.logical_type
            for name, wire_format in wire_formats.items()
            if wire_format.logical_type
        },
    )
    image_expr = json_object(StructType([df.schema[name] for name in wire_formats]))
    return select_columns(
        df,
        seq="_seq",
        sub_seq="_sub_seq",
        table_name="_table_name",
        row_kind="_row_kind",
        image=image_expr,
    )


def _parse_images(
    changelog: DataFrame, image_expr: str, wire_formats: WireFormats
) -> DataFrame:
    return unpack(
        changelog.toDF(*(f"_{name}" for name in changelog.columns)),
        parsed(image_expr, wire_formats),
    )
