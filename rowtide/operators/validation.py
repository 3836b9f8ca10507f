"""Validate change events and separate valid changes from those to quarantine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable, merge_rules_by_schema
from rowtide.functions import wire
from rowtide.functions.images import (
    ExpectedField,
    find_invalid_fields,
    passes_fast_validation,
)
from rowtide.functions.json_text import is_object, parse_members
from rowtide.functions.sql import array, case_when, is_in, let
from rowtide.operators.capture import filter_by_tables
from rowtide.operators.rows import ValidationResult, extend

# Snapshot read, insert, update and delete.
KNOWN_OPS = ("r", "c", "u", "d")

# Rejection reasons for a row image, most severe first.
_REJECTION_REASONS = ("missing_image", "bad_json", "bad_key", "bad_value")
_MISSING_IMAGE, _BAD_JSON, _BAD_KEY, _BAD_VALUE = map(
    str, range(len(_REJECTION_REASONS))
)

_UNLISTED_TABLE = SourceTable("", "", ())


def rejection_reason_expr(rules: Iterable[tuple[str, SourceTable]]) -> str:
    """Return a SQL expression for a change's rejection reason, which is null if the change is valid.

    Each rule pairs a condition with the table schema to validate against. If none matches, only the key is
    checked. The reason is the first that applies of ``unknown_op``, ``missing_image``, ``bad_json``,
    ``bad_key`` and ``bad_value``. Unknown fields and missing optional fields are allowed.
    """
    schema_rules = [*merge_rules_by_schema(rules), ("TRUE", _UNLISTED_TABLE)]
    fast_check = case_when(
        (condition, _fast_path_check(table)) for condition, table in schema_rules
    )
    invalid_fields = find_invalid_fields(
        "_fields",
        ((condition, _expected_fields(table)) for condition, table in schema_rules),
    )
    field_error_code = f"array_min(transform({invalid_fields}, _misfit -> if(_misfit.is_key, {_BAD_KEY}, {_BAD_VALUE})))"
    image_error_code = case_when(
        [
            ("_image IS NULL", _MISSING_IMAGE),
            (fast_check, "NULL"),
            (f"NOT {is_object('_image')}", _BAD_JSON),
        ],
        let("_fields", parse_members("_image"), field_error_code),
    )
    images = "if(op = 'u', array(before_image, after_image), array(if(op = 'd', before_image, after_image)))"
    reason = f"get({array(_REJECTION_REASONS)}, array_min(transform({images}, _image -> {image_error_code})))"
    return f"if({is_in('op', KNOWN_OPS)}, {reason}, 'unknown_op')"


def with_rejection_reason(
    changes: DataFrame, tables: Iterable[SourceTable]
) -> DataFrame:
    """Add a ``reason`` column, which is null for valid changes and ``no_envelope`` for unparseable messages."""
    reason = rejection_reason_expr((table.condition, table) for table in tables)
    if "is_envelope" in changes.columns:
        reason = f"if(is_envelope, {reason}, 'no_envelope')"
    return extend(changes, reason=reason)


def validate_changes(
    changes: DataFrame, tables: Iterable[SourceTable], *, strict: bool = False
) -> ValidationResult:
    """Split changes into valid rows and rejected rows with a ``reason``. If ``strict``, invalid rows fail the job."""
    return split_by_reason(with_rejection_reason(changes, tables), strict=strict)


def split_by_reason(changes: DataFrame, *, strict: bool = False) -> ValidationResult:
    """Split changes like ``validate_changes``, using their existing ``reason`` column.

    Materialize the input first if both outputs will be read.
    """
    valid_predicate = "reason IS NULL"
    if strict:
        valid_predicate = "if(reason IS NULL, TRUE, raise_error(concat('invalid change at seq ', seq, ': ', reason)))"
    return ValidationResult(
        changes.filter(valid_predicate).drop("reason"),
        changes.filter("reason IS NOT NULL"),
    )


def valid_changes(feed: DataFrame, *tables: SourceTable) -> DataFrame:
    """Return the valid changes for the given tables."""
    return (
        with_rejection_reason(filter_by_tables(feed, tables), tables)
        .filter("reason IS NULL")
        .drop("reason")
    )


def _key_forms(table: SourceTable) -> dict[str, wire.WireFormat]:
    """Return each key's wire format: a 64-bit integer unless the catalog declares a non-integer type."""
    declared_formats = {
        column.name: column.form
        for column in table.columns
        if not wire.is_integer(column.type_name)
    }
    return {key: declared_formats.get(key, wire.BIGINT) for key in table.keys}


def _fast_path_check(table: SourceTable) -> str:
    formats = {
        key: wire.BIGINT for key in table.keys if key not in table.column_names
    } | table.forms()
    for key in table.keys:
        if formats[key].json_type == wire.UNSIGNED_BIGINT_TYPE:
            formats[key] = wire.integer_format(0, 2**63 - 1)
    return passes_fast_validation(
        "_image",
        formats,
        required=[field.name for field in _expected_fields(table) if field.required],
    )


def _expected_fields(table: SourceTable) -> list[ExpectedField]:
    key_fields = [
        ExpectedField(name, wire_format, required=True, is_key=True)
        for name, wire_format in _key_forms(table).items()
    ]
    return key_fields + [
        ExpectedField(column.name, column.form, column.is_required)
        for column in table.columns
    ]
