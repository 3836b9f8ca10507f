"""Schema-driven transformations of a table's date, decimal, binary and JSON columns.

Each is a single projection that works on batch and streaming DataFrames. Nested fields use dotted paths.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowtide.functions import temporal
from rowtide.functions.binary import base64_text, decimal_to_bytes, decimal_text
from rowtide.functions.json_encode import to_epoch_number, json_object
from rowtide.functions.nested import RewriteRule, field_paths, rewrite
from rowtide.functions.sql import case_when, ident, literal
from rowtide.functions.wire import WIDE_PRECISION, WIDE_SCALE
from rowtide.operators.rows import ValidationResult, extend, select_columns, update

# The epoch-encoded logical types of a change feed, mapped to their storage type and ISO formatter.
# Sub-millisecond precision is truncated toward zero.
LOGICAL_TYPES = {
    "Date": (IntegerType(), temporal.iso_date),
    "Timestamp": (LongType(), temporal.iso_instant),
    "MicroTimestamp": (
        LongType(),
        lambda micros: temporal.iso_instant(f"({micros} div 1000)"),
    ),
    "NanoTimestamp": (
        LongType(),
        lambda nanos: temporal.iso_instant(f"({nanos} div 1000000)"),
    ),
    "MicroTime": (
        LongType(),
        lambda micros: temporal.iso_clock(f"({micros} div 1000)"),
    ),
    "NanoTime": (
        LongType(),
        lambda nanos: temporal.iso_clock(f"({nanos} div 1000000)"),
    ),
}

DECIMAL_FORMATS = {
    "text": decimal_text,
    "base64": lambda decimal: base64_text(decimal_to_bytes(decimal)),
}


def normalize_temporals(df: DataFrame, logical_types: Mapping[str, str]) -> DataFrame:
    """Convert epoch-encoded fields to ISO strings. ``logical_types`` maps paths to keys of ``LOGICAL_TYPES``."""
    if unknown := set(logical_types.values()) - set(LOGICAL_TYPES):
        raise ValueError(f"unknown logical type {', '.join(sorted(unknown))}")

    def convert_to_iso(value: str, data_type: DataType, path: str) -> str | None:
        if path not in logical_types or isinstance(data_type, ArrayType | MapType):
            return None
        storage_type, formatter = LOGICAL_TYPES[logical_types[path]]
        if data_type != storage_type:
            raise TypeError(
                f"{path} is stored as {data_type.simpleString()}, "
                f"but a {logical_types[path]} needs {storage_type.simpleString()}"
            )
        return formatter(value)

    return _rewrite_fields(df, convert_to_iso, named=logical_types)


def epoch_temporals(df: DataFrame, times_of_day: Collection[str] = ()) -> DataFrame:
    """Convert all dates to epoch days and timestamps to epoch milliseconds, treating ``TIMESTAMP_NTZ`` as UTC.

    The timestamps listed in ``times_of_day`` become milliseconds since midnight instead.
    """

    def convert_to_epoch(value: str, data_type: DataType, path: str) -> str | None:
        epoch_expr = to_epoch_number(value, data_type)
        return (
            f"int(pmod({epoch_expr}, {temporal.MILLIS_PER_DAY}))"
            if epoch_expr and path in times_of_day
            else epoch_expr
        )

    return _rewrite_fields(df, convert_to_epoch, named=times_of_day)


def server_time_to_utc(
    df: DataFrame, server_zone: str, paths: Collection[str] | None = None
) -> DataFrame:
    """Convert all ``TIMESTAMP_NTZ`` fields, or only those in ``paths``, from the server time zone to UTC.

    Time-zone-aware timestamps are unchanged. An ambiguous or nonexistent local time (for example, around
    a DST change) uses the offset in effect before the transition.
    """

    def convert_to_utc(value: str, data_type: DataType, path: str) -> str | None:
        if not isinstance(data_type, TimestampNTZType) or (
            paths is not None and path not in paths
        ):
            return None
        return temporal.wall_clock_as_utc(
            f"convert_timezone({literal(server_zone)}, 'UTC', {value})"
        )

    return _rewrite_fields(df, convert_to_utc, named=paths or ())


def encode_for_transport(
    df: DataFrame,
    decimal_format: str = "text",
    format_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Encode binary fields as base64, and decimals as exact ``text`` or as ``base64`` of their bytes.

    ``format_overrides`` takes precedence over ``decimal_format`` for individual fields.
    """
    format_overrides = format_overrides or {}
    if unknown := {decimal_format, *format_overrides.values()} - set(DECIMAL_FORMATS):
        raise ValueError(f"unknown decimal format {', '.join(sorted(unknown))}")

    def encode_field(value: str, data_type: DataType, path: str) -> str | None:
        if isinstance(data_type, DecimalType):
            return DECIMAL_FORMATS[format_overrides.get(path, decimal_format)](value)
        return base64_text(value) if isinstance(data_type, BinaryType) else None

    return _rewrite_fields(df, encode_field, named=format_overrides)


def widen_decimals(df: DataFrame) -> DataFrame:
    """Cast decimals to the mirror's common wide type, so they still fit if a source column is widened later.

    Decimals that do not fit that type, including unsigned 64-bit integers, keep their original type.
    """

    def widen_field(value: str, data_type: DataType, path: str) -> str | None:
        if not isinstance(data_type, DecimalType):
            return None
        fits = (
            data_type.scale <= WIDE_SCALE
            and data_type.precision - data_type.scale <= WIDE_PRECISION - WIDE_SCALE
        )
        return (
            f"cast({value} AS decimal({WIDE_PRECISION}, {WIDE_SCALE}))"
            if fits
            else None
        )

    return _rewrite_fields(df, widen_field)


def build_conform_exprs(df: DataFrame, target_schema: StructType) -> dict[str, str]:
    """Build expressions that cast typed rows to the target schema, filling missing columns with null."""
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}

    def conform_column(field: StructField) -> str:
        target_type = field.dataType.simpleString()
        if source_types.get(field.name) == target_type:
            return ident(field.name)
        return f"cast({ident(field.name) if field.name in source_types else 'NULL'} AS {target_type})"

    return {field.name: conform_column(field) for field in target_schema}


def fill_defaults(
    df: DataFrame,
    defaults: Mapping[str, object],
    required: Collection[str] = (),
    *,
    strict: bool = False,
) -> ValidationResult:
    """Replace nulls with defaults, and reject the rows in which a required field is still null.

    Fields inside a null struct are skipped. Rejected rows are unchanged except for an added
    ``missing_column``, which names the first missing field. If ``strict``, such a row fails the job.
    """

    def apply_default(value: str, data_type: DataType, path: str) -> str | None:
        if path not in defaults or isinstance(data_type, ArrayType | MapType):
            return None
        # Unlike coalesce, this keeps the field nullable, which Arrow requires inside a null struct.
        return f"if({value} IS NULL, cast({literal(defaults[path])} AS {data_type.simpleString()}), {value})"

    required_without_default = {path for path in required if defaults.get(path) is None}
    null_checks = [
        check
        for field in df.schema
        for check in _iter_null_conditions(
            ident(field.name), field.dataType, field.name
        )
    ]
    first_missing = case_when(
        (
            (condition, literal(path))
            for path, condition in null_checks
            if path in required_without_default
        ),
        "string(NULL)",
    )
    is_valid = f"({first_missing}) IS NULL"
    if strict:
        is_valid = f"if({is_valid}, TRUE, raise_error(concat('required column ', {first_missing}, ' is null')))"
    return ValidationResult(
        _rewrite_fields(
            df.filter(is_valid), apply_default, named=[*defaults, *required]
        ),
        extend(df, missing_column=first_missing).filter("missing_column IS NOT NULL"),
    )


def entries_to_maps(df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Convert arrays of (key, value) structs to maps, keeping the first entry for each key.

    Null entries and entries with a null key are dropped.
    """

    def convert_to_map(value: str, data_type: DataType, path: str) -> str | None:
        if path not in paths:
            return None
        key = ident(data_type.elementType.names[0])
        is_first = f"array_position({value}.{key}, _entry.{key}) = _index + 1"
        return f"map_from_entries(filter({value}, (_entry, _index) -> {is_first}))"

    return _rewrite_fields(df, convert_to_map, named=paths)


def rows_to_json(df: DataFrame, keep_columns: Iterable[str] = ()) -> DataFrame:
    """Return ``keep_columns`` and an ``image`` column with the whole row as compact JSON in wire format."""
    return select_columns(df, *keep_columns, image=json_object(df.schema))


def _rewrite_fields(
    df: DataFrame, rule: RewriteRule, named: Iterable[str] = ()
) -> DataFrame:
    if unknown := set(named) - set(field_paths(df.schema)):
        raise LookupError(f"no such column: {', '.join(sorted(unknown))}")
    return update(
        df,
        **{
            field.name: rewrite(ident(field.name), field.dataType, field.name, rule)
            for field in df.schema
        },
    )


def _iter_null_conditions(
    value: str, data_type: DataType, path: str
) -> Iterator[tuple[str, str]]:
    """Yield the path and null-check predicate for a field and each of its nested fields."""
    yield path, f"{value} IS NULL"
    if isinstance(data_type, StructType):
        for field in data_type:
            for nested_path, condition in _iter_null_conditions(
                f"{value}.{ident(field.name)}", field.dataType, f"{path}.{field.name}"
            ):
                yield nested_path, f"{value} IS NOT NULL AND {condition}"
    elif isinstance(data_type, ArrayType | MapType):
        is_map = isinstance(data_type, MapType)
        items, item_type = (
            (f"map_values({value})", data_type.valueType)
            if is_map
            else (value, data_type.elementType)
        )
        for nested_path, condition in _iter_null_conditions("_item", item_type, path):
            if nested_path != path:
                yield nested_path, f"exists({items}, _item -> {condition})"
