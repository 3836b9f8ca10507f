"""Serialize typed values as compact JSON in the change log's wire format."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rowtide.functions.binary import base64_text, decimal_text
from rowtide.functions.json_text import quoted
from rowtide.functions.sql import ident, literal
from rowtide.functions.temporal import wall_clock_as_utc


def to_epoch_number(value: str, data_type: DataType) -> str | None:
    """Convert a date to epoch days or a timestamp to floored epoch milliseconds. Return None for other types."""
    match data_type:
        case DateType():
            return f"unix_date({value})"
        case TimestampType():
            return f"unix_millis({value})"
        case TimestampNTZType():
            return f"unix_millis({wall_clock_as_utc(value)})"
    return None


def json_object(
    schema: StructType, prefix: str = "", verbatim: Collection[str] = ()
) -> str:
    """Serialize columns (or struct fields, if ``prefix`` is given) as a JSON object with explicit nulls.

    Avoids ``to_json``, which uses scientific notation for small decimals and converts all map keys to strings.
    Columns in ``verbatim`` already contain JSON and are embedded as is.
    """
    parts = ["'{'"]
    for index, field in enumerate(schema):
        parts.append(
            literal(
                ("," if index else "")
                + json.dumps(field.name, ensure_ascii=False)
                + ":"
            )
        )
        value = prefix + ident(field.name)
        parts.append(
            f"coalesce({value}, 'null')"
            if field.name in verbatim
            else json_value(value, field.dataType)
        )
    return f"concat({', '.join(parts)}, '}}')"


def json_value(value: str, data_type: DataType) -> str:
    """Serialize a value as JSON. Raises ``TypeError`` for unsupported types, such as intervals."""
    return f"coalesce({_encode_non_null(value, data_type)}, 'null')"


def _encode_non_null(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | CharType() | VarcharType():
            return quoted(value)
        case IntegralType() | BooleanType() | NullType():
            return f"string({value})"
        case FloatType() | DoubleType():
            # JSON numbers cannot represent NaN or infinity, so encode those as strings.
            return f"if(abs({value}) < double('inf'), string({value}), concat('\"', string({value}), '\"'))"
        case DecimalType():
            return decimal_text(value)
        case BinaryType():
            return f"concat('\"', {base64_text(value)}, '\"')"
        case DateType() | TimestampType() | TimestampNTZType():
            return f"string({to_epoch_number(value, data_type)})"
        case StructType():
            return f"if({value} IS NULL, NULL, {json_object(data_type, value + '.')})"
        case ArrayType():
            return _encode_collection(
                "[", value, json_value("_item", data_type.elementType), "]"
            )
        case MapType():
            key_json = json_value("_item.key", data_type.keyType)
            value_json = json_value("_item.value", data_type.valueType)
            if isinstance(data_type.keyType, StringType):
                return _encode_collection(
                    "{",
                    f"map_entries({value})",
                    f"concat({key_json}, ':', {value_json})",
                    "}",
                )
            return _encode_collection(
                "[",
                f"map_entries({value})",
                f"concat('[', {key_json}, ',', {value_json}, ']')",
                "]",
            )
    raise TypeError(
        f"{value} has type {data_type.simpleString()}, which has no JSON form"
    )


def _encode_collection(prefix: str, items: str, item_json: str, suffix: str) -> str:
    return f"concat('{prefix}', array_join(transform({items}, _item -> {item_json}), ','), '{suffix}')"
