"""Map source column types to their wire formats in JSON row images and to their target lake types."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions import temporal
from rowtide.functions.binary import base64_text, decimal_text
from rowtide.functions.json_encode import to_epoch_number
from rowtide.functions.json_text import SCALAR, STRING, string_value
from rowtide.functions.sql import let, literal, struct

WIDE_PRECISION, WIDE_SCALE = 38, 20
UNSIGNED_BIGINT_TYPE = "decimal(20,0)"

# Source type names by family, with the width of each integer type in bits.
_INTEGER_BITS = {
    "TINYINT": 8,
    "SMALLINT": 16,
    "MEDIUMINT": 24,
    "INT": 32,
    "INTEGER": 32,
    "BIGINT": 64,
}
_DECIMAL_TYPE_NAMES = {"DECIMAL", "NUMERIC", "MONEY", "SMALLMONEY"}
_BINARY_TYPE_NAMES = {"BINARY", "VARBINARY", "IMAGE"}
_TEXT_TYPE_SUFFIXES = ("CHAR", "TEXT", "CLOB", "UNIQUEIDENTIFIER")


@dataclass(frozen=True)
class WireFormat:
    """The JSON serialisation format of a column type."""

    json_type: str
    """The Spark type that ``from_json`` parses the value as."""
    usual: str
    """Fast-path regex that matches most valid values and never matches an invalid one."""
    fits: Callable[[str], str]
    """Builds the exact predicate for whether a non-null raw JSON value converts losslessly."""
    decode: Callable[[str], str] = str
    """Converts the parsed value to its lake type."""
    decoded_type: str | None = None
    """The result type of ``decode``, if different from ``json_type``."""
    encode: Callable[[str], str] = str
    """For temporal types, converts epoch days or milliseconds to the wire value."""
    logical_type: str | None = None
    """For epoch-encoded types, the logical type that defines the value's meaning and unit."""
    is_number_text: bool = False
    """Whether the JSON number is read as a string because no Spark numeric type can represent it."""
    is_clock: bool = False
    """Whether the lake value is an ISO time-of-day string."""

    @property
    def lake_type(self) -> str:
        return self.decoded_type or self.json_type


def integer_format(low: int, high: int) -> WireFormat:
    """Build the wire format for JSON integers from ``low`` to ``high``, inclusive."""
    pattern = (
        _max_value_pattern(high)
        + ("|0" if low <= 0 else "")
        + (f"|-(?:{_max_value_pattern(-low)})" if low < 0 else "")
    )
    json_type = (
        "int" if high < 2**31 else "bigint" if high < 2**63 else UNSIGNED_BIGINT_TYPE
    )

    def is_valid(token: str) -> str:
        number = f"try_cast({token} AS {UNSIGNED_BIGINT_TYPE})"
        return (
            f"{token} RLIKE '^-?[0-9]+$' AND {number} >= {low} AND {number} <= {high}"
        )

    return WireFormat(json_type, pattern, is_valid)


def _max_digits_pattern(n_digits: int) -> str:
    """Match positive integers of up to ``n_digits`` digits. In Java, lookbehind is faster than a bounded quantifier."""
    return rf"[1-9]\d*(?<!\d{{{n_digits + 1}}})"


def _max_value_pattern(limit: int) -> str:
    """Match positive integers shorter than ``limit``, or of equal length with a smaller two-digit prefix."""
    digits = str(limit)
    alternatives = [_max_digits_pattern(len(digits) - 1)]
    for pos in (0, 1):
        min_digit = 1 - pos
        max_digit = int(digits[pos]) - 1
        if min_digit <= max_digit:
            alternatives.append(
                rf"{digits[:pos]}[{min_digit}-{max_digit}]\d{{{len(digits) - pos - 1}}}"
            )
    return "|".join(alternatives)


def decimal_format(precision: int, scale: int) -> WireFormat:
    """Build the wire format for JSON numbers, in any notation, that the decimal type represents exactly."""
    json_type = f"decimal({precision},{scale})"
    integer_pattern = (
        f"0|{_max_digits_pattern(precision - scale)}" if precision > scale else "0"
    )
    pattern = f"-?+(?:{integer_pattern})" + (
        rf"(?:\.\d{{1,{scale}}}+)?+" if scale else ""
    )
    if precision > WIDE_PRECISION:
        return _oversized_decimal_format(precision - scale, scale, pattern)

    def extract_digits(number: str) -> str:
        return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[-.]', ''))"

    def is_valid(token: str) -> str:
        return f"{extract_digits(token)} = {extract_digits(decimal_text(f'try_cast({token} AS {json_type})'))}"

    return WireFormat(json_type, pattern, is_valid)


def _oversized_decimal_format(
    n_integer_digits: int, scale: int, pattern: str
) -> WireFormat:
    """Build the wire format for decimals beyond Spark's precision, stored as fixed-point strings at full scale."""

    def bind_digits(number: str, body: str) -> str:
        """Bind ``_n.digits`` (significant digits) and ``_n.point`` (decimal point offset from their start)."""
        mantissa = f"regexp_replace({number}, '[eE].*|-', '')"
        exponent = f"try_cast(if({number} RLIKE '[eE]', regexp_replace({number}, '.*[eE]', ''), '0') AS int)"
        unscaled = f"trim(LEADING '0' FROM replace({mantissa}, '.', ''))"
        n_fraction_digits = f"length(regexp_extract({mantissa}, '[.](.*)', 1))"
        point_offset = f"bigint({exponent}) + length({unscaled}) - {n_fraction_digits}"
        return let(
            "_n",
            struct(
                {"digits": f"trim(TRAILING '0' FROM {unscaled})", "point": point_offset}
            ),
            body,
        )

    def is_valid(token: str) -> str:
        in_bounds = f"_n.digits = '' OR (_n.point <= {n_integer_digits} AND length(_n.digits) - _n.point <= {scale})"
        return f"{token} RLIKE '^-?[0-9]' AND {bind_digits(token, in_bounds)}"

    def decode(number: str) -> str:
        leading_zeros = f"repeat('0', int({n_integer_digits + 1} - if(_n.digits = '', 0, _n.point)))"
        padded_digits = f"rpad(concat({leading_zeros}, _n.digits), {n_integer_digits + 1 + scale}, '0')"
        unsigned = f"regexp_replace({padded_digits}, '^0*(.+)(.{{{scale}}})$', '$1{'.$2' if scale else ''}')"
        return bind_digits(
            number,
            f"concat(if(startswith({number}, '-') AND _n.digits != '', '-', ''), {unsigned})",
        )

    return WireFormat("string", pattern, is_valid, decode, is_number_text=True)


def _float_format(json_type: str) -> WireFormat:
    pattern = r"-?+(?:0|[1-9]\d{0,20}+)(?:\.\d{1,40}+)?+(?:[eE](?:-\d{1,3}+|\+?+[01]?[0-7]))?+"
    return WireFormat(
        json_type,
        pattern,
        lambda token: f"abs(try_cast({token} AS {json_type})) < double('inf')",
    )


def _string_matches(token: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"{string_value(token)} RLIKE {anchored_pattern}"


_BASE64 = "(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?+"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_MILLIS_TIME_PATTERN = rf"{_TIME_PATTERN}(?:\.\d{{1,3}}+)?+Z"
_NON_LEAP_MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|30))(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)|(?:0[13578]|1[02])-31"
)


def _iso_format(
    lake_type: str, suffix_pattern: str, encode: Callable[[str], str]
) -> WireFormat:
    """Build the wire format for a valid ISO date in years 1 to 9999, followed by ``suffix_pattern``."""
    sql_type = "timestamp_ltz" if lake_type == "timestamp" else lake_type

    def is_valid(token: str) -> str:
        matches_format = _string_matches(
            token, r"(?!0000)\d{4}-\d\d-\d\d" + suffix_pattern
        )
        return f"{matches_format} AND try_cast({string_value(token)} AS {sql_type}) IS NOT NULL"

    pattern = rf'"[1-9]\d{{3}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN}){suffix_pattern}"'
    return WireFormat(
        "string",
        pattern,
        is_valid,
        lambda text: f"cast({text} AS {sql_type})",
        lake_type,
        encode,
    )


def _timestamp_format(logical_type: str, ticks_per_milli: int) -> WireFormat:
    """Build the wire format for epoch timestamps in years 1 to 9999, truncated toward zero to milliseconds."""
    low = temporal.FIRST_MILLI * ticks_per_milli
    high = (temporal.LAST_MILLI + 1) * ticks_per_milli - 1
    return replace(
        integer_format(max(low, -(2**63)), min(high, 2**63 - 1)),
        decode=lambda ticks: f"timestamp_millis({ticks} div {ticks_per_milli})",
        decoded_type="timestamp",
        encode=lambda millis: f"({millis} * {ticks_per_milli})",
        logical_type=logical_type,
    )


def _time_of_day_format(logical_type: str, ticks_per_milli: int) -> WireFormat:
    """Build the wire format for time since midnight, truncated toward zero to milliseconds, modulo 24 hours."""
    return replace(
        BIGINT,
        decode=lambda ticks: temporal.iso_clock(f"{ticks} div {ticks_per_milli}"),
        decoded_type="string",
        encode=lambda millis: f"({millis} * {ticks_per_milli})",
        logical_type=logical_type,
        is_clock=True,
    )


BIGINT = integer_format(-(2**63), 2**63 - 1)
TEXT = WireFormat("string", STRING, lambda token: f"startswith({token}, '\"')")
TEXT_FALLBACK = WireFormat("string", SCALAR, lambda token: "TRUE")
BINARY = WireFormat(
    "binary", f'"{_BASE64}"', lambda token: _string_matches(token, _BASE64)
)
YEAR = replace(
    integer_format(1, 9999),
    decode=lambda year: f"string({year})",
    decoded_type="string",
)
DATE = replace(
    integer_format(temporal.FIRST_DAY, temporal.LAST_DAY),
    decode=lambda days: f"date_from_unix_date({days})",
    decoded_type="date",
    logical_type="Date",
)
DATETIME = _timestamp_format("Timestamp", 1)
TIME = _time_of_day_format("MicroTime", 1000)
TIMESTAMP = _iso_format(
    "timestamp", rf"T{_TIME_PATTERN}(?:\.\d{{1,6}}+0{{0,3}}+)?+Z", temporal.iso_instant
)

# Supported ``logical_type`` values. Each overrides the default wire format of the column's declared type.
LOGICAL_TYPE_FORMATS = {
    "Date": DATE,
    "IsoDate": _iso_format("date", "", temporal.iso_date),
    "MicroTime": TIME,
    "NanoTime": _time_of_day_format("NanoTime", 1_000_000),
    "IsoTime": WireFormat(
        "string",
        f'"{_UTC_MILLIS_TIME_PATTERN}"',
        lambda token: _string_matches(token, _UTC_MILLIS_TIME_PATTERN),
        decode=lambda text: f"regexp_replace({text}, '[.]0+Z|([.][0-9]*[1-9])0*Z', '$1Z')",
        encode=temporal.iso_clock,
        is_clock=True,
    ),
    "Timestamp": DATETIME,
    "MicroTimestamp": _timestamp_format("MicroTimestamp", 1000),
    "NanoTimestamp": _timestamp_format("NanoTimestamp", 1_000_000),
    "IsoTimestamp": _iso_format(
        "timestamp", f"T{_UTC_MILLIS_TIME_PATTERN}", temporal.iso_instant
    ),
}

_FORMATS_BY_TYPE_NAME = {
    "FLOAT": _float_format("float"),
    "DOUBLE": _float_format("double"),
    "BOOLEAN": WireFormat(
        "boolean", "true|false", lambda token: f"{token} IN ('true', 'false')"
    ),
    "YEAR": YEAR,
    "DATE": DATE,
    "DATETIME": DATETIME,
    "TIME": TIME,
    "TIMESTAMP": TIMESTAMP,
}


def _split_type_name(type_name: str | None) -> list[str]:
    return re.findall(r"[A-Z_]+", (type_name or "").upper()) or [""]


def is_integer(type_name: str | None) -> bool:
    return _split_type_name(type_name)[0] in _INTEGER_BITS


def format_for_source_type(
    type_name: str | None, size: int | None = None, scale: int | None = None
) -> WireFormat:
    """Return the wire format for a source type such as ``INT UNSIGNED``. Unknown types fall back to strings."""
    name, *modifiers = _split_type_name(type_name)
    if name in _INTEGER_BITS:
        span = 2 ** _INTEGER_BITS[name]
        return (
            integer_format(0, span - 1)
            if "UNSIGNED" in modifiers
            else integer_format(-span // 2, span // 2 - 1)
        )
    if name in _DECIMAL_TYPE_NAMES:
        if not size or scale is None:
            return decimal_format(WIDE_PRECISION, WIDE_SCALE)
        return decimal_format(size, min(scale, size))
    if name in _BINARY_TYPE_NAMES:
        return BINARY
    if name.endswith(_TEXT_TYPE_SUFFIXES):
        return TEXT
    return _FORMATS_BY_TYPE_NAME.get(name, TEXT_FALLBACK)


def format_for_lake_type(data_type: DataType) -> WireFormat:
    """Return the wire format for a column of an existing lake table. Timestamps are read as epoch milliseconds."""
    match data_type:
        case StringType():
            return TEXT
        case DecimalType():
            return decimal_format(data_type.precision, data_type.scale)
        case IntegralType():
            return replace(
                format_for_source_type(data_type.simpleString()),
                json_type=data_type.simpleString(),
            )
        case TimestampType():
            return DATETIME
        case TimestampNTZType():
            epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            return replace(
                DATETIME,
                decode=lambda millis: f"{epoch} + {millis} * INTERVAL '0.001' SECOND",
            )
        case FloatType() | DoubleType() | BooleanType() | BinaryType() | DateType():
            return format_for_source_type(data_type.simpleString())
    raise TypeError(f"row images have no wire form for type {data_type.simpleString()}")


def to_wire_value(value: str, data_type: DataType, wire_format: WireFormat) -> str:
    """Convert a source table value to its representation in the table's change log."""
    epoch = to_epoch_number(value, data_type)
    if epoch is None:
        as_base64 = isinstance(data_type, BinaryType) and wire_format is not BINARY
        return (
            base64_text(value)
            if as_base64
            else f"cast({value} AS {wire_format.json_type})"
        )
    return f"year({value})" if wire_format is YEAR else wire_format.encode(epoch)


def to_lake_value(value: str, data_type: DataType, wire_format: WireFormat) -> str:
    """Convert a source table value to its lake type."""
    if (
        data_type.simpleString() == wire_format.lake_type
        and not wire_format.is_number_text
    ):
        return value
    return wire_format.decode(to_wire_value(value, data_type, wire_format))


def default_value(text: str | None, wire_format: WireFormat) -> str:
    """Convert a source column's declared default to the lake type, or null if it is not a constant of that type."""
    if wire_format.lake_type == "timestamp":
        return temporal.wall_clock_as_utc(f"try_cast({literal(text)} AS timestamp_ntz)")
    if wire_format.is_clock and text:
        return temporal.iso_clock(
            f"unix_millis({default_value(f'1970-01-01 {text}', DATETIME)})"
        )
    value = f"try_cast({literal(text)} AS {wire_format.lake_type})"
    return wire_format.decode(value) if wire_format.is_number_text else value
