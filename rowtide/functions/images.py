"""Validate and parse CDC row images: JSON objects that each represent one source row.

``from_json`` alone is too lenient for replication. It accepts ``"1.5"`` as a decimal and a number as a string,
and silently drops decimal places. Images are therefore validated first, in two stages: a single regex
accepts commonly formatted images (the fast path), and only the rest are validated field by field.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from rowtide.functions.json_text import (
    MEMBER_END,
    PLAIN_NAME,
    SCALAR,
    get_member,
    parse_members,
)
from rowtide.functions.sql import case_when, ident, let, literal
from rowtide.functions.wire import WireFormat

WireFormats = Mapping[str, WireFormat]

# By default the JSON reader rejects the whole image if any field, even one outside the schema, has a long number.
_UNLIMITED_NUMBER_OPTIONS = f"map('maxNumLen', '{2**31 - 1}')"


class ExpectedField(NamedTuple):
    """Validation rule for one field of a row image. Optional fields may be null or missing."""

    name: str
    form: WireFormat
    required: bool = False
    is_key: bool = False


def passes_fast_validation(
    image: str, formats: WireFormats, required: Collection[str] = ()
) -> str:
    """Check with a single regex that the image is a JSON object with valid fields. False is inconclusive."""
    names = {name: re.escape(_quote_json_name(name)) for name in formats}
    values = {
        name: f"(?:{fmt.usual}{'' if name in required else '|null'})"
        for name, fmt in formats.items()
    }
    unknown_name = rf'(?!(?:{"|".join(names.values())}):){PLAIN_NAME}'

    # Cheapest and most common case: compact JSON with known fields in schema order, then any unknown fields.
    first, *rest = formats
    tail = "".join(
        f"(?:,{names[name]}:{values[name]}(?=[,}}])){'' if name in required else '?+'}"
        for name in rest
    )
    in_order = rf"\{{{names[first]}:{values[first]}{tail}(?:,{unknown_name}:{SCALAR})*+"

    # Any order: each repetition optionally matches every known field in turn, then one unknown field.
    required_lookaheads = "".join(f"(?=.*?[{{, ]{names[name]}:)" for name in required)
    known_fields = "".join(
        f"(?:{names[name]}: ?+{values[name]}{MEMBER_END})?+" for name in formats
    )
    any_order = rf'{required_lookaheads}\{{(?:(?="){known_fields}(?:{unknown_name}: ?+{SCALAR}{MEMBER_END})?+)*+'

    pattern = rf"(?s)\A(?:{in_order}|{any_order})\}}\z"
    return f"{image} RLIKE {literal(pattern)}"


def find_invalid_fields(
    members: str, schemas: Iterable[tuple[str, Iterable[ExpectedField]]]
) -> str:
    """Fully validate a ``parse_members`` result, returning the ``name`` and ``is_key`` of each invalid field.

    Uses the first schema whose condition is true. Expected fields are passed as data, so the expression
    size scales with the number of distinct types rather than the number of columns.
    """
    check_ids: dict[str, int] = {}

    def serialize_fields(expected_fields: Iterable[ExpectedField]) -> str:
        field_specs = [
            {
                "name": name,
                "required": required,
                "is_key": is_key,
                "test": check_ids.setdefault(_is_valid_token(fmt), len(check_ids)),
            }
            for name, fmt, required, is_key in expected_fields
        ]
        spec_schema = (
            "array<struct<name: string, required: boolean, is_key: boolean, test: int>>"
        )
        return f"from_json({literal(json.dumps(field_specs))}, '{spec_schema}')"

    expected = case_when(
        [(condition, serialize_fields(schema)) for condition, schema in schemas]
    )
    type_checks = [
        (f"_field.test = {check_id}", check) for check, check_id in check_ids.items()
    ]
    is_valid = let(
        "_token",
        get_member(members, "_field.name"),
        case_when([("_token = 'null'", "NOT _field.required"), *type_checks]),
    )
    return f"filter({expected}, _field -> NOT {is_valid})"


def leading_fields_match(left: str, right: str, integer_fields: Sequence[str]) -> str:
    """Cheaply check that both images start with the given fields and have equal values. False is inconclusive."""
    left_prefix, right_prefix = (
        f"substring_index({image}, ',', {len(integer_fields)})"
        for image in (left, right)
    )
    pattern = (
        r"\A\{"
        + ",".join(
            rf"{re.escape(_quote_json_name(name))}:(?:-?\d+|null)"
            for name in integer_fields
        )
        + r"\z"
    )
    return (
        f"({left_prefix} = {right_prefix} AND {left_prefix} RLIKE {literal(pattern)})"
    )


def drop_invalid_fields(image: str, formats: WireFormats) -> str:
    """Remove fields that do not match their wire format from a JSON object, so they parse as null."""
    sanitized = _rebuild_object(
        image, formats, lambda fmt: f"if({_is_valid_token(fmt)}, _token, NULL)"
    )
    return f"if({passes_fast_validation(image, formats)}, {image}, {sanitized})"


def parsed(image: str, formats: WireFormats) -> str:
    """Parse a validated image into a struct of wire values. Callers must still apply each format's ``decode``."""
    if any(fmt.is_number_text for fmt in formats.values()):
        # Quote these numbers; otherwise the JSON reader converts them to strings via a double, losing precision.
        quoted_token = "concat('\"', if(_token = 'null', NULL, _token), '\"')"
        image = _rebuild_object(
            image, formats, lambda fmt: quoted_token if fmt.is_number_text else "_token"
        )
    schema = ", ".join(
        f"{ident(name)} {fmt.json_type}" for name, fmt in formats.items()
    )
    return f"from_json({image}, {literal(schema)}, {_UNLIMITED_NUMBER_OPTIONS})"


def _rebuild_object(
    image: str, formats: WireFormats, rewrite_token: Callable[[WireFormat], str]
) -> str:
    """Rebuild a JSON object from the fields in ``formats``, rewriting each ``_token`` and omitting SQL NULL results."""

    def build_member(name: str, fmt: WireFormat) -> str:
        member_text = (
            f"concat({literal(_quote_json_name(name) + ':')}, {rewrite_token(fmt)})"
        )
        return let("_token", get_member("_fields", literal(name)), member_text)

    member_exprs = ", ".join(build_member(name, fmt) for name, fmt in formats.items())
    return let(
        "_fields",
        parse_members(image),
        f"concat('{{', concat_ws(',', {member_exprs}), '}}')",
    )


def _is_valid_token(fmt: WireFormat) -> str:
    return f"coalesce({fmt.fits('_token')}, FALSE)"


def _quote_json_name(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)
