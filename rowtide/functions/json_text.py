"""Parse and merge JSON objects while preserving numbers exactly.

Spark's schemaless JSON functions convert long or scientific-notation numbers via a double and ignore text
after the closing brace. These builders extract values directly from the raw text instead.
"""

from __future__ import annotations

from rowtide.functions.sql import let, literal, struct

# Regular expressions for the tokens of RFC 8259.
STRING = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*)*+"'
NUMBER = r"-?+(?:0|[1-9]\d*)(?:\.\d+)?+(?:[eE][+-]?+\d+)?+"
SCALAR = rf"(?:{STRING}|{NUMBER}|null|true|false)"
MEMBER_END = r'(?:, ?+(?=")|(?=\}))'

# Spark's JSON readers reject input with longer field names, so it is not treated as a valid object.
PLAIN_NAME = r'"[^"\\\x00-\x1f]{0,25000}+"'

# These patterns assume well-formed JSON. They match a string, and an array or object up to two levels deep.
_ANY_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_FLAT_CONTENT = rf'{_ANY_STRING}|[^"\[\]{{}}]+'
_NESTED_VALUE = rf"[\[{{](?:{_FLAT_CONTENT}|[\[{{](?:{_FLAT_CONTENT})*+[\]}}])*+[\]}}]"


def _object_pattern(value_pattern: str) -> str:
    return rf"\{{(?:{PLAIN_NAME}: ?+{value_pattern}{MEMBER_END})*+\}}"


_SHALLOW_OBJECT = literal(
    r"\A" + _object_pattern(f"(?:{SCALAR}|{_object_pattern(SCALAR)})") + r"\z"
)
_SHALLOW_MEMBER = literal(
    rf'\G[\s{{,]++{_ANY_STRING}\s*+:\s*+({_ANY_STRING}|[^\s,"\[{{}}]++|{_NESTED_VALUE})'
)
_TOKEN = literal(rf'(?:{_ANY_STRING}|[\[\]{{}},:]|[^\s"\[\]{{}},:]++)\s*+')


def is_object(text: str) -> str:
    """Check whether the entire text is a single JSON object. Evaluates to false for null."""
    # The parser rejects very long numbers. Truncating them does not affect syntactic validity.
    truncated = f"regexp_replace({text}, '([0-9]{{99}})[0-9]+', '$1')"
    # Wrap the text in an array with a sentinel: trailing content causes a syntax error or displaces the sentinel.
    sentinel = f"try_variant_get(try_parse_json(concat('[', {truncated}, ',', hash({text}), ']')), '$[1]', 'int')"
    parses_as_object = rf"{text} RLIKE '\\A\\s*\\{{' AND {sentinel} = hash({text})"
    return f"coalesce({text} RLIKE {_SHALLOW_OBJECT} OR ({parses_as_object}), FALSE)"


def parse_members(text: str) -> str:
    """Parse a JSON object's top-level fields into a struct of ``names`` and raw JSON ``values``.

    A single regex handles typical shallow objects. If it stops early, fall back to tracking bracket depth.
    """
    values = f"regexp_extract_all({text}, {_SHALLOW_MEMBER}, 1)"
    members = f"named_struct('names', json_object_keys({text}), 'values', {values})"
    return let(
        "_cut",
        members,
        f"if(size(_cut.names) = size(_cut.values), _cut, {_parse_members_by_depth(text)})",
    )


def field_names(text: str) -> str:
    """Return a JSON object's top-level field names, as in ``parse_members``."""
    return f"coalesce(json_object_keys({text}), {_parse_members_by_depth(text)}.names)"


def _parse_members_by_depth(text: str) -> str:
    """Split an object on depth-1 commas. Each member's first token is its name, and its value starts at the third."""
    depth_delta = "CASE WHEN _mark IN ('{', '[') THEN 1 WHEN _mark IN ('}', ']') THEN -1 ELSE 0 END"
    is_boundary = (
        "_seen.depth = 0 OR (_seen.depth = 1 AND _mark IN (',', '}') AND _seen.at > 2)"
    )
    next_boundaries = (
        f"if({is_boundary}, array_append(_seen.cuts, _seen.at), _seen.cuts)"
    )
    initial_state = struct(
        {"depth": "0", "at": "1", "cuts": "cast(array() AS array<int>)"}
    )
    next_state = struct(
        {
            "depth": f"_seen.depth + {depth_delta}",
            "at": "_seen.at + 1",
            "cuts": next_boundaries,
        }
    )
    boundaries = f"aggregate(transform(_tokens, _each -> left(_each, 1)), {initial_state}, (_seen, _mark) -> {next_state}).cuts"

    def map_members(expr: str) -> str:
        return f"transform(slice(_cuts, 2, size(_cuts)), (_end, _number) -> {expr})"

    name = let(
        "_quoted",
        "btrim(_tokens[_cuts[_number]], ' \\t\\r\\n')",
        string_value("_quoted"),
    )
    value = "btrim(array_join(slice(_tokens, _cuts[_number] + 3, _end - _cuts[_number] - 3), ''), ' \\t\\r\\n')"
    members = struct({"names": map_members(name), "values": map_members(value)})
    return let(
        "_tokens",
        f"regexp_extract_all({text}, {_TOKEN}, 0)",
        let("_cuts", boundaries, members),
    )


def get_member(members: str, name_expr: str) -> str:
    """Look up a field's raw JSON in a ``parse_members`` result, returning the string ``null`` if it is missing."""
    return f"coalesce(get({members}.values, int(array_position({members}.names, {name_expr})) - 1), 'null')"


def string_value(token: str) -> str:
    """Decode a JSON string token. Evaluates to null for any other JSON value."""
    unquoted = f"substring({token}, 2, length({token}) - 2)"
    unescaped = (
        f"if(contains({token}, '\\\\'), get_json_object({token}, '$'), {unquoted})"
    )
    return f"if(startswith({token}, '\"'), {unescaped}, NULL)"


def text_value(token: str) -> str:
    """Convert a token to text: unquote strings, map JSON null to SQL NULL, and leave other values as raw JSON."""
    return f"coalesce({string_value(token)}, if({token} = 'null', NULL, {token}))"


def quoted(text: str) -> str:
    """Encode text as a JSON string literal."""
    escaped = f"trim(BOTH '[]' FROM to_json(array({text})))"
    escape_pattern = literal(r'["\\\x00-\x1f]')
    return f"if({text} RLIKE {escape_pattern}, {escaped}, concat('\"', {text}, '\"'))"


def merge_objects(left: str, right: str) -> str:
    """Shallow-merge two JSON objects. On key conflicts the right value takes precedence, even if it is null."""
    member_text = f"if(array_contains(_taken, _name), NULL, concat({quoted('_name')}, ':', _value))"
    left_only = f"array_join(zip_with(_left.names, _left.values, (_name, _value) -> {member_text}), ',')"
    separator = "if(_kept = '' OR size(_taken) = 0, '', ',')"
    merged = f"concat('{{', _kept, {separator}, substring({right}, instr({right}, '{{') + 1))"
    return let(
        "_taken",
        field_names(right),
        let("_left", parse_members(left), let("_kept", left_only, merged)),
    )
