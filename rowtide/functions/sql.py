"""Helpers for quoting and composing Spark SQL expression strings."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal


def ident(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote names and join them with commas."""
    return ", ".join(map(ident, names))


def literal(value: object) -> str:
    """Format a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime.datetime():
            return f"TIMESTAMP_{'LTZ' if value.tzinfo else 'NTZ'} '{value.isoformat()}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case bytes():
            return f"X'{value.hex()}'"
        case str():
            # Spark expands ${...} even inside quotes, unless the brace is escaped.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def array(values: Iterable[object]) -> str:
    """Format Python values as a SQL array."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an ``IN`` predicate from Python values, or ``FALSE`` if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, value)`` branches, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions across ``CASE`` branches, so an expensive expression would
    otherwise be recomputed in every branch that uses it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
