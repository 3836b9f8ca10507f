"""Recursively transform values in nested struct, array and map columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rowtide.functions.sql import ident, struct

# Takes a SQL expression, its type and its dotted path; returns a replacement expression, or None to recurse.
RewriteRule = Callable[[str, DataType, str], str | None]


def rewrite(expr: str, data_type: DataType, path: str, rule: RewriteRule) -> str:
    """Apply ``rule`` recursively, preserving null containers and array order and length.

    Array elements and map values share their container's path, as in ``retries.day_no``.
    """
    replacement = rule(expr, data_type, path)
    if replacement is not None:
        return replacement
    if isinstance(data_type, StructType):
        old_fields = {field.name: f"{expr}.{ident(field.name)}" for field in data_type}
        new_fields = {
            field.name: rewrite(
                old_fields[field.name], field.dataType, f"{path}.{field.name}", rule
            )
            for field in data_type
        }
        return (
            expr
            if new_fields == old_fields
            else f"if({expr} IS NULL, NULL, {struct(new_fields)})"
        )
    if isinstance(data_type, ArrayType):
        item = rewrite("_item", data_type.elementType, path, rule)
        return expr if item == "_item" else f"transform({expr}, _item -> {item})"
    if isinstance(data_type, MapType):
        item = rewrite("_item", data_type.valueType, path, rule)
        return (
            expr
            if item == "_item"
            else f"transform_values({expr}, (_key, _item) -> {item})"
        )
    return expr


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every field in a schema, including nested fields."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from field_paths(field.dataType, f"{prefix}{field.name}.")
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, MapType):
        yield from field_paths(data_type.valueType, prefix)
