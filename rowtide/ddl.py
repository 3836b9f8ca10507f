"""Parse MySQL DDL statements that change a table's schema or data.

Index and table option changes are ignored. A schema change that cannot be applied raises ``SchemaChangeError``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from rowtide.catalog import SourceColumn, SourceTable
from rowtide.functions import wire
from rowtide.functions.sql import ident

_QUOTED = r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`(?:[^`]|``)*`"""
_NAME = r"`(?:[^`]|``)+`|[\w$]+"
_TABLE = rf"(?:(?:{_NAME})\.)?(?:{_NAME})"
_COLUMN_KEYWORDS = r"(?:\s+COLUMN\b)?+(?:\s+IF(?:\s+NOT)?\s+EXISTS)?+\s*+"
_NOT_A_COLUMN = r"(?!(?:COLUMN|INDEX|KEY|UNIQUE|PRIMARY|FOREIGN|CONSTRAINT|CHECK|FULLTEXT|SPATIAL|PARTITION)\b)"
_TYPE = r"(\w+)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*(UNSIGNED)?"


def _pattern(text: str) -> re.Pattern:
    return re.compile(text, re.IGNORECASE | re.DOTALL)


_COMMENT = _pattern(rf"({_QUOTED})|/\*.*?\*/|(?:--\s|#)[^\n]*")
_TRUNCATE_TABLE = _pattern(r"TRUNCATE\b")
_DROP_TABLE = _pattern(r"DROP\s+TABLE\b")
_CREATE_TABLE = _pattern(
    rf"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_TABLE}\s*(?:\((?!\s*LIKE\b)(.*))?"
)
_ALTER_TABLE = _pattern(rf"ALTER\s+(?:(?:ONLINE|IGNORE)\s+)*TABLE\s+{_TABLE}\s*(.*)")
_RENAME_TABLE = _pattern(r"RENAME\b(?!\s+(?:COLUMN|INDEX|KEY)\b)")
_PARTITION_DATA_CHANGE = _pattern(r"(?:DROP|TRUNCATE|EXCHANGE)\s+PARTITION\b")
_ALTER_COLUMN = _pattern(rf"ALTER\b{_COLUMN_KEYWORDS}{_NOT_A_COLUMN}({_NAME})")
_IF_EXISTS = _pattern(r"\w+(?:\s+COLUMN)?\s+IF(?:\s+NOT)?\s+EXISTS\b")
_ADD = _pattern(rf"ADD\b{_COLUMN_KEYWORDS}{_NOT_A_COLUMN}\(?(.*)")
_DROP = _pattern(rf"DROP\b{_COLUMN_KEYWORDS}{_NOT_A_COLUMN}({_NAME})")
_RENAME = _pattern(rf"RENAME\s+COLUMN\s+({_NAME})\s+TO\s+({_NAME})")
_CHANGE = _pattern(
    rf"(?:CHANGE\b{_COLUMN_KEYWORDS}({_NAME})\s+|MODIFY\b{_COLUMN_KEYWORDS})(.*)"
)
_COLUMN_DEFINITION = _pattern(rf"{_NOT_A_COLUMN}({_NAME})\s+{_TYPE}(.*)")
_DEFAULT = _pattern(
    rf"""(?:{_QUOTED}|[^'"`])*?\bDEFAULT\s+({_QUOTED}|[-+]?[\d.]+|TRUE|FALSE)"""
)
_NOT_NULL = _pattern(rf"""(?:{_QUOTED}|[^'"`])*?\bNOT\s+NULL\b""")


class SchemaChangeError(ValueError):
    """Raised when DDL references a missing column, duplicates a column name, or cannot be replayed from the log."""


@dataclass(frozen=True)
class TrackedColumn:
    """A column tracked across renames and type changes."""

    column: SourceColumn
    origin: tuple[int | None, str]
    """The log position at which the column was added, and its original name."""
    default: str | None = None
    """The backfill value for rows that existed when the column was added."""


TableSchema = tuple[TrackedColumn, ...]


class DdlStatement:
    """A table DDL statement and its log position."""

    def __init__(self, seq: int, text: str):
        self.seq = seq
        self._text = _COMMENT.sub(lambda match: match[1] or " ", text).strip()

    @property
    def drops_table(self) -> bool:
        return bool(_DROP_TABLE.match(self._text))

    @property
    def empties_table(self) -> bool:
        return self.drops_table or bool(_TRUNCATE_TABLE.match(self._text))

    def created_layout(self) -> TableSchema:
        """Return the schema defined by a ``CREATE TABLE``, or an empty schema for other statements."""
        match = _CREATE_TABLE.match(self._text)
        return self._defined(match[1] or "") if match else ()

    def altered(self, schema: TableSchema) -> TableSchema:
        """Return the schema after an ``ALTER TABLE``. All clauses resolve column names against the input schema."""
        match = _ALTER_TABLE.match(self._text)
        before = {tracked.column.name.lower(): tracked for tracked in schema}
        after: dict[str, TrackedColumn | None] = dict(before)
        added: list[TrackedColumn] = []
        if _RENAME_TABLE.match(self._text):
            raise SchemaChangeError("the log does not hold the rows of a renamed table")
        for clause in _split_top_level_commas(match[1]) if match else ():
            is_optional = _IF_EXISTS.match(clause)
            if _RENAME_TABLE.match(clause) or _PARTITION_DATA_CHANGE.match(clause):
                raise SchemaChangeError("the log does not say which rows come or go")
            if add_match := _ADD.match(clause):
                new_cols = self._defined(add_match[1])
                added += [
                    tracked
                    for tracked in new_cols
                    if not (is_optional and tracked.column.name.lower() in before)
                ]
            elif change := self._column_change(clause):
                name = _unquote(change[0])
                apply_change = change[1]
                if name.lower() in before:
                    after[name.lower()] = after[name.lower()] and apply_change(
                        after[name.lower()]
                    )
                elif not is_optional:
                    raise SchemaChangeError(f"there is no column {name}")
        new_schema = (*filter(None, after.values()), *added)
        if len({tracked.column.name.lower() for tracked in new_schema}) < len(
            new_schema
        ):
            raise SchemaChangeError("two columns would have the same name")
        return new_schema

    def _column_change(
        self, clause: str
    ) -> tuple[str, Callable[[TrackedColumn], TrackedColumn | None]] | None:
        """Parse a clause into the name of the existing column it targets and a function that applies the change."""
        if match := _DROP.match(clause):
            return match[1], lambda old: None
        if match := _ALTER_COLUMN.match(clause):
            return match[1], lambda old: old
        if match := _RENAME.match(clause):
            return match[1], lambda old: replace(
                old, column=replace(old.column, name=_unquote(match[2]))
            )
        if match := _CHANGE.match(clause):
            column = self._defined(match[2])[0].column
            return match[1] or ident(column.name), lambda old: replace(
                old, column=column
            )
        return None

    def _defined(self, definitions: str) -> TableSchema:
        schema = []
        for match in filter(
            None, map(_COLUMN_DEFINITION.match, _split_top_level_commas(definitions))
        ):
            name, base_type, size, scale, unsigned, options = match.groups()
            type_name = base_type.upper() + (" UNSIGNED" if unsigned else "")
            column = SourceColumn(
                _unquote(name), type_name, size and int(size), int(scale or 0)
            )
            explicit = _DEFAULT.match(options)
            implicit = _implicit_default(column) if _NOT_NULL.match(options) else None
            default = _unquote(explicit[1]) if explicit else implicit
            schema.append(TrackedColumn(column, (self.seq, column.name), default))
        if not schema:
            raise SchemaChangeError("it does not spell out its columns")
        return tuple(schema)


def _implicit_default(column: SourceColumn) -> str | None:
    """Return MySQL's backfill value for a new ``NOT NULL`` column. Zero dates cannot be represented in the lake."""
    if column.form.lake_type in ("date", "timestamp"):
        return None
    if column.form.is_clock:
        return "00:00:00"
    return "" if column.form in (wire.TEXT, wire.TEXT_FALLBACK, wire.BINARY) else "0"


def build_create_statement(table: SourceTable) -> str:
    """Build a ``CREATE TABLE`` statement that ``created_layout`` parses back into the table's columns."""

    def format_column(column: SourceColumn) -> str:
        base_type, *modifiers = re.findall(r"[A-Za-z_]+", column.type_name) or [
            "UNKNOWN"
        ]
        size = (
            f"({column.size},{column.scale})"
            if column.size and column.scale is not None
            else ""
        )
        return " ".join([ident(column.name), base_type + size, *modifiers])

    return f"CREATE TABLE {ident(table.name)} ({', '.join(map(format_column, table.columns))})"


def _split_top_level_commas(text: str) -> list[str]:
    """Split on commas outside quotes and parentheses, stopping at the first unmatched closing parenthesis."""
    items, start, depth, end = [], 0, 0, len(text)
    for token in re.finditer(rf"{_QUOTED}|[(),]", text):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if depth < 0:
            end = token.start()
            break
        if token[0] == "," and depth == 0:
            items.append(text[start : token.start()].strip())
            start = token.end()
    return [*items, text[start:end].strip()]


def _unquote(text: str) -> str:
    return text[1:-1].replace(text[0] * 2, text[0]) if text[0] in "`'\"" else text
