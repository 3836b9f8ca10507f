"""Metadata for source tables and their snapshots, loaded once at job startup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowtide.functions import wire
from rowtide.functions.sql import any_of, literal

# Internal server databases, always excluded from capture.
SYSTEM_DATABASES = frozenset(
    {"information_schema", "performance_schema", "mysql", "innodb", "sys"}
)

DEFAULT_KEYS = ("id",)


@dataclass(frozen=True)
class SourceColumn:
    name: str
    type_name: str
    size: int | None = None
    scale: int | None = None
    is_primary: bool = False
    default: str | None = None
    """Default value as declared in the source, such as ``4.50`` or ``2000-01-01 00:00:00``."""
    logical_type: str | None = None
    """A key of ``wire.LOGICAL_TYPE_FORMATS``, set when row images do not use the type's default encoding."""
    is_required: bool = False
    """If true, a row image with no value for this column is invalid."""

    @property
    def form(self) -> wire.WireFormat:
        if self.logical_type:
            return wire.LOGICAL_TYPE_FORMATS[self.logical_type]
        return wire.format_for_source_type(self.type_name, self.size, self.scale)


@dataclass(frozen=True)
class SourceTable:
    database: str
    name: str
    columns: tuple[SourceColumn, ...]
    keys: tuple[str, ...] = DEFAULT_KEYS
    """Key columns that identify a row. Required in every row image."""

    @property
    def identity(self) -> tuple[str, str]:
        return self.database, self.name

    @property
    def path(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def primary_key(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.columns if column.is_primary)

    @property
    def keys_are_unique(self) -> bool:
        """Whether the source's primary key guarantees that ``keys`` are unique."""
        return bool(self.primary_key) and set(self.primary_key) <= set(self.keys)

    @property
    def condition(self) -> str:
        """SQL predicate that selects this table's rows from a change feed."""
        return f"(db_name = {literal(self.database)} AND table_name = {literal(self.name)})"

    def forms(self, names: Iterable[str] | None = None) -> dict[str, wire.WireFormat]:
        """Return the wire formats of the given columns, or of all columns by default."""
        formats = {column.name: column.form for column in self.columns}
        names = list(formats if names is None else names)
        if unknown := [name for name in names if name not in formats]:
            raise LookupError(f"table {self.path} has no column {', '.join(unknown)}")
        return {name: formats[name] for name in names}

    def matches(self, patterns: Iterable[str]) -> bool:
        """Return whether ``db.table`` fully matches any of the regex patterns."""
        return any(re.fullmatch(pattern, self.path, re.ASCII) for pattern in patterns)

    def with_primary_key(self) -> SourceTable:
        """Return a copy keyed on the declared primary key, falling back to the current keys."""
        return replace(self, keys=self.primary_key or self.keys)


@dataclass(frozen=True)
class SnapshotPosition:
    """The log position recorded just before a snapshot was read.

    The snapshot includes every change up to ``seq``. It may also include later changes, which is safe
    because replaying them is idempotent.
    """

    seq: int
    micros: int


def merge_rules_by_schema(
    rules: Iterable[tuple[str, SourceTable]],
) -> list[tuple[str, SourceTable]]:
    """Merge ``(condition, table)`` rules for tables with the same columns and keys, such as shards."""
    rules_by_schema = defaultdict(list)
    for condition, table in rules:
        rules_by_schema[table.columns, table.keys].append((condition, table))
    return [
        (any_of(condition for condition, _ in group), group[0][1])
        for group in rules_by_schema.values()
    ]


class Catalog:
    """Table metadata for one source server. Name lookups are exact and case-sensitive."""

    def __init__(self, tables: Iterable[SourceTable]):
        self._tables = {table.identity: table for table in tables}

    @classmethod
    def from_columns(cls, columns: DataFrame) -> Catalog:
        """Build a catalog from one metadata row per column. Safe to collect, as it does not grow with data volume."""
        columns_by_table = defaultdict(list)
        for row in sorted(
            columns.collect(),
            key=lambda row: (row.db_name, row.table_name, row.col_no, row.col_name),
        ):
            columns_by_table[row.db_name, row.table_name].append(
                SourceColumn(
                    row.col_name,
                    row.type_name,
                    row.type_size,
                    row.type_scale,
                    row.is_primary,
                    row.default_text,
                )
            )
        return cls(
            SourceTable(database, name, tuple(cols))
            for (database, name), cols in columns_by_table.items()
        )

    def __iter__(self) -> Iterator[SourceTable]:
        return iter(self._tables.values())

    def user_tables(self) -> list[SourceTable]:
        """Return all tables outside the system databases."""
        return [table for table in self if table.database not in SYSTEM_DATABASES]

    def table(self, database: str, name: str) -> SourceTable:
        if database in SYSTEM_DATABASES or (database, name) not in self._tables:
            raise LookupError(f"unknown table {database}.{name}")
        return self._tables[database, name]

    def tables(
        self, database: str, names: str | Sequence[str] | None = None
    ) -> list[SourceTable]:
        """Return all tables in a database, or only those in ``names``, which must exist.

        ``names`` is a list or comma-separated string of ``db.table``. Unqualified names resolve to ``database``.
        """
        if names is None:
            return [table for table in self.user_tables() if table.database == database]
        if isinstance(names, str):
            names = [name.strip() for name in names.split(",") if name.strip()]
        identifiers = [
            (
                (database, name)
                if "." not in name or (database, name) in self._tables
                else name.split(".", 1)
            )
            for name in names
        ]
        return list(
            dict.fromkeys(self.table(*identifier) for identifier in identifiers)
        )

    def matching(self, database: str, pattern: str) -> list[SourceTable]:
        """Return the tables in a database whose names fully match the regex pattern."""
        return [
            table
            for table in self.tables(database)
            if re.fullmatch(pattern, table.name, re.ASCII)
        ]
