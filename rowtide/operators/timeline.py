"""Schema evolution: read row images from any schema version into a table's current schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.ddl import SchemaChangeError, TableSchema, DdlStatement, TrackedColumn
from rowtide.functions.images import parsed, drop_invalid_fields
from rowtide.functions.sql import case_when, ident
from rowtide.functions.temporal import MILLIS_PER_DAY, utc_date, wall_clock_as_utc
from rowtide.functions.wire import WireFormat, default_value
from rowtide.operators.rows import extend


class TableTimeline:
    """A table's schema history and the log position at which it was last truncated or dropped."""

    def __init__(self, table: SourceTable, statements: Iterable[tuple[int, str]]):
        """Replay ``(seq, ddl)`` statements in log order. The first creates the table as it was snapshotted.

        Only changes that affect columns or rows are tracked. A statement that cannot be applied is skipped
        and recorded in ``refused`` with its position and the reason.
        """
        self.refused: list[tuple[int, str, str]] = []
        self._table = table
        self._layouts: list[tuple[int, TableSchema]] = []
        self._emptied_at: int | None = None
        schema, exists = (), False
        for seq, ddl in statements:
            statement = DdlStatement(seq, ddl)
            try:
                if statement.empties_table:
                    self._emptied_at, exists = seq, exists and not statement.drops_table
                elif not exists and (created_schema := statement.created_layout()):
                    schema, exists = created_schema, True
                else:
                    schema = statement.altered(schema)
            except SchemaChangeError as error:
                self.refused.append((seq, ddl, str(error)))
            if not set(table.keys) <= {tracked.column.name for tracked in schema}:
                raise ValueError(
                    f"the statement at seq {seq} takes away the key of {table.path}"
                )
            if not self._layouts or schema != self._layouts[-1][1]:
                self._layouts.append((seq, schema))

    def rereads_since(self, previous: TableTimeline, seq_column: str) -> str | None:
        """Return a predicate for images that decode differently than under ``previous``, or None if all might.

        Adding a column that is null in existing rows affects only the images logged afterwards.
        """
        n_previous = len(previous._layouts)
        previous_schema = previous._layouts[-1][1]
        only_adds_nulls = all(
            schema[: len(previous_schema)] == previous_schema
            and all(added.default is None for added in schema[len(previous_schema) :])
            for _, schema in self._layouts[n_previous:]
        )
        has_same_history = (
            self._emptied_at == previous._emptied_at
            and self._layouts[:n_previous] == previous._layouts
        )
        if not (has_same_history and only_adds_nulls):
            return None
        return (
            f"{seq_column} > {self._layouts[n_previous][0]}"
            if self._layouts[n_previous:]
            else "FALSE"
        )

    @property
    def column_names(self) -> list[str]:
        return [tracked.column.name for tracked in self._layouts[-1][1]]

    def validation_rules(self) -> list[tuple[str, SourceTable]]:
        """Return ``rejection_reason_expr`` rules that validate each change against the schema at its log position."""
        return [
            (f"{self._table.condition} AND {predicate}", self._as_table(schema))
            for predicate, schema in self._periods("seq")
        ]

    def as_of_today(self, images: DataFrame) -> DataFrame:
        """Add the current schema's columns, decoded from ``_image`` and ``_seq``, and drop truncated rows."""
        if self._emptied_at is not None:
            images = images.filter(f"_seq > {self._emptied_at}")
        record_exprs = {}
        branches_by_column = {tracked: [] for tracked in self._layouts[-1][1]}
        for version, (predicate, schema) in enumerate(self._periods("_seq")):
            record = f"_layout_{version}"
            formats = self._as_table(schema).forms()
            record_exprs[record] = (
                f"if({predicate}, {parsed(drop_invalid_fields('_image', formats), formats)}, NULL)"
            )
            remaining_schemas = [
                later_schema for _, later_schema in self._layouts[version:]
            ]
            for tracked, branches in branches_by_column.items():
                branches.append(
                    (predicate, _current_value_expr(tracked, record, remaining_schemas))
                )
        column_exprs = {
            tracked.column.name: case_when(branches)
            for tracked, branches in branches_by_column.items()
        }
        return extend(extend(images, **record_exprs), **column_exprs)

    def _as_table(self, schema: TableSchema) -> SourceTable:
        return replace(self._table, columns=tuple(tracked.column for tracked in schema))

    def _periods(self, seq_column: str) -> list[tuple[str, TableSchema]]:
        """Pair each schema version with a predicate for the ``seq_column`` range in which it was in effect."""
        boundaries = [start_seq for start_seq, _ in self._layouts[1:]]
        starts = ["TRUE", *(f"{seq_column} > {boundary}" for boundary in boundaries)]
        ends = [*(f"{seq_column} <= {boundary}" for boundary in boundaries), "TRUE"]
        return [
            (f"{start} AND {end}", schema)
            for start, end, (_, schema) in zip(starts, ends, self._layouts)
        ]


def _current_value_expr(
    tracked: TrackedColumn, record: str, schemas: Sequence[TableSchema]
) -> str:
    """Return an expression that reads a column from a ``schemas[0]`` record and applies each later type change.

    If the record predates the column, start from the default that existing rows were backfilled with.
    """
    column_versions = [
        other
        for schema in schemas
        for other in schema
        if other.origin == tracked.origin
    ]
    initial_column = column_versions[0].column
    if column_versions[0] in schemas[0]:
        value = initial_column.form.decode(f"{record}.{ident(initial_column.name)}")
    else:
        value = default_value(tracked.default, initial_column.form)
    for old, new in pairwise(version.column for version in column_versions):
        value = value if old == new else _convert_type(value, old.form, new.form)
    return value


def _convert_type(value: str, old: WireFormat, new: WireFormat) -> str:
    """Return a cast expression that rounds numbers half away from zero and treats dates and times as UTC."""
    if (old.lake_type, new.lake_type) == ("date", "timestamp"):
        return f"timestamp_millis({MILLIS_PER_DAY}L * unix_date({value}))"
    if (old.lake_type, new.lake_type) == ("timestamp", "date"):
        return utc_date(value)
    if (old.lake_type, new.lake_type) == ("string", "timestamp"):
        return wall_clock_as_utc(f"try_cast({value} AS timestamp_ntz)")
    if old.lake_type.startswith(("decimal", "float", "double")) and new.lake_type in (
        "int",
        "bigint",
    ):
        value = f"round({value})"
    return f"try_cast({value} AS {new.lake_type})"
