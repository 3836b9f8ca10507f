"""Schema evolution for mirror tables: add a column for each new field in the source row images."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.functions.json_text import (
    field_names,
    get_member,
    parse_members,
    text_value,
)
from rowtide.functions.sql import array, ident, let
from rowtide.operators.capture import row_changes
from rowtide.operators.changelog import IS_AFTER
from rowtide.operators.rows import extend, select_columns
from rowtide.sinks.keyed_table import METADATA_COLUMNS, DELETED, POSITION, KeyedTable
from rowtide.sources.snapshots import SnapshotSource, filter_after_marks
from rowtide.streaming.changes import (
    ChangeBatch,
    consume_changes,
    load_snapshots,
    changelog_to_upserts,
    snapshot_to_upserts,
)
from rowtide.streaming.progress import Progress

# Column metadata key that records the source image field of an added column.
_SOURCE_FIELD_METADATA_KEY = "source_field"


def get_added_columns(mirror: KeyedTable) -> dict[str, str]:
    """Map each image field that has been added to the mirror to its column name."""
    return {
        field.metadata[_SOURCE_FIELD_METADATA_KEY]: field.name
        for field in mirror.schema
        if _SOURCE_FIELD_METADATA_KEY in field.metadata
    }


def sync_with_new_fields(
    feed: DataFrame,
    source: SnapshotSource,
    table: SourceTable,
    mirror: KeyedTable,
    progress: Progress,
) -> StreamingQuery:
    """Mirror a table, including deletes, and add a string column for each field missing from the catalog.

    Strings are stored unquoted and other values as JSON text. The column is named after the field,
    with a suffix if Spark would treat that name as a duplicate. Existing rows are not rewritten.
    """

    def load_snapshot(
        table: SourceTable, snapshot_df: DataFrame, position: SnapshotPosition
    ) -> None:
        mirror.upsert(
            snapshot_to_upserts(snapshot_df, table, position),
            unique=table.keys_are_unique,
        )

    def apply_batch(batch: ChangeBatch) -> None:
        added_columns = get_added_columns(mirror)
        for field in _find_unknown_fields(
            batch.changes, [*table.column_names, *added_columns]
        ):
            added_columns[field] = _unique_column_name(
                field, [*table.column_names, *added_columns.values(), *METADATA_COLUMNS]
            )
        images = extend(
            batch.images(table),
            _members=f"if({IS_AFTER}, {parse_members('_image')}, NULL)",
        )
        fields = [
            field
            for field, name in added_columns.items()
            if name not in table.column_names
        ]
        upserts = extend(
            changelog_to_upserts(images, [*table.column_names, "_members"]),
            _texts=_field_values_expr(fields),
        )
        text_columns = (
            _text_column(index, field, added_columns[field])
            for index, field in enumerate(fields)
        )
        mirror.upsert(
            upserts.select(
                *map(ident, table.column_names), *text_columns, POSITION, DELETED
            ),
            batch.label,
        )

    positions = load_snapshots(
        source,
        [table],
        progress,
        load_snapshot,
        again=[] if mirror.exists() else [table],
    )
    return consume_changes(
        filter_after_marks(row_changes(feed), positions), [table], progress, apply_batch
    )


def _field_values_expr(fields: Iterable[str]) -> str:
    """Build one array expression for all field values, so the decoding logic appears only once in the query plan."""
    text_expr = let("_token", get_member("_members", "_wanted"), text_value("_token"))
    return f"transform(CAST({array(fields)} AS array<string>), _wanted -> {text_expr})"


def _text_column(index: int, field: str, column_name: str) -> Column:
    return F.expr(f"_texts[{index}]").alias(
        column_name, metadata={_SOURCE_FIELD_METADATA_KEY: field}
    )


def _find_unknown_fields(valid_df: DataFrame, known_fields: Iterable[str]) -> list[str]:
    """Return the unknown after-image field names. They are collected without a limit because each becomes a column."""
    unknown_fields_expr = (
        f"explode(array_except({field_names('after_image')}, {array(known_fields)}))"
    )
    return sorted(
        row.name
        for row in select_columns(
            valid_df.filter("op != 'd'"), name=unknown_fields_expr
        )
        .distinct()
        .collect()
    )


def _unique_column_name(field: str, existing_names: Iterable[str]) -> str:
    if field and field.lower() not in {name.lower() for name in existing_names}:
        return field
    return f"{field}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"
