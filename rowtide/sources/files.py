"""Read CDC data stored as Parquet tables in a single folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowtide import settings
from rowtide.catalog import Catalog, SnapshotPosition, SourceTable
from rowtide.filesystem import Folder, escape_glob

FEED_SCHEMA = (
    "seq bigint, txn_id bigint, db_name string, table_name string, op string, row_id bigint, before_image string, "
    "after_image string, ddl string, committed_at timestamp_ltz, arrived_at timestamp_ltz"
)
MESSAGES_SCHEMA = "msg_no bigint, arrived_at timestamp_ltz, payload string"
LINES_SCHEMA = "line_no bigint, arrived_at timestamp_ltz, line_text string"
MARKS_SCHEMA = "table_name string, mark_seq bigint, marked_at timestamp_ltz"
COLUMNS_SCHEMA = (
    "db_name string, table_name string, col_name string, col_no int, type_name string, type_size int, "
    "type_scale int, is_primary boolean, default_text string"
)

_SCHEMAS = {
    "change_log": FEED_SCHEMA,
    "migration_log": FEED_SCHEMA,
    "migration_ddl": FEED_SCHEMA,
    "wire_messages": MESSAGES_SCHEMA,
    "left_lines": LINES_SCHEMA,
    "right_lines": LINES_SCHEMA,
    "snapshot_marks": MARKS_SCHEMA,
    "source_columns": COLUMNS_SCHEMA,
}


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a single Parquet file, or the files of an optionally partitioned folder as they arrive."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", settings.bytes_per_batch(spark)
    )
    if Folder(spark, path).exists():
        return reader.option("basePath", path).parquet(escape_glob(path))
    # A streaming source treats a plain path as a folder, so use a glob pattern to match a single file.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class CaptureFolder:
    """A ``SnapshotSource`` backed by a folder of ``<name>.parquet`` tables, each a file or a folder of files.

    ``change_log`` is the change feed, ``source_columns`` the catalog, ``snap_<table>`` a table's snapshot and
    ``snapshot_marks`` the snapshot positions. ``wire_messages``, ``left_lines`` and ``right_lines`` hold raw text.
    ``migration_log`` and ``migration_ddl`` continue the feed with row changes and schema changes, respectively.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(escape_glob(f"{self.path}/{name}.parquet"))

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(
            self.spark, f"{self.path}/{name}.parquet", _SCHEMAS[name]
        )

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_columns(self.read("source_columns"))

    def mark(self, table: SourceTable) -> SnapshotPosition:
        if table.name not in self._marks:
            raise LookupError(f"table {table.path} has no snapshot mark")
        return self._marks[table.name]

    def snapshot(self, table: SourceTable) -> DataFrame:
        return self.read(f"snap_{table.name}")

    @cached_property
    def _marks(self) -> dict[str, SnapshotPosition]:
        # Safe to collect: there is only one row per table.
        positions_df = self.read("snapshot_marks").selectExpr(
            "table_name", "mark_seq", "unix_micros(marked_at)"
        )
        return {
            name: SnapshotPosition(seq, micros)
            for name, seq, micros in positions_df.collect()
        }
