"""Upserts into a catalog table whose format supports ``MERGE INTO``, such as Apache Iceberg or Delta Lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.catalog import DEFAULT_KEYS
from rowtide.functions.sql import ident, quote_identifiers
from rowtide.operators.columns import build_conform_exprs
from rowtide.operators.rows import get_latest_per_key, select_columns
from rowtide.sinks.keyed_table import METADATA_COLUMNS, DELETED, POSITION

# Iceberg table properties for a mirror: use row-level deletes instead of file rewrites, and limit metadata retention.
ICEBERG_PROPERTIES = {
    "format-version": "2",
    "write.merge.mode": "merge-on-read",
    "write.metadata.delete-after-commit.enabled": "true",
    "write.metadata.previous-versions-max": "3",
}


class CatalogTable:
    """An ``UpsertTarget`` in a Spark catalog. The session must be configured for the table's format.

    As in a ``KeyedTable``, rows store their ``_position`` and deleted keys remain as tombstones with ``_deleted``
    set. This makes replayed or late batches safe to apply without tracking which batches were written.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str] = DEFAULT_KEYS,
        provider: str = "iceberg",
        properties: Mapping[str, str] | None = None,
    ):
        """``name`` is the table's SQL identifier. ``provider`` and ``properties`` apply only on table creation."""
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self._provider = provider
        self._properties = {
            **(ICEBERG_PROPERTIES if provider == "iceberg" else {}),
            **(properties or {}),
        }

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table {self.name}")
        return self.read().schema

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df.filter(f"{DELETED} IS NOT TRUE").drop(*METADATA_COLUMNS)
            if DELETED in df.columns
            else df
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, *, unique: bool = False
    ) -> None:
        """Upsert rows that have a ``_position``, creating the table or adding its metadata columns if missing."""
        latest_df = df if unique else get_latest_per_key(df, self.keys, [POSITION])
        if not self.exists():
            writer = latest_df.writeTo(self.name).using(self._provider)
            for name, value in self._properties.items():
                writer = writer.tableProperty(name, value)
            writer.create()
            return
        session = df.sparkSession
        if missing_fields := [
            df.schema[name]
            for name in (POSITION, DELETED)
            if name not in session.table(self.name).columns
        ]:
            columns_ddl = ", ".join(
                f"{field.name} {field.dataType.simpleString()}"
                for field in missing_fields
            )
            session.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
        source_df = select_columns(
            latest_df, **build_conform_exprs(latest_df, session.table(self.name).schema)
        )
        session.sql(
            self.merge_statement("{incoming}", source_df.columns), incoming=source_df
        )

    def merge_statement(self, source: str, columns: Sequence[str]) -> str:
        """Build a ``MERGE`` that inserts new keys and updates a stored row unless it has a higher position."""
        merge_condition = " AND ".join(
            f"held.{key} = incoming.{key}" for key in map(ident, self.keys)
        )
        assignments = ", ".join(
            f"{name} = incoming.{name}" for name in map(ident, columns)
        )
        values = ", ".join(f"incoming.{ident(name)}" for name in columns)
        return f"""
            MERGE INTO {self.name} AS held USING {source} AS incoming ON {merge_condition}
            WHEN MATCHED AND (held.{POSITION} IS NULL OR incoming.{POSITION} >= held.{POSITION})
                THEN UPDATE SET {assignments}
            WHEN NOT MATCHED THEN INSERT ({quote_identifiers(columns)}) VALUES ({values})
        """
