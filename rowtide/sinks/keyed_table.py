"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowtide.catalog import DEFAULT_KEYS
from rowtide.functions.sql import ident, quote_identifiers, literal, struct
from rowtide.operators.columns import build_conform_exprs
from rowtide.operators.rows import get_latest_per_key, select_columns
from rowtide.operators.skew import KeySet
from rowtide.sinks.batch_table import BatchTable, Part

POSITION = "_position"
DELETED = "_deleted"
WRITE_NO = "_write_no"
METADATA_COLUMNS = (POSITION, DELETED, WRITE_NO)

# Avoid shuffling the base (first) part when it exceeds the combined size of later parts by this factor.
_LARGE_BASE_RATIO = 10


def prepare_upserts(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    position: Mapping[str, str] | None = None,
    deleted: str = "FALSE",
) -> DataFrame:
    """Select the data columns, version ordering fields and delete flag for ``upsert``."""
    column_exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: ident(name) for name in columns}
    )
    return select_columns(
        df,
        **column_exprs,
        **({POSITION: struct(position)} if position else {}),
        **{DELETED: deleted},
    )


class UpsertTarget(Protocol):
    """Interface for the target tables of the mirror and wide-table jobs."""

    keys: Sequence[str]

    @property
    def schema(self) -> StructType:
        """The schema without metadata columns. Raises ``FileNotFoundError`` if the table does not exist."""

    def exists(self) -> bool: ...

    def upsert(
        self, df: DataFrame, label: str | None = None, *, unique: bool = False
    ) -> object: ...

    def read(self) -> DataFrame: ...


class KeyedTable(BatchTable):
    """A merge-on-read table that resolves each key by highest ``_position``, breaking ties by latest write.

    Each batch stores only its latest version per key, and reads deduplicate across parts. Deletes are stored
    as tombstones so that an older, late-arriving change cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = DEFAULT_KEYS,
        *,
        for_lookups: bool = False,
    ):
        """Set ``for_lookups`` to keep the table sorted by its first key column."""
        super().__init__(
            spark, path, self._winners, sorted_by=keys[0] if for_lookups else None
        )
        self.keys = list(keys)

    @staticmethod
    def open(spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the key columns recorded in its metadata."""
        return KeyedTable(
            spark,
            path,
            BatchTable(spark, path).stored().schema[WRITE_NO].metadata["keys"],
        )

    @property
    def schema(self) -> StructType:
        stored_schema = self._schema_of(self._existing_parts()[-1])
        return StructType(
            [field for field in stored_schema if field.name not in METADATA_COLUMNS]
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            empty_df = self.spark.range(0, numPartitions=1).drop("id")
            self.upsert(
                select_columns(empty_df, **build_conform_exprs(empty_df, table_schema)),
                unique=True,
            )

    def upsert(
        self, df: DataFrame, label: str | None = None, *, unique: bool = False
    ) -> DataFrame:
        """Merge rows into the table, creating it if needed, and return the versions written.

        Rows with a ``_position`` take precedence over rows without one. Existing columns keep their types,
        and new columns are added to the schema. A null key fails the write. Set ``unique`` to skip
        deduplication when the input is guaranteed to have one row per key.
        """
        return self._add(
            lambda write_no: self._versions(
                df, write_no, unique, self._stored_schema()
            ),
            label,
        )

    def replace(
        self, df: DataFrame, label: str | None = None, *, unique: bool = False
    ) -> DataFrame:
        """Atomically overwrite the table's rows and schema."""
        return self._add(
            lambda write_no: self._versions(df, write_no, unique, StructType()),
            label,
            replace=True,
        )

    def make_equal_to(self, expected_df: DataFrame) -> DataFrame:
        """Reconcile the table with ``expected_df`` using inserts, updates and deletes.

        Columns absent from ``expected_df`` are preserved. Only rows that differ are written. They keep
        their position, so later changes still supersede them.
        """
        row_expr = f"struct({quote_identifiers(expected_df.columns)})"
        stored_df = self.versions()
        extra_columns = [
            name
            for name in stored_df.columns
            if name not in (*expected_df.columns, DELETED, WRITE_NO)
        ]
        joined_df = select_columns(expected_df, *self.keys, _expected=row_expr).join(
            select_columns(
                stored_df,
                *self.keys,
                *extra_columns,
                _stored=f"if({DELETED}, NULL, {row_expr})",
            ),
            self.keys,
            "full",
        )
        column_exprs = {
            name: f"_expected.{ident(name)}"
            for name in expected_df.columns
            if name not in self.keys
        }
        for name in extra_columns:
            column_exprs[name] = (
                POSITION
                if name == POSITION
                else f"if(_stored IS NULL, NULL, {ident(name)})"
            )
        diff_df = select_columns(
            joined_df.filter("NOT _expected <=> _stored"),
            *self.keys,
            **column_exprs,
            **{DELETED: "_expected IS NULL"},
        )
        return self.upsert(diff_df, unique=True)

    def read(self) -> DataFrame:
        """Return the current rows without metadata columns."""
        return self.live_versions().drop(*METADATA_COLUMNS)

    def live_versions(self) -> DataFrame:
        """Return the current rows with their metadata columns."""
        return self.versions().filter(f"NOT {DELETED}")

    def versions(self, keys: KeySet | None = None) -> DataFrame:
        """Return the latest version per key, including tombstones, optionally filtered by ``keys``."""
        parts = self._existing_parts()
        if keys is None:
            return self._all_versions(parts)
        if not set(keys.columns) <= set(self.keys):
            raise ValueError(
                f"{keys.columns} are not among the key columns {self.keys}"
            )
        matched_df = keys.select(self._scan(parts))
        return self._winners(matched_df) if len(parts) > 1 else matched_df

    def _all_versions(self, parts: Sequence[Part]) -> DataFrame:
        """Merge all parts. If the base part is large and few keys changed, avoid shuffling its unchanged rows."""
        base_size, *delta_sizes = (self.folder.size_of(part.name) for part in parts)
        if delta_sizes and base_size > _LARGE_BASE_RATIO * sum(delta_sizes):
            delta_df = self._scan(parts[1:])
            changed_keys = KeySet(select_columns(delta_df, *self.keys))
            if changed_keys.is_small:
                base_df = self._scan(parts[:1], delta_df.schema)
                unchanged_df = base_df.join(
                    F.broadcast(changed_keys.values), self.keys, "anti"
                )
                return self._winners(
                    delta_df.unionByName(changed_keys.select(base_df))
                ).unionByName(unchanged_df)
        return self._folded(parts)

    def _stored_schema(self) -> StructType:
        parts = self.parts()
        return self._schema_of(parts[-1]) if parts else StructType()

    def _versions(
        self, df: DataFrame, write_no: int, unique: bool, stored_schema: StructType
    ) -> DataFrame:
        if (
            stored_schema.names
            and stored_schema[WRITE_NO].metadata["keys"] != self.keys
        ):
            raise ValueError(
                f"{self.folder.path} is keyed on {stored_schema[WRITE_NO].metadata['keys']}, not on {self.keys}"
            )
        column_exprs = build_conform_exprs(df, stored_schema)
        column_exprs |= {
            name: ident(name) for name in df.columns if name not in column_exprs
        }
        if DELETED not in df.columns:
            column_exprs[DELETED] = "FALSE"
        column_exprs.pop(WRITE_NO, None)
        for key in self.keys:
            if key not in df.columns:
                raise LookupError(f"the rows lack the key column {key}")
            column_exprs[key] = _require_not_null(
                key,
                column_exprs[key],
                (stored_schema if key in stored_schema.names else df.schema)[
                    key
                ].dataType,
            )
        versions = select_columns(df, **column_exprs)
        if not unique:
            versions = (
                self._winners(versions)
                if POSITION in df.columns
                else versions.dropDuplicates(self.keys)
            )
        return versions.select(
            "*", F.expr(f"{write_no}L").alias(WRITE_NO, metadata={"keys": self.keys})
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            versions,
            self.keys,
            [name for name in (POSITION, WRITE_NO) if name in versions.columns],
        )


def _require_not_null(key: str, value_expr: str, data_type: DataType) -> str:
    """Build an expression that raises an error on a null key.

    The fallback is unreachable, but makes Spark declare the column as required in the Parquet files.
    """
    fallback = {"bigint": "0L", "int": "0", "string": "''"}.get(
        data_type.simpleString(), "NULL"
    )
    return f"coalesce({value_expr}, raise_error({literal(f'key column {key} is null')}), {fallback})"
