"""Append-only tables that deduplicate rows by key on insert."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.filesystem import Folder, escape_glob
from rowtide.functions.sql import ident, literal
from rowtide.operators.rows import extend, select_columns
from rowtide.operators.skew import covering_range_predicate
from rowtide.sinks.batch_table import BatchTable

_PERIOD = "period"


def unseen(
    df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Deduplicate ``df`` by key and drop the rows whose key is already in ``stored_df``.

    ``stamp`` names an integer column that increases over time and is equal across duplicates. Only the stored files
    whose stamp range overlaps that of ``df`` are read, so deduplication needs no watermark or unbounded state.
    """
    deduped_df = df.dropDuplicates(list(keys))
    if stored_df is None:
        return deduped_df
    stored_keys_df = select_columns(
        stored_df.filter(covering_range_predicate(df, stamp)), *keys
    ).distinct()
    return select_columns(
        deduped_df.join(stored_keys_df, list(keys), "anti"), *df.columns
    )


class AppendTable:
    """A plain Parquet directory written with insert-only merges. Any Parquet reader can read it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        stamp: str | None = None,
        partition_by: Sequence[str] = (),
        stamps_per_folder: int | None = None,
    ):
        """``stamp`` defaults to the first key column; see ``unseen`` for its requirements.

        With ``stamps_per_folder``, each partition is subpartitioned by ``period``, a range of that many stamp values.
        An insert then scans only the periods it touches, so its cost does not grow with the table's history. To avoid
        small files, a backfill writes all but its latest period to a single partition named ``<first>..<last>``.
        """
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keys = keys
        self._stamp = stamp or keys[0]
        self._partition_by = list(partition_by)
        self._stamps_per_folder = stamps_per_folder
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return self.folder.exists()

    def insert(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table. Retrying a failed write adds only the missing rows."""
        self._schema = df.schema
        if self._stamps_per_folder is None:
            stored_df = self.read() if self.exists() else None
            partition_columns = self._partition_by
        else:
            period_expr = (
                f"coalesce({ident(self._stamp)} div {self._stamps_per_folder}, 0)"
            )
            periods = sorted(
                period for (period,) in df.selectExpr(period_expr).distinct().collect()
            )
            df = extend(df, **{_PERIOD: _span_name(period_expr, periods)})
            stored_df = self._stored_in(periods, df.schema)
            partition_columns = [*self._partition_by, _PERIOD]
        new_df = unseen(df, stored_df, self._keys, self._stamp)
        new_df.write.parquet(
            self.folder.path, mode="append", partitionBy=partition_columns or None
        )

    def read(self) -> DataFrame:
        df = self.spark.read.load(
            escape_glob(self.folder.path), "parquet", self._schema
        )
        return df if self._stamps_per_folder is None else df.drop(_PERIOD)

    def _stored_in(
        self, periods: Collection[int], schema: StructType
    ) -> DataFrame | None:
        """Read the partitions that cover any of ``periods``, or return None if there are none."""
        partition_dirs = self.folder.glob(
            "/".join(f"{column}=*" for column in [*self._partition_by, _PERIOD])
        )
        paths = [
            escape_glob(f"{self.folder.path}/{name}")
            for name in partition_dirs
            if _covers_any_period(name, periods)
        ]
        return (
            self.spark.read.load(paths, "parquet", schema, basePath=self.folder.path)
            if paths
            else None
        )


class DedupJournal(BatchTable):
    """Records the rows first seen in each batch, for jobs that must not double count."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], stamp: str):
        super().__init__(spark, path, sorted_by=stamp)
        self._keys = keys
        self._stamp = stamp

    def unseen(self, df: DataFrame, label: str) -> DataFrame:
        """Return the deduplicated rows of batch ``label`` that no other batch has recorded."""
        return unseen(df, self.stored_before(label), self._keys, self._stamp)

    def record(self, df: DataFrame, label: str) -> DataFrame:
        """Store and return a batch's unseen rows. A replayed batch returns the same rows."""
        return self.append(self.unseen(df, label), label)


def _span_name(period_expr: str, periods: Sequence[int]) -> str:
    """Build the SQL expression for a row's period partition, given all of the insert's ``periods``, ascending."""
    period_string_expr = f"CAST({period_expr} AS STRING)"
    if len(periods) < 3:
        return period_string_expr
    return f"if({period_expr} = {periods[-1]}, {period_string_expr}, {literal(f'{periods[0]}..{periods[-2]}')})"


def _covers_any_period(partition_dir: str, periods: Collection[int]) -> bool:
    bounds = [int(bound) for bound in partition_dir.rpartition("=")[2].split("..")]
    return any(bounds[0] <= period <= bounds[-1] for period in periods)
