"""A date-partitioned table that supports overwriting a range of daily partitions."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.filesystem import Folder, escape_glob
from rowtide.functions.sql import ident, literal
from rowtide.operators.rows import select_columns


class DailyTable:
    """A plain Parquet table partitioned by day. Any Parquet reader can read it.

    Republishing a day replaces its partition, or drops it if the day now has no rows, and leaves other days untouched.
    No data is deleted: the previous partition is archived under ``_replaced``, which readers ignore.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._day_column = day_column
        self._schema: StructType | None = None

    def publish(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite the partitions from ``start_date`` to ``end_date``, inclusive, with the matching rows of ``df``.

        All partitions are staged before any is swapped in, so a failed Spark job leaves the table unchanged.
        """
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        partition_glob = f"{self._day_column}=*"
        staging_dir = f"_staged-{run_id}"
        in_range_df = df.filter(self._between(start_date, end_date))
        in_range_df.write.parquet(
            f"{self.folder.path}/{staging_dir}", partitionBy=[self._day_column]
        )
        for partition_dir in self.folder.glob(partition_glob):
            if (
                start_date
                <= date.fromisoformat(partition_dir.rpartition("=")[2])
                <= end_date
            ):
                self.folder.move(partition_dir, f"_replaced/{run_id}")
        for partition_dir in self.folder.glob(f"{staging_dir}/{partition_glob}"):
            self.folder.move(partition_dir, ".")
        self.folder.remove(staging_dir)
        self._schema = df.schema

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read the rows from ``start_date`` to ``end_date``, inclusive."""
        stored_df = self.spark.read.load(
            escape_glob(self.folder.path), "parquet", self._schema
        )
        columns = [name for name in stored_df.columns if name != self._day_column]
        return select_columns(
            stored_df.filter(self._between(start_date, end_date)),
            self._day_column,
            *columns,
        )

    def _between(self, start_date: date, end_date: date) -> str:
        return f"{ident(self._day_column)} >= {literal(start_date)} AND {ident(self._day_column)} <= {literal(end_date)}"
