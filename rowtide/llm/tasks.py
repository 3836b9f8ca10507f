"""Helpers for running Arrow functions on executors in batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rowtide
from rowtide.filesystem import Folder
from rowtide.llm.arrays import slice_by_size
from rowtide.operators.rows import aggregate
from rowtide.workspace import scratch_path

Columns = Sequence[pa.Array | np.ndarray | list]
"""Result rows in columnar form: one array or list per column of the declared schema."""

TEXT_BYTES_AT_ONCE = 2 << 20

_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(rowtide.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "library"))
    folder.write("rowtide-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/rowtide-tasks.zip")
    _shipped_to.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to each partition's iterator of Arrow batches."""
    to_batch = _batch_maker(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to batches limited to a few megabytes of the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, limit_batch_size(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply a function to each group. The caller must bound the group size."""
    to_batch = _batch_maker(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply a function to each pair of groups, as in ``map_groups``."""
    to_batch = _batch_maker(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            to_batch(func(left_group, right_group))
        ),
        schema,
    )


def sum_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum fixed-size count vectors element-wise, first within each partition and then across partitions."""

    def sum_partition(batches):
        total = sum(func(batches), np.zeros(size, np.int64))
        yield np.flatnonzero(total), total[total != 0]

    sums = aggregate(
        map_partitions(df, sum_partition, "at int, n long"), ["at"], n="sum(n)"
    ).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return total


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, TEXT_BYTES_AT_ONCE)
        )


def _batch_maker(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return to_batch
