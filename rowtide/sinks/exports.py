"""One-off exports for batch jobs. Each writer reads its output back and returns it as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.filesystem import escape_glob
from rowtide.operators.rows import select_columns


def export_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new directory as Parquet. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return select_columns(stored_df, *df.columns) if partition_by else stored_df


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory as JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(escape_glob(path), df.schema, mode="FAILFAST")


def export_lines(df: DataFrame, path: str) -> DataFrame:
    """Write a single string column to a new directory as text. Values must not contain line breaks."""
    df.write.text(path)
    return df.sparkSession.read.text(escape_glob(path), lineSep="\n").toDF(*df.columns)


def print_rows(df: DataFrame) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    for (line,) in df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(line)
