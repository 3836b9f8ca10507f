"""Commit-on-success output helpers for binary files streamed by tasks and tables checkpointed by long jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rowtide.filesystem import Folder, escape_glob


def resolve_new_output_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output directory. Raise if it exists, so nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    return folder.uri()


def read_or_materialize(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table committed under ``path``, computing and writing it first if there is none.

    Each attempt writes to its own directory, so partial output from failed attempts is neither read nor deleted.
    """
    folder = Folder(spark, path)
    committed_attempts = [
        marker.partition("/")[0] for marker in folder.glob("attempt-*/_SUCCESS")
    ]
    table_path = f"{folder.path}/{min(committed_attempts, default=f'attempt-{uuid.uuid4().hex}')}"
    if not committed_attempts:
        compute().write.parquet(table_path)
    return spark.read.parquet(escape_glob(table_path))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def part_file_name(suffix: str) -> str:
    """Return the part file name for the current task's partition. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, then rename the file to ``name`` on success.

    Readers never see partial output from a failed attempt, and a retry commits to the same file name.
    """
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
