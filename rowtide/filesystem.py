"""Directory operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import fnmatch
import re
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import SparkSession


def escape_path_segment(name: str) -> str:
    """Percent-encode a source identifier, such as a table name, for safe use as a single path segment."""
    return re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        statuses = self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string; a Py4J call per path would dominate the cost of large listings.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(jvm, "org.apache.commons.lang3.ArrayUtils")
            .toString(paths)[1:-1]
            .split(",")
        )
        relative_paths = (
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in listing
        )
        return sorted(fnmatch.filter(relative_paths, pattern))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._file_system.getContentSummary(
            self._hadoop_path(f"{self.path}/{name}")
        ).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._file_system.createNewFile(self._hadoop_path(f"{self.path}/{name}"))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(
            self._hadoop_path(f"{self.path}/{name}"), False
        )
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target_dir: str) -> None:
        """Move an entry into a subdirectory (``.`` for this directory), preserving its base name."""
        source = self._hadoop_path(f"{self.path}/{name}")
        parent = self._hadoop_path(f"{self.path}/{target_dir}")
        self._file_system.mkdirs(parent)
        if not self._file_system.rename(
            source, self._hadoop_path(parent, source.getName())
        ):
            raise OSError(f"could not move {name} to {target_dir} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created."""
        self._file_system.delete(self._hadoop_path(f"{self.path}/{name}"), True)
