"""A table that writes each batch to its own directory."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide import settings
from rowtide.filesystem import Folder, escape_glob
from rowtide.functions.sql import ident

CompactFn = Callable[[DataFrame], DataFrame]

_PART_NAME = re.compile(r"(part-(\d+)-(\d+)-[0-9a-f]+-(.*))/_SUCCESS")

# Compaction includes an older part only if it is at most this many times the total size of the newer parts.
_SIZE_RATIO = 2


class Part(NamedTuple):
    """A table subdirectory containing the writes with sequence numbers ``first`` through ``last``."""

    last: int
    first: int
    label: str
    name: str


class BatchTable:
    """A single-writer table stored as a directory of parts. Write cost scales with batch size, not table size.

    A part is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial batch and nothing
    is overwritten. Writes are idempotent by label: a committed batch that is replayed after a failure is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_fn: CompactFn = lambda df: df,
        file_format: str = "parquet",
        *,
        sorted_by: str | None = None,
    ):
        """``compact_fn`` merges the rows of several parts; it must give the same result when applied incrementally.

        Files are sorted by the ``sorted_by`` column, so that scans filtering on it can skip most pages.
        """
        self.spark = spark
        self.folder = Folder(spark, path)
        self._fold = compact_fn
        self._format = file_format
        self._sorted_by = sorted_by
        self._newest_schema: tuple[Part, StructType] | None = None
        self._written_here: set[Part] = set()
        self._folded_at: dict[Part, float] = {}

    def exists(self) -> bool:
        return bool(self.parts())

    def parts(self) -> list[Part]:
        """Return the table's active parts, oldest first."""
        active_parts: list[Part] = []
        for part in reversed(self._complete_parts()):
            if not active_parts or part.last < active_parts[-1].first:
                active_parts.append(part)
        return active_parts[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of parts replaced by compaction, which can be deleted once no reader is using them."""
        active_parts = self.parts()
        return [
            self._path(part)
            for part in self._complete_parts()
            if part not in active_parts
        ]

    def read(self) -> DataFrame:
        return self._folded(self._existing_parts())

    def stored(self) -> DataFrame:
        """Return the rows of all active parts without merging them."""
        return self._scan(self._existing_parts())

    def stored_before(self, label: str) -> DataFrame | None:
        """Return the unmerged rows stored before batch ``label``, whether or not that batch has been written."""
        parts = self.parts()
        earlier_parts = [part for part in parts if part.label != label]
        return (
            self._scan(earlier_parts, self._schema_of(parts[-1]))
            if earlier_parts
            else None
        )

    def batch(self, label: str) -> DataFrame | None:
        """Return the rows of batch ``label``, or None if it has not been written or was already compacted."""
        return next(
            (self._scan([part]) for part in self.parts() if part.label == label), None
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write an already merged batch unless its label exists. Return the batch as stored."""
        return self._add(lambda write_seq: df, label)

    def compact(self) -> None:
        """Compact all parts into one, so that reads need no shuffle."""
        if len(parts := self.parts()) > 1:
            self._merge(parts)

    def _add(
        self,
        build_batch: Callable[[int], DataFrame],
        label: str | None,
        *,
        replace: bool = False,
    ) -> DataFrame:
        parts = self.parts()
        if matching_parts := [part for part in parts if part.label == label]:
            return self._scan(matching_parts)
        if (
            not replace
            and len(parts) > 1
            and len(parts) >= settings.parts_before_compaction(self.spark)
        ):
            self._merge(self._newest_of_like_size(parts))
            parts = self.parts()
        write_seq = parts[-1].last + 1 if parts else 0
        return self._scan(
            [
                self._write(
                    build_batch(write_seq),
                    write_seq,
                    label or "load",
                    parts if replace else [],
                )
            ]
        )

    def _newest_of_like_size(self, parts: Sequence[Part]) -> Sequence[Part]:
        """Select the newest parts for size-tiered compaction, so that large old parts are rarely rewritten."""
        sizes = [self.folder.size_of(part.name) for part in parts]
        eligible_starts = (
            start
            for start in range(len(parts) - 2)
            if sizes[start] <= _SIZE_RATIO * sum(sizes[start + 1 :])
        )
        return parts[next(eligible_starts, len(parts) - 2) :]

    def _merge(self, newest_parts: Sequence[Part]) -> None:
        self._write(
            self._folded(newest_parts),
            newest_parts[-1].last + 1,
            "compacted",
            newest_parts,
        )

    def _write(
        self, df: DataFrame, write_seq: int, label: str, replaced_parts: Sequence[Part]
    ) -> Part:
        first_seq = replaced_parts[0].first if replaced_parts else write_seq
        part = Part(
            write_seq,
            first_seq,
            label,
            f"part-{first_seq:08d}-{write_seq:08d}-{uuid.uuid4().hex[:8]}-{label}",
        )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "ignoreNullFields": "false",
        }
        if self._sorted_by:
            # Loads and compactions produce large parts, so range partitioning into non-overlapping files pays off.
            sort_column = ident(self._sorted_by)
            is_large = replaced_parts or label == "load"
            df = (
                df.repartitionByRange(sort_column) if is_large else df
            ).sortWithinPartitions(sort_column)
        df.write.save(self._path(part), self._format, **options)
        self._newest_schema = part, df.schema
        self._written_here.add(part)
        if replaced_parts:
            self._expire(replaced_parts)
        return part

    def _expire(self, replaced_parts: Sequence[Part]) -> None:
        """Delete replaced parts after the retention period. Only parts written by this instance are deleted."""
        now = time.monotonic()
        retention = settings.retention_seconds(self.spark)
        for part in [
            part
            for part, replaced_at in self._folded_at.items()
            if now - replaced_at >= retention
        ]:
            self.folder.remove(part.name)
            del self._folded_at[part]
        self._folded_at.update(
            dict.fromkeys(self._written_here.intersection(replaced_parts), now)
        )
        self._written_here.difference_update(replaced_parts)

    def _complete_parts(self) -> list[Part]:
        matches = filter(
            None, map(_PART_NAME.fullmatch, self.folder.glob("part-*/_SUCCESS"))
        )
        return sorted(
            Part(int(match[3]), int(match[2]), match[4], match[1]) for match in matches
        )

    def _existing_parts(self) -> list[Part]:
        if not (parts := self.parts()):
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return parts

    def _folded(self, parts: Sequence[Part]) -> DataFrame:
        df = self._scan(parts)
        return self._fold(df) if len(parts) > 1 else df

    def _scan(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read parts, by default with the newest part's schema. Columns missing from older parts are null."""
        paths = [escape_glob(self._path(part)) for part in parts]
        return self.spark.read.load(
            paths, self._format, schema or self._schema_of(parts[-1])
        )

    def _schema_of(self, part: Part) -> StructType:
        cached = self._newest_schema
        if cached is None or cached[0] != part:
            cached = self._newest_schema = (
                part,
                self.spark.read.load(
                    escape_glob(self._path(part)), self._format
                ).schema,
            )
        return cached[1]

    def _path(self, part: Part) -> str:
        return f"{self.folder.path}/{part.name}"
