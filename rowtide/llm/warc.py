"""Reading and writing WARC files (ISO 28500).

Each record is a row with ``head`` (the version line and header fields, verbatim) and ``block`` (the content bytes).
Files are streamed one record at a time, so a task never has to hold a whole file in memory.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rowtide
from rowtide.filesystem import Folder
from rowtide.llm.storage import (
    create_file,
    resolve_new_output_path,
    open_file,
    part_file_name,
)
from rowtide.llm.tasks import TEXT_BYTES_AT_ONCE, limit_batch_size, map_partitions
from rowtide.operators.rows import select_columns

Fields = list[tuple[str, str]]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FIELD = re.compile(r"\n([^:\r\n]++):[ \t]*+([^\r\n]*+)")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"\r?\nContent-Length:[ \t]*(\d*)[^\r\n]*", re.IGNORECASE)


def field(name: str) -> Column:
    """Extract the first header field with the given name from the ``head`` column, or null if absent or empty."""
    return F.nullif(
        F.regexp_extract("head", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def parse_fields(head: str) -> Fields:
    """Parse the ``name: value`` lines after the first line of a WARC or HTTP header, keeping order and duplicates."""
    return [
        (name, value.rstrip())
        for name, value in _FIELD.findall(_LINE_CONTINUATION.sub(" ", head))
    ]


def format_head(fields: Iterable[tuple[str, object]]) -> str:
    """Format a WARC record header, omitting fields whose value is None."""
    return "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields if value is not None),
        ]
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``offset``, ``head`` and ``block`` of each record in a file, folder or glob, gzipped or not.

    ``offset`` is the byte position to seek to for the record, or null if the record starts inside a gzip member.
    A truncated or non-WARC file raises an error that includes its path.
    """

    def read_partition(batches):
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            buffered_rows, buffered_bytes = [], 0
            for offset, head, block in _read_records(uri):
                buffered_rows.append((uri, offset, head, block))
                if (
                    buffered_bytes := buffered_bytes + len(head) + len(block)
                ) >= TEXT_BYTES_AT_ONCE:
                    yield list(zip(*buffered_rows))
                    buffered_rows, buffered_bytes = [], 0
            if buffered_rows:
                yield list(zip(*buffered_rows))

    # With the content column pruned, the binaryFile source only lists the files and assigns them to tasks by size.
    files = spark.read.load(path, format="binaryFile").select("path")
    return map_partitions(
        files, read_partition, "file string, offset long, head string, block binary"
    )


def write_warc(
    records: DataFrame, path: str, *, extension: str = "'warc'", level: int = 4
) -> None:
    """Write records to a new folder, one gzip member per record. Each file starts with a ``warcinfo`` record.

    Each partition writes one file per value of the SQL expression ``extension``. ``Content-Length`` is set from
    the block. A null block is written as empty, and a null head gets only the version line and ``Content-Length``.
    """
    folder = resolve_new_output_path(records.sparkSession, path)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def compress_record(head: str, block: bytes) -> bytes:
        header_bytes = f"{_CONTENT_LENGTH.sub('', head.rstrip())}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        return zlib.compress(
            b"".join((header_bytes, block, b"\r\n\r\n")), level, _GZIP_WBITS
        )

    def write_partition(batches):
        streams = {}
        with ExitStack() as stack:
            for batch in limit_batch_size(batches, "block"):
                for suffix, head, block in zip(
                    *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
                ):
                    if suffix not in streams:
                        streams[suffix] = stack.enter_context(
                            create_file(
                                folder, file_name := part_file_name(f".{suffix}.gz")
                            )
                        )
                        streams[suffix].write(
                            compress_record(*_build_warcinfo(folder, file_name, now))
                        )
                    streams[suffix].write(compress_record(head, block))
        yield [[len(streams)]]

    output_df = select_columns(
        records,
        kind=extension,
        head="coalesce(head, 'WARC/1.1')",
        block="coalesce(block, X'')",
    )
    map_partitions(output_df, write_partition, "n_files int").write.save(
        format="noop", mode="append"
    )
    Folder(records.sparkSession, folder).touch("_SUCCESS")


def _build_warcinfo(folder: str, file_name: str, date: str) -> tuple[str, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{file_name}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return (
        format_head(fields.items()),
        f"software: rowtide/{rowtide.__version__}\r\nformat: WARC 1.1\r\n".encode(),
    )


def _read_records(uri: str) -> Iterator[tuple[int | None, str, bytes]]:
    with io.BufferedReader(open_file(uri)) as source:
        gzip_reader = (
            _GzipMemberReader(source) if source.peek(2)[:2] == b"\x1f\x8b" else None
        )
        stream, position = (
            io.BufferedReader(gzip_reader, 1 << 16) if gzip_reader else source
        ), 0
        try:
            while line := stream.readline(1 << 16):
                start, position, lines = position, position + len(line), [line]
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError("no record starts here")
                while lines[-1].strip(b"\r\n"):
                    lines.append(stream.readline())
                head = b"".join(lines).decode(errors="replace").rstrip("\r\n")
                length_match = _CONTENT_LENGTH.search(head)
                if not length_match or len(
                    block := stream.read(int(length_match[1]))
                ) < int(length_match[1]):
                    raise ValueError("the record is cut off")
                position += sum(map(len, lines[1:])) + len(block)
                yield (
                    gzip_reader.offsets.pop(start, None) if gzip_reader else start
                ), head, block
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{uri} is damaged after {position} bytes of records: {error}"
            ) from error


class _GzipMemberReader(io.RawIOBase):
    """Reads concatenated gzip members. ``offsets`` maps each member's uncompressed offset to its compressed offset."""

    def __init__(self, stored: io.BufferedReader):
        self.offsets: dict[int, int] = {}
        self._stored = stored
        self._pending = b""
        self._member = None
        self._n_read = 0
        self._n_inflated = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data:
            if not self._pending:
                self._pending = self._stored.read(1 << 14)
                self._n_read += len(self._pending)
            at_eof = not self._pending
            if self._member is None or self._member.eof:
                if at_eof:
                    return 0
                self._member = zlib.decompressobj(_GZIP_WBITS)
                self.offsets[self._n_inflated] = self._n_read - len(self._pending)
            data = self._member.decompress(self._pending, len(buffer))
            self._pending = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if at_eof and not (data or self._member.eof):
                raise ValueError("the last gzip member is cut off")
        buffer[: len(data)] = data
        self._n_inflated += len(data)
        return len(data)
