"""Checkpoint, state and trigger configuration for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import SnapshotPosition, SourceTable
from rowtide.filesystem import Folder, escape_path_segment
from rowtide.sinks.append_table import AppendTable, DedupJournal

# Applied to the query's cloned session. Cached batches are mostly JSON text, which the in-memory columnar
# encodings cannot compress. TIMESTAMP_MICROS has Parquet statistics, unlike Spark's default timestamp type.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint for a single job. A job restarted with the same ``path`` resumes where it stopped."""

    spark: SparkSession
    path: str
    interval: str = "60 seconds"
    """Trigger interval: how often a micro-batch is run and checkpointed."""
    drain: bool = False
    """Process the currently available input and then stop, instead of running indefinitely."""
    quarantine_path: str | None = None
    """Location for rejected rows. Defaults to ``quarantine`` under ``path``."""
    reader: str = "stream"
    """Subdirectory of ``path`` that stores the input offsets."""

    def follow(
        self, stream: DataFrame, apply_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``apply_batch`` with each batch and its label. After a failure, the last batch is replayed with the same label."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for name, value in _BATCH_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            apply_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.path}/{self.reader}"
        )
        query = writer.trigger(**trigger).start()
        if self.drain:
            query.awaitTermination()
        return query

    def has_read(self) -> bool:
        """Return whether the job has recorded offsets for at least one batch."""
        return bool(
            Folder(self.spark, f"{self.path}/{self.reader}").glob("offsets/[0-9]*")
        )

    def from_the_start(self) -> Progress:
        """Return a checkpoint for a one-off replay of all available input, leaving the job's own offsets unchanged."""
        return replace(self, drain=True, reader=f"passes/{uuid.uuid4().hex}")

    def state_path(self, name: str) -> str:
        """Return the path for a state table, which is only valid together with this checkpoint."""
        return f"{self.path}/state/{escape_path_segment(name)}"

    def journal(
        self, name: str, keys: Sequence[str], arrival_micros_column: str
    ) -> DedupJournal:
        """Return a deduplication journal in this job's state, with rows timestamped by ``arrival_micros_column``."""
        return DedupJournal(
            self.spark, self.state_path(name), keys, arrival_micros_column
        )

    def quarantine(self, keys: Sequence[str] = ("seq",)) -> AppendTable:
        return AppendTable(
            self.spark, self.quarantine_path or f"{self.path}/quarantine", keys
        )

    def saved_mark(self, table: SourceTable) -> SnapshotPosition | None:
        """Return the table's latest snapshot position, or None if no snapshot has been loaded."""
        positions = [
            SnapshotPosition(*map(int, name.split("_")[1:]))
            for name in self._marks(table).glob("mark_*")
        ]
        return max(positions, key=lambda position: position.seq, default=None)

    def save_mark(self, table: SourceTable, position: SnapshotPosition) -> None:
        # Encode the position in the name of an empty file so it cannot be partially written.
        self._marks(table).touch(f"mark_{position.seq}_{position.micros}")

    def _marks(self, table: SourceTable) -> Folder:
        return Folder(
            self.spark, f"{self.path}/snapshots/{escape_path_segment(table.path)}"
        )
