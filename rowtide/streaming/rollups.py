"""Running aggregates over a change stream, counting each change exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.capture import row_changes
from rowtide.operators.rows import extend, select_columns
from rowtide.operators.traffic import Rollup
from rowtide.sinks.batch_table import BatchTable
from rowtide.streaming.progress import Progress
from rowtide.workspace import run_in_parallel


class RollupTable(BatchTable):
    """Per-batch partial aggregates, merged on read. Scoped to a single job's checkpoint."""

    def __init__(self, progress: Progress, rollup: Rollup):
        super().__init__(progress.spark, progress.state_path("rollup"), rollup.merge)
        self._progress, self._rollup = progress, rollup

    def follow(self, feed: DataFrame) -> StreamingQuery:
        journal = self._progress.journal("seen", ["seq"], "arrived_micros")

        def process_batch(changes: DataFrame, label: str) -> None:
            append_rollup = partial(
                self.append, self._rollup.of(journal.unseen(changes, label)), label
            )
            append_journal = partial(
                journal.append, select_columns(changes, "seq", "arrived_micros"), label
            )
            run_in_parallel(self.spark, [append_rollup, append_journal])

        headers = row_changes(feed).drop("before_image", "after_image", "ddl")
        return self._progress.follow(
            extend(headers, arrived_micros="unix_micros(arrived_at)"), process_batch
        )
