"""Sessionize events by key, starting a new session whenever the inactivity gap is exceeded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.functions.sql import ident
from rowtide.functions.temporal import MICROS_PER_SECOND
from rowtide.operators.ordered import KeyedWindow, highest
from rowtide.operators.rows import aggregate, select_columns, update

START, LAST = "start_micros", "last_micros"


@dataclass(frozen=True)
class SessionSummary:
    """Per-session aggregates, defined so that summaries can be merged incrementally.

    A *partial session* is a row with the key, the first and last arrival in ``start_micros`` and ``last_micros``,
    the ``grain`` columns and the measures. Single events and merged rows are both partial sessions, which
    lets a late event join, or bridge, sessions that were already aggregated.
    """

    key: str
    measures: Mapping[str, str]
    """Maps each measure column to the aggregate expression that merges it."""
    grain: tuple[str, ...] = ()
    """Columns that split a session's summary into several rows."""
    gap_seconds: int = 30

    @property
    def gap_micros(self) -> int:
        return self.gap_seconds * MICROS_PER_SECOND

    @property
    def row_key(self) -> list[str]:
        return [START, self.key, *self.grain]

    @property
    def bounds(self) -> dict[str, str]:
        """Expressions for the session start (first arrival) and end (last arrival plus the gap)."""
        return {
            "session_start": f"timestamp_micros({START})",
            "session_end": f"timestamp_micros({LAST} + {self.gap_micros})",
        }

    def pieces(
        self, events: DataFrame, arrived_at: str, event_id: str, /, **values: str
    ) -> DataFrame:
        """Convert events to partial sessions. ``values`` gives the key, grain and measures; ``event_id`` breaks ties."""
        arrival_micros = f"unix_micros({ident(arrived_at)})"
        return select_columns(
            events,
            **values,
            **{START: arrival_micros, LAST: arrival_micros},
            event_id=event_id,
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge stored or cached partial sessions into one row per session and grain."""
        return self.combine(self.place(partials))

    def place(self, partials: DataFrame) -> DataFrame:
        """Set the start of each stored or cached partial session to the start of its full session.

        Partial sessions exactly one gap apart belong to the same session.
        """
        window = KeyedWindow.of(partials, [self.key], [START, "event_id"], stored=True)
        new_session_start = f"if(_reach + {self.gap_micros} >= {START}, NULL, {START})"
        scanned = (
            window.earlier(_reach=highest(LAST))
            .earlier(_opened=highest(new_session_start))
            .rows
        )
        return update(
            scanned, **{START: f"coalesce({new_session_start}, _opened)"}
        ).drop("_reach", "_opened")

    def combine(self, sessionized: DataFrame) -> DataFrame:
        """Merge the partial sessions that have the same start, key and grain."""
        return aggregate(
            sessionized, self.row_key, **{LAST: f"max({LAST})"}, **self.measures
        )
