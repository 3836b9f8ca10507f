"""Cogroup two streams of key/value lines by session window, as a grouped full outer join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.functions.sql import let, literal
from rowtide.operators.rows import aggregate, extend, select_columns, update
from rowtide.operators.sessions import LAST, START, SessionSummary

# Report format: a header for each side, and the key/value separator.
LEFT_HEADER = "data stream first:\n"
RIGHT_HEADER = "data stream second:\n"
ARROW = "=>"

# Number of a session's lines expanded into running results per unit of work.
_LINES_PER_CHUNK = 256

_LINE_ID = "xxhash64(side, line_no)"
_VALUES = {
    f"{side}_values": f"filter(lines, _line -> _line.side = '{side}').line_value"
    for side in ("left", "right")
}


@dataclass(frozen=True)
class LineCogroup:
    """Collects each session's lines, ordered by arrival time, then side (left first), then line number."""

    gap_seconds: int = 30

    @property
    def summary(self) -> SessionSummary:
        """Session summary with one row per line, so a stored session grows only by the newly arrived lines."""
        return SessionSummary(
            "line_key",
            {"line_value": "max(line_value)"},
            ("side", "line_no"),
            self.gap_seconds,
        )

    def pieces(self, lines: DataFrame) -> DataFrame:
        columns = {name: name for name in ("line_key", "side", "line_no", "line_value")}
        return self.summary.pieces(lines, "arrived_at", _LINE_ID, **columns)

    def sessions(self, lines: DataFrame) -> DataFrame:
        """Sessionize stored, parsed lines as input for ``final`` and ``running``."""
        return self.gathered(self.summary.place(self.pieces(lines)))

    def gathered(self, summary_df: DataFrame, is_new: str = "TRUE") -> DataFrame:
        """Aggregate ``summary`` rows into one row per session, with its ``lines`` and its first new line."""
        line_expr = f"struct({LAST} AS at, side, line_no, line_value)"
        aggregations = {
            "lines": f"sort_array(collect_list({line_expr}))",
            "first_new": f"min({line_expr}) FILTER (WHERE {is_new})",
        }
        return aggregate(
            summary_df, [START, "line_key"], **{LAST: f"max({LAST})"}, **aggregations
        )

    def final(self, sessions: DataFrame) -> DataFrame:
        """Return each session's bounds, ``left_values`` and ``right_values``. Either array may be empty."""
        return select_columns(sessions, "line_key", **self.summary.bounds, **_VALUES)

    def running(self, sessions: DataFrame) -> DataFrame:
        """Return one row per line with both sides' values up to and including that line.

        Output starts at each session's first new line. Its size is quadratic in the session length, so long
        sessions are split into chunks and repartitioned across tasks.
        """
        new_line_counts = f"filter(concat({_running_counts('left')}, {_running_counts('right')}), _at -> _at.n_left + _at.n_right >= _from)"
        counts_expr = let("_from", "array_position(lines, first_new)", new_line_counts)
        with_counts = select_columns(
            sessions, "line_key", START, **_VALUES, tallies=counts_expr
        )
        chunk_starts = extend(
            with_counts,
            chunk=f"explode(sequence(1, size(tallies), {_LINES_PER_CHUNK}))",
        )
        chunks = update(
            chunk_starts, tallies=f"slice(tallies, chunk, {_LINES_PER_CHUNK})"
        )
        return select_columns(
            chunks.repartition("line_key", START, "chunk").selectExpr(
                "*", "inline_outer(tallies)"
            ),
            "side",
            "line_no",
            "line_key",
            session_start=self.summary.bounds["session_start"],
            left_values="slice(left_values, 1, n_left)",
            right_values="slice(right_values, 1, n_right)",
        )


@dataclass(frozen=True)
class ValueBalance:
    """Counts each value's occurrences per side and session, without collecting a whole session in one task."""

    gap_seconds: int = 30

    @property
    def summary(self) -> SessionSummary:
        counts = {"n_left": "sum(n_left)", "n_right": "sum(n_right)"}
        return SessionSummary("line_key", counts, ("line_value",), self.gap_seconds)

    def pieces(self, lines: DataFrame) -> DataFrame:
        counts = {
            f"n_{side}": f"if(side = '{side}', 1L, 0L)" for side in ("left", "right")
        }
        return self.summary.pieces(
            lines,
            "arrived_at",
            _LINE_ID,
            line_key="line_key",
            line_value="line_value",
            **counts,
        )

    def unmatched(self, sessions: DataFrame) -> DataFrame:
        """Return the values whose left and right counts differ within a session."""
        return sessions.filter("n_left != n_right").selectExpr(
            "line_key",
            f"{self.summary.bounds['session_start']} AS session_start",
            "line_value",
            "n_left",
            "n_right",
        )


def with_report(cogroups: DataFrame) -> DataFrame:
    """Add a ``report`` column with each side's header and ``key=>value`` items. Only left items end in a newline."""
    item_prefix = f"concat(line_key, {literal(ARROW)})"

    def format_section(header: str, values: str, terminator: str) -> str:
        item_suffix = literal(terminator)
        items = f"concat({item_prefix}, array_join({values}, concat({item_suffix}, {item_prefix})), {item_suffix})"
        return f"{literal(header)}, if(size({values}) = 0, '', {items})"

    left = format_section(LEFT_HEADER, "left_values", "\n")
    right = format_section(RIGHT_HEADER, "right_values", "")
    return extend(cogroups, report=f"concat({left}, {right})")


def _running_counts(side: str) -> str:
    """Build an expression for the cumulative left and right counts at each of a session's lines from ``side``."""
    indexed_lines = "transform(lines, (_line, _place) -> struct(_line.side, _line.line_no, _place AS place))"
    n_same_side = "_rank + 1"
    n_other_side = "_line.place - _rank"
    n_left, n_right = (
        (n_same_side, n_other_side) if side == "left" else (n_other_side, n_same_side)
    )
    counts_expr = (
        f"struct(_line.side, _line.line_no, {n_left} AS n_left, {n_right} AS n_right)"
    )
    return f"transform(filter({indexed_lines}, _line -> _line.side = '{side}'), (_line, _rank) -> {counts_expr})"
