"""Combine and parse two streams of ``key,value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.operators.rows import ValidationResult, extend, select_columns

# A valid line has at least one non-comma character after its first comma.
_WELL_FORMED = r"line_text RLIKE '\\A[^,]*+,++[^,]'"


def with_arrival_time(text_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``arrived_at`` to a socket or text file stream of ``value`` lines.

    Spark checkpoints this timestamp, so a retried batch gets the same value. Its resolution is limited to
    the batch interval, which should therefore be well below the session gap.
    """
    return select_columns(text_df, arrived_at="current_timestamp()", line_text="value")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, if missing, to a batch from ``with_arrival_time``. It increases within and across batches."""
    if "line_no" in lines.columns:
        return lines
    batch_offset = f"cast(unix_millis(arrived_at) AS decimal(15, 0)) * {10**19}BD"
    return extend(lines, line_no=f"{batch_offset} + monotonically_increasing_id()")


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames of ``line_no``, ``arrived_at`` and ``line_text``, tagging each row with its ``side``."""
    return extend(left, side="'left'").unionByName(extend(right, side="'right'"))


def parse_lines(lines: DataFrame, *, strict: bool = False) -> ValidationResult:
    """Split lines on commas into ``line_key`` and ``line_value``, ignoring any extra fields.

    Whitespace is preserved, and either field may be empty. If ``strict`` is set, a malformed line fails the job.
    """
    valid_condition = _WELL_FORMED
    if strict:
        valid_condition = f"if({valid_condition}, TRUE, raise_error(concat('malformed ', side, ' line ', line_no)))"
    parsed_df = select_columns(
        lines.filter(valid_condition),
        "side",
        "line_no",
        "arrived_at",
        line_key="substring_index(line_text, ',', 1)",
        line_value="substring_index(substring_index(line_text, ',', 2), ',', -1)",
    )
    return ValidationResult(
        parsed_df, lines.filter(f"NOT coalesce({_WELL_FORMED}, FALSE)")
    )
