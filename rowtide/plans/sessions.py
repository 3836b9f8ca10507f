"""Plans that group streams by key into session windows with a 30-second gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.cogroup import LineCogroup, ValueBalance, with_report
from rowtide.operators.gap_fit import fit_session_gap
from rowtide.operators.rows import select_columns
from rowtide.plans.billing import BillingRun
from rowtide.sinks.batch_table import BatchTable
from rowtide.sources.lines import union_sides, parse_lines
from rowtide.streaming.sessions import (
    REPORT_KEYS,
    EditSessions,
    SessionTable,
    process_line_streams,
    report_arrivals,
    track_line_sessions,
)

_SIDES = ("left_lines", "right_lines")


def session_cogroup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume two key/value text streams and, for each record, write a report of both sides of its session."""
    run = BillingRun(spark, folder)
    report_arrivals(*map(run.stream, _SIDES), run.output("reports"), run.progress())
    return run.keyed_table("reports", REPORT_KEYS).read()


def key_value_lines(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse two text streams into keys and values. Malformed lines are quarantined, or fail a ``strict`` run."""
    run = BillingRun(spark, folder)
    parsed_table = BatchTable(spark, run.output("lines"))
    process_line_streams(
        *map(run.stream, _SIDES), run.progress(), parsed_table.append, strict=strict
    )
    return parsed_table.read()


def session_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Collect both streams' values per key and session, as a grouped full outer join."""
    cogroup = LineCogroup()
    return cogroup.final(
        cogroup.gathered(_run_session_tracking(BillingRun(spark, folder), cogroup))
    )


def session_unmatched_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the values whose counts differ between the two streams within a session."""
    balance = ValueBalance()
    return balance.unmatched(_run_session_tracking(BillingRun(spark, folder), balance))


def session_cogroup_running(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored lines and return, for each record, the cumulative values on both sides of its session."""
    cogroup = LineCogroup()
    return cogroup.running(
        cogroup.sessions(_read_parsed_lines(BillingRun(spark, folder)))
    )


def cogroup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Render each session of the stored lines as one text report."""
    cogroup = LineCogroup()
    sessions_df = cogroup.final(
        cogroup.sessions(_read_parsed_lines(BillingRun(spark, folder)))
    )
    return select_columns(
        with_report(sessions_df), "line_key", "session_start", "report"
    )


def session_gap_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the session gap from the lines' inter-arrival times, to validate the 30-second setting."""
    return fit_session_gap(_read_parsed_lines(BillingRun(spark, folder)))


def master_detail_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the changes to each contract and its bills, grouping changes that tumbling windows would split."""
    run = BillingRun(spark, folder)
    sessions = EditSessions(run.contracts_and_bills, "amount", run.progress())
    sessions.follow(run.log_stream)
    return sessions.read().withColumnRenamed("n_detail_rows", "n_bills")


def _read_parsed_lines(run: BillingRun) -> DataFrame:
    return parse_lines(union_sides(*map(run.read, _SIDES))).accepted


def _run_session_tracking(
    run: BillingRun, aggregator: LineCogroup | ValueBalance
) -> DataFrame:
    track_line_sessions(*map(run.stream, _SIDES), aggregator, run.progress())
    return SessionTable(run.progress(), aggregator.summary).read()
