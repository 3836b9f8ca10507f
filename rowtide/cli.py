"""Run change-data-capture jobs on Spark."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.sql import ident
from rowtide.operators.master_detail import MasterDetail
from rowtide.plans.index import all_plans
from rowtide.sinks.catalog_table import CatalogTable
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.envelopes import parse_messages
from rowtide.sources.files import (
    FEED_SCHEMA,
    LINES_SCHEMA,
    MESSAGES_SCHEMA,
    CaptureFolder,
    read_parquet_stream,
)
from rowtide.sources.jdbc import JdbcSource
from rowtide.sources.lines import with_arrival_time
from rowtide.sources.snapshots import SnapshotSource
from rowtide.streaming.mirror import sync_database
from rowtide.streaming.progress import Progress
from rowtide.streaming.sessions import report_arrivals
from rowtide.streaming.wide_table import sync_wide_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"rowtide {arguments.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if query := arguments.run(spark, arguments):
        query.awaitTermination()


def sync(spark: SparkSession, arguments: Arguments) -> StreamingQuery | None:
    """Mirror a database into one upserted table per source table."""

    def in_namespace(name: str, keys: Sequence[str]) -> CatalogTable:
        return CatalogTable(
            spark, f"{arguments.target}.{ident(name)}", keys, arguments.table_format
        )

    return sync_database(
        _read_change_feed(spark, arguments),
        _build_snapshot_source(spark, arguments),
        arguments.database,
        in_namespace if arguments.table_format else arguments.target,
        _progress(spark, arguments),
        tables=arguments.tables,
        patterns=arguments.patterns,
        skipped_ops=arguments.skip,
        primary_keys=arguments.primary_keys,
        fill_defaults=arguments.fill_defaults,
    )


def wide_table(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Keep an existing wide table current with master and detail changes that share a window."""
    source = _build_snapshot_source(spark, arguments)
    master, detail = (
        source.catalog.table(arguments.database, name)
        for name in (arguments.master, arguments.detail)
    )
    return sync_wide_table(
        _read_change_feed(spark, arguments),
        MasterDetail(master, detail, arguments.foreign_key, arguments.window_seconds),
        (CatalogTable if arguments.table_format else KeyedTable)(
            spark, arguments.target, detail.keys
        ),
        _progress(spark, arguments),
        snapshots=source,
        skipped_ops=arguments.skip,
        echo=arguments.echo,
    )


def session_reports(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Group two key/value text streams by session, and report both sides on every arrival."""

    def lines(location: str) -> DataFrame:
        if arguments.format == "parquet":
            return read_parquet_stream(spark, location, LINES_SCHEMA)
        if arguments.format == "text":
            return with_arrival_time(spark.readStream.text(location))
        host, _, port = location.rpartition(":")
        return with_arrival_time(
            spark.readStream.load(format="socket", host=host, port=port)
        )

    return report_arrivals(
        lines(arguments.left),
        lines(arguments.right),
        arguments.output,
        _log_line_progress(spark, arguments),
        gap_seconds=arguments.gap_seconds,
        strict=arguments.strict,
        echo=arguments.echo,
    )


def load_table(spark: SparkSession, arguments: Arguments) -> None:
    """Load ordinary Parquet files into a keyed table, to start a wide table from an earlier load."""
    KeyedTable(spark, arguments.table, arguments.keys).upsert(
        spark.read.parquet(arguments.files)
    )


def export_table(spark: SparkSession, arguments: Arguments) -> None:
    """Write the current rows of a keyed table to a new folder of ordinary Parquet files."""
    KeyedTable.open(spark, arguments.table).read().write.parquet(arguments.files)


def plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the ready-made plans over a capture folder."""
    result = all_plans()[arguments.name](spark, arguments.capture)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _read_change_feed(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.feed_format == "events":
        return read_parquet_stream(spark, arguments.feed, FEED_SCHEMA)
    messages = read_parquet_stream(spark, arguments.feed, MESSAGES_SCHEMA)
    return parse_messages(
        messages, binlog_positions=arguments.feed_format == "binlog-messages"
    )


def _progress(
    spark: SparkSession, arguments: Arguments, interval: str = Progress.interval
) -> Progress:
    return Progress(
        spark,
        arguments.progress,
        arguments.interval or interval,
        arguments.drain,
        arguments.quarantine,
    )


def _log_line_progress(spark: SparkSession, arguments: Arguments) -> Progress:
    """Plain lines all get the time of their batch, so batches have to be much shorter than the session gap."""
    if arguments.format == "parquet":
        return _progress(spark, arguments)
    progress = _progress(
        spark, arguments, f"{min(1000, 100 * arguments.gap_seconds)} milliseconds"
    )
    (millis,) = spark.sql(
        "SELECT unix_millis(timestamp_millis(0) + cast(? AS interval))",
        [progress.interval],
    ).first()
    if millis > 200 * arguments.gap_seconds:
        raise SystemExit(
            f"with --format {arguments.format}, --interval must be at most a fifth of --gap-seconds"
        )
    return progress


def _build_snapshot_source(spark: SparkSession, arguments: Arguments) -> SnapshotSource:
    if arguments.capture:
        return CaptureFolder(spark, arguments.capture)
    if not arguments.position_query:
        raise SystemExit("--jdbc-url needs --position-query")
    login = {"user": arguments.user} if arguments.user else {}
    if arguments.password_variable:
        login["password"] = os.environ[arguments.password_variable]
    return JdbcSource(
        spark,
        arguments.jdbc_url,
        arguments.database,
        arguments.position_query,
        options=login,
        server_zone=arguments.server_zone,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        sub_parser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub_parser.set_defaults(run=run)
        return sub_parser.add_argument

    add = command(sync, _capture_options(), _stream_options())
    add(
        "--target",
        required=True,
        help="folder of the mirrors, or with --table-format their namespace",
    )
    add(
        "--tables",
        help="comma-separated db.table list (default: all tables of the database)",
    )
    add(
        "--patterns",
        nargs="+",
        metavar="REGEX",
        help="keep only tables whose whole db.table matches one of these",
    )
    add(
        "--fill-defaults",
        action="store_true",
        help="give null and absent values their column's default",
    )
    add(
        "--primary-keys",
        action="store_true",
        help="key mirrors on primary keys, not on id (always so over JDBC)",
    )

    add = command(wide_table, _capture_options(), _stream_options())
    add(
        "--target",
        required=True,
        help="folder of the wide table, or with --table-format its name",
    )
    add("--master", default="data")
    add("--detail", default="data_detail")
    add(
        "--foreign-key",
        default="data_id",
        help="the detail's column that holds the master's key",
    )
    add("--window-seconds", type=int, default=10)
    add("--echo", action="store_true", help="also print the merged rows")

    add = command(session_reports, _stream_options())
    add("--left", required=True, help="folder, or host:port of a socket")
    add("--right", required=True)
    add("--format", choices=("parquet", "text", "socket"), default="parquet")
    add("--output", required=True, help="folder of the reports")
    add("--gap-seconds", type=int, default=30)
    add(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of setting it aside",
    )
    add("--echo", action="store_true", help="also print the reports")

    add = command(load_table)
    add("files")
    add("table")
    add("--keys", nargs="+", default=["id"])

    add = command(export_table)
    add("table")
    add("files")

    add = command(plan)
    add("name", choices=sorted(all_plans()), metavar="name", help="one of: %(choices)s")
    add("capture", help="the capture folder")
    add("--output", help="new folder for the result (default: print its first rows)")
    return parser


def _capture_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add("--database", required=True)
    add("--feed", required=True, help="Parquet folder in which the change feed lands")
    add(
        "--feed-format",
        choices=("events", "messages", "binlog-messages"),
        default="events",
        help="parsed events, or raw envelope text that is ordered by source.pos or by binlog file, pos and row",
    )
    snapshots = options.add_mutually_exclusive_group(required=True)
    snapshots.add_argument(
        "--capture", help="capture folder with the catalog, snapshots and marks"
    )
    snapshots.add_argument(
        "--jdbc-url", help="live database from which to read the catalog and snapshots"
    )
    add(
        "--position-query",
        help="query that gives the live database's current log position",
    )
    add("--user")
    add("--password-variable", help="environment variable that holds the password")
    add(
        "--server-zone",
        default="Asia/Shanghai",
        help="zone in which the database shows TIMESTAMP columns",
    )
    add(
        "--skip",
        nargs="*",
        default=["d"],
        metavar="OP",
        help="operations to drop; give none to apply deletes",
    )
    add(
        "--table-format",
        help="write catalog tables of this format, such as iceberg, instead of Parquet folders",
    )
    return options


def _stream_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add("--progress", required=True, help="folder of the job's saved progress")
    add(
        "--interval",
        help="time between batches (default: 60 seconds; for text and socket lines, 1 second)",
    )
    add("--drain", action="store_true", help="process the waiting input and stop")
    add("--quarantine", help="folder of rejected rows (default: under --progress)")
    return options
