"""Encoding and decoding of temporal, decimal, binary and JSON columns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import columns
from rowtide.operators.rows import select_columns
from rowtide.plans.billing import SERVER_ZONE, BillingRun
from rowtide.sinks.exports import export_lines

_SCHEDULE_TYPES = {
    "day_no": "Date",
    "stamp_ms": "Timestamp",
    "stamp_us": "MicroTimestamp",
    "stamp_ns": "NanoTimestamp",
    "time_us": "MicroTime",
    "time_ns": "NanoTime",
    "retries.day_no": "Date",
    "retries.stamp_ms": "Timestamp",
}

_WALLET_DEFAULTS = {
    "tariff": "basic",
    "grade": 1,
    "enabled": True,
    "credit": Decimal("0.00"),
    "opened_on": date(1970, 1, 1),
    "issuer.town": "unknown",
}
_WALLET_REQUIRED = ("id", "holder", "tariff")


def normalize_temporals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the schedules' epoch-encoded dates, times and timestamps to ISO strings, including nested fields."""
    return columns.normalize_temporals(
        BillingRun(spark, folder).read("schedule_rows"), _SCHEDULE_TYPES
    )


def epoch_temporals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert wallet dates and timestamps to epoch values, including nested fields."""
    wallets = BillingRun(spark, folder).read("wallet_rows")
    temporals = wallets.selectExpr(
        "id", "opened_on", "seen_at", "seen_at AS seen_time", "server_clock", "issuer"
    )
    return columns.epoch_temporals(temporals, times_of_day=["seen_time"])


def server_time_to_utc(
    spark: SparkSession, folder: str, server_zone: str = SERVER_ZONE
) -> DataFrame:
    """Convert local timestamps from the source server's time zone to UTC."""
    wallets = BillingRun(spark, folder).read("wallet_rows")
    return columns.server_time_to_utc(
        wallets.selectExpr("id", "server_clock AS utc_time", "seen_at"), server_zone
    )


def encode_decimal_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode wallet decimals as lossless strings and as base64, and binary columns as base64."""
    wallets = select_columns(
        BillingRun(spark, folder).read("wallet_rows"),
        "id",
        credit_text="credit",
        rate_text="rate",
        credit_base64="credit",
        rate_base64="rate",
        caps="caps",
        fingerprint_base64="fingerprint",
    )
    return columns.encode_for_transport(
        wallets, "base64", {"credit_text": "text", "rate_text": "text"}
    )


def fill_defaults(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Fill null wallet fields with defaults. Rows missing a required value are quarantined unless ``strict`` is set."""
    run = BillingRun(spark, folder)
    filled, rejected = columns.fill_defaults(
        run.read("wallet_rows"), _WALLET_DEFAULTS, _WALLET_REQUIRED, strict=strict
    )
    run.quarantine(["id"]).insert(rejected)
    return select_columns(
        filled,
        "id",
        "holder",
        "tariff",
        "grade",
        "enabled",
        "credit",
        "rate",
        "opened_on",
        "issuer",
    )


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wallets as JSON row images, including their array, map and struct columns."""
    run = BillingRun(spark, folder)
    images = columns.rows_to_json(
        columns.entries_to_maps(run.read("wallet_rows"), ["attrs", "caps"])
    )
    return select_columns(
        export_lines(images, run.output("images")),
        id="from_json(image, 'id bigint').id",
        image="image",
    )
