import json
from base64 import b64encode
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException

from rowtide.operators import columns
from rowtide.plans.columns import (
    encode_decimal_binary,
    rows_to_json,
    server_time_to_utc,
)
from tests.support import collect_dicts, query, settings, collect_sorted_tuples


def by_id(rows):
    return {row["id"]: row for row in rows}


def decimal_base64(value, scale):
    if value is None:
        return None
    unscaled = int(f"{value:.{scale}f}".replace(".", ""))
    return b64encode(
        unscaled.to_bytes(max(unscaled, ~unscaled).bit_length() // 8 + 1, signed=True)
    ).decode()


def wire_json(value):
    match value:
        case dict():
            return (
                "{"
                + ",".join(
                    f"{wire_json(name)}:{wire_json(item)}"
                    for name, item in value.items()
                )
                + "}"
            )
        case list() | tuple():
            return "[" + ",".join(map(wire_json, value)) + "]"
        case Decimal():
            return f"{value:f}"
        case bytes():
            return wire_json(b64encode(value).decode())
        case datetime():
            return str(
                (value.replace(tzinfo=None) - datetime(1970, 1, 1))
                // timedelta(milliseconds=1)
            )
        case date():
            return str((value - date(1970, 1, 1)).days)
    return json.dumps(value, ensure_ascii=False).replace("\\u001f", "\\u001F")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_and_bytes_are_encoded_exactly(spark, folder, ansi):
    expected = [
        {
            "id": row["id"],
            "credit_text": None if row["credit"] is None else f"{row['credit']:.2f}",
            "rate_text": None if row["rate"] is None else f"{row['rate']:.20f}",
            "credit_base64": decimal_base64(row["credit"], 2),
            "rate_base64": decimal_base64(row["rate"], 20),
            "caps": row["caps"]
            and [
                cap and {"k": cap["k"], "v": decimal_base64(cap["v"], 2)}
                for cap in row["caps"]
            ],
            "fingerprint_base64": (
                None
                if row["fingerprint"] is None
                else b64encode(row["fingerprint"]).decode()
            ),
        }
        for row in query(folder, "FROM wallet_rows")
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert by_id(collect_dicts(encode_decimal_binary(spark, folder))) == by_id(
            expected
        )


def test_rows_serialize_to_compact_json_in_wire_format(spark, folder):
    def entries_to_map(entries):
        mapping = {}
        for entry in entries:
            if entry and entry["k"] is not None:
                mapping.setdefault(entry["k"], entry["v"])
        return mapping

    def serialize_row(row):
        attrs = None if row["attrs"] is None else entries_to_map(row["attrs"])
        return wire_json(
            row
            | {
                "attrs": attrs,
                "caps": row["caps"] and list(entries_to_map(row["caps"]).items()),
            }
        )

    assert collect_sorted_tuples(rows_to_json(spark, folder)) == sorted(
        (row["id"], serialize_row(row)) for row in query(folder, "FROM wallet_rows")
    )


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/Los_Angeles"])
def test_local_times_use_offset_before_dst_transition(spark, folder, zone):
    expected = [
        {
            "id": row["id"],
            "utc_time": row["server_clock"]
            and row["server_clock"].replace(tzinfo=ZoneInfo(zone)).astimezone(UTC),
            "seen_at": row["seen_at"],
        }
        for row in query(folder, "FROM wallet_rows")
    ]
    assert by_id(collect_dicts(server_time_to_utc(spark, folder, zone))) == by_id(
        expected
    )


@pytest.mark.parametrize(
    ("logical_type", "value", "text"),
    [
        ("Date", "19152", "2022-06-09"),
        ("Timestamp", "1654718396120L", "2022-06-08T19:59:56.12Z"),
        ("Timestamp", "-1L", "1969-12-31T23:59:59.999Z"),
        ("MicroTimestamp", "-1L", "1970-01-01T00:00:00Z"),
        ("NanoTimestamp", "1654718396123999999L", "2022-06-08T19:59:56.123Z"),
        ("MicroTime", "90000000000L", "01:00:00Z"),
        ("NanoTime", "-1000000L", "23:59:59.999Z"),
        ("Date", "map('a', array(0, NULL))", {"a": ["1970-01-01", None]}),
    ],
)
def test_epoch_values_convert_to_iso_strings(spark, logical_type, value, text):
    assert (
        columns.normalize_temporals(
            spark.sql(f"SELECT {value} AS v"), {"v": logical_type}
        )
        .first()
        .v
        == text
    )


def test_logical_types_are_validated_against_schema(spark):
    df = spark.sql("SELECT 1L AS v")
    with pytest.raises(TypeError, match="v is stored as bigint, but a Date needs int"):
        columns.normalize_temporals(df, {"v": "Date"})
    with pytest.raises(LookupError, match="no such column: w"):
        columns.normalize_temporals(df, {"w": "Timestamp"})
    with pytest.raises(ValueError, match="unknown logical type Week"):
        columns.normalize_temporals(df, {"v": "Week"})


def test_rows_to_json_supports_nested_maps_and_nan_but_rejects_intervals(spark):
    df = spark.sql(
        "SELECT array(map(1, map('k', array(1.5F)))) AS maps, double('nan') AS odd"
    )
    assert (
        columns.rows_to_json(df).first().image
        == '{"maps":[[[1,{"k":[1.5]}]]],"odd":"NaN"}'
    )
    with pytest.raises(TypeError, match="no JSON form"):
        columns.rows_to_json(
            spark.sql("SELECT struct(INTERVAL 1 DAY AS wait) AS inner")
        )


def test_rows_missing_required_values_are_rejected_with_column_name(spark):
    df = spark.createDataFrame(
        [
            (1, "a", None, [(None, 0)]),
            (2, None, None, None),
            (3, "c", "gold", [(5, None)]),
        ],
        "id int, holder string, tariff string, caps array<struct<k: int, v: int>>",
    )
    rules = {"tariff": "basic", "caps.k": 7}, ["holder", "tariff", "caps.v"]
    filled_df, rejected_df = columns.fill_defaults(df, *rules)
    assert (
        collect_sorted_tuples(filled_df)
        == collect_sorted_tuples(columns.fill_defaults(filled_df, *rules).accepted)
        == [(1, "a", "basic", [(7, 0)])]
    )
    assert collect_sorted_tuples(rejected_df.select("id", "missing_column")) == [
        (2, "holder"),
        (3, "caps.v"),
    ]
    with pytest.raises(SparkRuntimeException, match="required column holder is null"):
        columns.fill_defaults(
            df.filter("id < 3"), *rules, strict=True
        ).accepted.collect()


def test_only_decimals_that_fit_are_widened(spark):
    df = spark.sql(
        "SELECT cast(1 AS decimal(18,2)) AS a, cast(1 AS decimal(20,0)) AS b, cast(0 AS decimal(30,25)) AS c"
    )
    assert [dtype for _, dtype in columns.widen_decimals(df).dtypes] == [
        "decimal(38,20)",
        "decimal(20,0)",
        "decimal(30,25)",
    ]
