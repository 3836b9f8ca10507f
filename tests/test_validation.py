"""Test change validation using synthetic row images, many of them deliberately malformed."""

import json
import random
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from rowtide.catalog import SourceColumn, SourceTable
from rowtide.functions import wire
from rowtide.functions.images import (
    ExpectedField,
    find_invalid_fields,
    passes_fast_validation,
)
from rowtide.functions.json_text import parse_members
from rowtide.operators.changelog import conform_to_target, to_typed_changelog
from rowtide.operators.validation import (
    validate_changes,
    valid_changes,
    with_rejection_reason,
)
from tests.shop import ITEMS, make_event, make_df, table
from tests.support import collect_dicts, settings, collect_sorted_tuples

VALID_IMAGE = '{"id":1}'

VALIDATION_CASES = [
    ("c", None, '{"id":1,"order_id":2,"note":"x","extra":[1]}', None),
    ("r", "ignored", ' { "note" : null , "\\u0069d" : -9223372036854775808 } ', None),
    ("d", VALID_IMAGE, "ignored", None),
    ("t", None, None, "unknown_op"),
    ("C", None, VALID_IMAGE, "unknown_op"),
    ("u", "{", None, "missing_image"),
    ("u", '{"id":null}', '{"id":1', "bad_json"),
    ("c", None, '{"id":1} {"id":2}', "bad_json"),
    ("u", '{"id":1,"note":5}', '{"ID":1}', "bad_key"),
    ("c", None, '{"id":"1"}', "bad_key"),
    ("c", None, '{"id":1.0}', "bad_key"),
    ("c", None, '{"id":9223372036854775808}', "bad_key"),
    ("c", None, '{"note":", \\"id\\":1","nested":{"id":1}}', "bad_key"),
    ("u", VALID_IMAGE, '{"id":1,"order_id":"2"}', "bad_value"),
    ("d", '{"id":1,"note":{}}', None, "bad_value"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejection_reason_is_most_severe_error(spark, ansi):
    events = [
        make_event(seq, "items", op, before, after)
        for seq, (op, before, after, _) in enumerate(VALIDATION_CASES)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = collect_sorted_tuples(
            with_rejection_reason(make_df(spark, events), [ITEMS]).select(
                "seq", "reason"
            )
        )
    assert actual == [(seq, case[-1]) for seq, case in enumerate(VALIDATION_CASES)]


def evaluate_type_checks(spark, wire_format, tokens):
    images_df = make_df(
        spark, [(f'{{"v":{token}}}',) for token in tokens], "image string"
    )
    invalid_fields = find_invalid_fields(
        parse_members("image"), [("TRUE", [ExpectedField("v", wire_format)])]
    )
    return images_df.selectExpr(
        passes_fast_validation("image", {"v": wire_format}),
        f"size({invalid_fields}) = 0",
    ).collect()


@pytest.mark.parametrize(
    ("low", "high"),
    [
        (-128, 127),
        (0, 255),
        (1, 9999),
        (0, 2**32 - 1),
        (-(2**63), 2**63 - 1),
        (0, 2**64 - 1),
    ],
)
def test_integer_bounds_are_exact_and_fast_validation_accepts_no_invalid_values(
    spark, low, high
):
    boundaries = [
        low,
        high,
        *(
            sign * prefix * 10**power
            for sign in (1, -1)
            for prefix in range(100)
            for power in range(20)
        ),
    ]
    numbers = sorted(
        {boundary + offset for boundary in boundaries for offset in (-1, 0, 1)}
    )
    for number, (passes_fast, passes_full) in zip(
        numbers, evaluate_type_checks(spark, wire.integer_format(low, high), numbers)
    ):
        assert passes_full == (low <= number <= high), number
        assert passes_full or not passes_fast, number


def test_decimals_are_validated_by_value_regardless_of_notation(spark):
    valid_tokens = [
        "0",
        "-0.0",
        "999.99",
        "1.5000000000000000000000000000000000000000000",
        "12e-2",
        "1E+2",
    ]
    invalid_tokens = [
        "1000",
        "0.001",
        "1.50000000000000000000000000000000000000001",
        "1e3",
        "1e-30",
        '"1"',
        "true",
    ]
    results = evaluate_type_checks(
        spark, wire.decimal_format(5, 2), valid_tokens + invalid_tokens
    )
    assert [passes_full for _, passes_full in results] == [True] * len(valid_tokens) + [
        False
    ] * len(invalid_tokens)
    assert not any(
        passes_fast and not passes_full for passes_fast, passes_full in results
    )


def test_decimals_over_38_digits_are_converted_to_lossless_strings(spark):
    sums = SourceTable(
        "shop",
        "sums",
        (SourceColumn("id", "BIGINT"), SourceColumn("sum", "DECIMAL", 65, 30)),
    )
    valid_tokens = [
        "123456789.5",
        f"-{'9' * 35}.{'9' * 30}",
        "0",
        "1e34",
        "12.50E-29",
        "0.0010",
        f"1.{'0' * 70}",
    ]
    invalid_tokens = ["1e35", "1e-31", f"0.{'1' * 31}", "1e99999999999", '"1"', "true"]
    tokens = [*valid_tokens, "null", *invalid_tokens]
    feed_df = make_df(
        spark,
        [
            make_event(n, "sums", "c", None, f'{{"id":{n},"sum":{token}}}')
            for n, token in enumerate(tokens)
        ],
    )
    typed_df = to_typed_changelog(valid_changes(feed_df, sums), sums).select(
        "id", "sum"
    )
    assert collect_sorted_tuples(typed_df) == list(
        enumerate([*(f"{Decimal(token):.30f}" for token in valid_tokens), None])
    )


def test_strict_mode_fails_on_first_invalid_change(spark):
    feed_df = make_df(
        spark,
        [
            make_event(1, "items", "c", None, VALID_IMAGE),
            make_event(2, "items", "c", None, '{"id":1,"order_id":"x"}'),
        ],
    )
    assert [df.count() for df in validate_changes(feed_df, [ITEMS])] == [1, 1]
    with pytest.raises(
        SparkRuntimeException, match="invalid change at seq 2: bad_value"
    ):
        validate_changes(feed_df, [ITEMS], strict=True).accepted.collect()


def test_custom_key_columns_must_be_present_and_correctly_typed(spark):
    visits = replace(
        table("visits", site="CHAR", visit_no="INT"), keys=("site", "visit_no")
    )
    images = [{"site": "a", "visit_no": 1}, {"site": "a"}, {"site": 1, "visit_no": 1}]
    feed_df = make_df(
        spark,
        [
            make_event(seq, "visits", "c", None, image)
            for seq, image in enumerate(images)
        ],
    )
    assert collect_sorted_tuples(
        with_rejection_reason(feed_df, [visits]).select("seq", "reason")
    ) == [(0, None), (1, "bad_key"), (2, "bad_key")]


def test_source_types_are_converted_to_spark_types(spark):
    decimal_text = "123456789012345678.12345678901234567891"
    columns = {
        "id": ("BIGINT", "1", "bigint", 1),
        "seq": ("int(10) unsigned", "4294967295", "bigint", 2**32 - 1),
        "trace": ("BIGINT UNSIGNED", str(2**64 - 1), "decimal(20,0)", 2**64 - 1),
        "price": ("MONEY", decimal_text, "decimal(38,20)", Decimal(decimal_text)),
        "badge": ("VARBINARY", '"d/cNIw=="', "binary", bytes.fromhex("77F70D23")),
        "day": ("DATE", "19152", "date", date(2022, 6, 9)),
        "clock": ("TIME", "14396000000", "string", "03:59:56Z"),
        "paid": (
            "TIMESTAMP",
            '"2022-06-08T19:59:56Z"',
            "timestamp",
            datetime(2022, 6, 8, 19, 59, 56, tzinfo=UTC),
        ),
        "year": ("YEAR", "2024", "string", "2024"),
        "a.spot": ("POINT", '{"x":1}', "string", '{"x":1}'),
    }
    source_table = table(
        "kinds", **{name: column[0] for name, column in columns.items()}
    )
    image = (
        "{"
        + ",".join(f'"{name}":{column[1]}' for name, column in columns.items())
        + "}"
    )
    typed_df = to_typed_changelog(
        valid_changes(
            make_df(spark, [make_event(7, "kinds", "c", None, image)]), source_table
        ),
        source_table,
    )
    (row,) = collect_dicts(typed_df)
    assert row["_seq"] == 7
    assert {name: (dict(typed_df.dtypes)[name], row[name]) for name in columns} == {
        name: column[2:] for name, column in columns.items()
    }


def test_conform_to_target_nulls_only_incompatible_values(spark):
    target_schema = StructType.fromDDL(
        "small smallint, price decimal(4,1), local timestamp_ntz, name string, flag boolean"
    )
    images = [
        '{"price":1.5,"local":-1,"small":7,"other":1}',
        '{"small":40000,"price":1.55,"name":1,"flag":true}',
    ]
    conformed_df = conform_to_target(
        make_df(spark, [(image,) for image in images], "image string"), target_schema
    ).drop("_image")
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert collect_sorted_tuples(conformed_df) == [
        (7, Decimal("1.5"), datetime(1969, 12, 31, 23, 59, 59, 999_000), None, None),
        (None, None, None, None, True),
    ]


@pytest.mark.parametrize("indent", [None, 1], ids=["usual spelling", "other spelling"])
def test_wide_rows_and_long_strings_are_not_truncated(spark, indent):
    row = {"id": 1, "备注 (long)": '"\\\n😀' * 250_000} | {
        f"c{i}": i for i in range(600)
    }
    wide_table = table(
        "wide",
        **{
            name: "TEXT" if isinstance(value, str) else "BIGINT"
            for name, value in row.items()
        },
    )
    feed_df = make_df(
        spark,
        [
            make_event(
                1, "wide", "c", None, json.dumps(row, indent=indent, ensure_ascii=False)
            )
        ],
    )
    (parsed_row,) = collect_dicts(
        to_typed_changelog(valid_changes(feed_df, wide_table), wide_table)
    )
    assert {name: parsed_row[name] for name in row} == row


def test_validation_of_fuzzed_images_matches_reference_json_parser(spark):
    def get_expected_reason(text):
        try:
            image = json.loads(text)
        except ValueError:
            return "bad_json"
        is_long = {
            name: type(value) is int and -(2**63) <= value < 2**63
            for name, value in image.items()
        }
        if not is_long.get("id"):
            return "bad_key"
        has_valid_values = (
            image.get("order_id") is None or is_long["order_id"]
        ) and isinstance(image.get("note"), str | None)
        return None if has_valid_values else "bad_value"

    rng = random.Random(0)
    valid_images = [
        '{"id":922337203685477580,"order_id":-10,"note":"a\\"b","x":1e5}',
        '{"note": null, "y": true, "id": 70}',
    ]
    fuzzed_images = set()
    for _ in range(20_000):
        text = rng.choice(valid_images)
        for _ in range(rng.choice([1, 2])):
            position = rng.randrange(1, len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}",:\\ \n09.-e'])
                + text[position + rng.choice([0, 1]) :]
            )
        fuzzed_images.add(text)
    feed_df = make_df(
        spark, [make_event(0, "items", "c", None, text) for text in fuzzed_images]
    )
    actual = {
        row["after_image"]: row["reason"]
        for row in collect_dicts(with_rejection_reason(feed_df, [ITEMS]))
    }
    assert actual == {text: get_expected_reason(text) for text in fuzzed_images}
