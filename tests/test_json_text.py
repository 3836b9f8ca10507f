import json

import pytest

from rowtide.functions import json_text
from rowtide.plans.billing_sql import WITH_IMAGES
from rowtide.plans.wide_tables import json_overlay
from tests.shop import make_df
from tests.support import collect_dicts, parse_json_exact, query

LONG_NUMBER = "1.2345678901234567890123456789012345678901234567890e-5"
DEEPLY_NESTED_JSON = "[" * 20 + f'{LONG_NUMBER},"7",{{"a":-1}}' + "]" * 20


def evaluate(spark, expression, *rows):
    return [
        row[0]
        for row in make_df(spark, rows, "a string, b string")
        .selectExpr(expression)
        .collect()
    ]


def test_is_object_accepts_only_well_formed_objects(spark):
    objects = [
        "{}",
        ' {\n"a" : [1, {"b": null}] }\r\n',
        '{"a":"}"}',
        json.dumps({"a": '"\\\n' * 100_000}),
    ]
    # Synthetic inputs, intentionally invalid.
    invalid = [
        None,
        "",
        "null",
        "[]",
        "{",
        '{"a":1}x',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":01}', '{"a":"\t"}', '{"a":"\\x"}', '{"a":1 "b":2}']
    results = evaluate(
        spark, json_text.is_object("a"), *[(text,) for text in objects + invalid]
    )
    assert results == [True] * len(objects) + [False] * len(invalid)


def test_parse_members_preserves_raw_values(spark):
    values = [
        "1.50",
        LONG_NUMBER,
        '"x\\",\\"y\\":"',
        '{ "z": [1, "]"], "a": 2 }',
        "null",
    ]
    text = (
        "{ "
        + " ,".join(f'"\\u00e9{i}" :\t{value}' for i, value in enumerate(values))
        + "}"
    )
    (actual,) = evaluate(spark, json_text.parse_members("a"), (text,))
    assert actual.asDict() == {
        "names": ["é0", "é1", "é2", "é3", "é4"],
        "values": values,
    }


def test_raw_values_are_preserved_regardless_of_field_depth_or_length(spark):
    fields = {'a"é': '{"b":1, "a":2}', "n": LONG_NUMBER, "s": '"1,}\\\\"', "e": "{ }"}
    nested = [
        '{"z": [ ' * depth + inner + " ]}" * depth
        for depth in (4, 25)
        for inner in ("1", "[]")
    ]
    edge_cases = [DEEPLY_NESTED_JSON, "9" * 1001, *nested]
    objects = [{"first": "null", "odd": value, **fields} for value in edge_cases]
    bodies = (
        " ,\n".join(f"{json.dumps(name)} : {value}" for name, value in obj.items())
        for obj in objects
    )
    texts = [f" {{ {body} }} " for body in bodies]
    actual = evaluate(spark, json_text.parse_members("a"), *zip(texts))
    assert [dict(zip(*members)) for members in actual] == objects
    assert evaluate(spark, json_text.field_names("a"), *zip(texts)) == list(
        map(list, objects)
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ('{"id":1,"note":"m","name":"a"}', '{"id":10,"note":null}'),
        ('{"n":{"x":1},"N":2,"q\\"":3}', ' { "n" : {"y":2} } '),
        (f'{{"big":{LONG_NUMBER},"deep":{DEEPLY_NESTED_JSON}}}', "{ }"),
        ("{}", '{"a":1}'),
        ('{"\\u0061":1}', '{"a":2}'),
    ],
)
def test_merge_objects_is_shallow_and_right_side_takes_precedence(spark, left, right):
    (merged,) = evaluate(spark, json_text.merge_objects("a", "b"), (left, right))
    expected = parse_json_exact(left) | parse_json_exact(right)
    assert parse_json_exact(merged) == expected
    assert len(json.loads(merged, object_pairs_hook=list)) == len(expected)


def test_json_overlay_merges_bills_with_latest_contract(spark, folder):
    images = query(
        folder,
        f"""{WITH_IMAGES}
        SELECT seq, table_name, image FROM images WHERE db_name = 'billing' AND sub_seq = 1 ORDER BY seq""",
    )
    parsed = [
        (row["seq"], row["table_name"], parse_json_exact(row["image"]))
        for row in images
    ]
    contracts = {image["id"]: image for _, table, image in parsed if table == "data"}
    expected = {
        seq: contracts[image["data_id"]] | image
        for seq, table, image in parsed
        if table == "data_detail" and image.get("data_id") in contracts
    }
    result = collect_dicts(json_overlay(spark, folder))
    assert len(result) == len(expected) > 0
    for row in result:
        merged = expected[row["seq"]]
        amount = None if isinstance(merged.get("amount"), str) else merged.get("amount")
        assert parse_json_exact(row["merged"]) == merged
        assert row["field_names"] == sorted(merged)
        assert (row["id"], row["status"], row["note"], row["amount"]) == (
            merged["id"],
            merged.get("status"),
            merged.get("note"),
            amount,
        )
