"""Validate the migration log plans and rollback against reference replays in pure Python."""

import re
from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from rowtide.operators.replay import roll_back
from rowtide.plans.billing import BillingRun
from rowtide.plans.mirrors import ddl_applying_sync, logical_type_sync, migration_sync
from rowtide.plans.past_states import period_rollback
from rowtide.sources.snapshots import history
from tests.shop import ORDERS, RecordingSnapshotSource, at, make_event, make_df
from tests.support import (
    collect_dicts,
    parse_json_exact,
    query,
    settings,
    collect_sorted_tuples,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def require_valid(value, condition):
    if not condition:
        raise ValueError(value)
    return value


def text(value):
    return require_valid(value, isinstance(value, str))


def make_int_parser(bits):
    return lambda value: require_valid(
        value, type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )


def decimal(precision, scale):
    def parse(value):
        number = Decimal(require_valid(value, type(value) in (int, Decimal)))
        return require_valid(
            number,
            abs(number) < 10 ** (precision - scale) and number == round(number, scale),
        )

    return parse


def day(value):
    return (EPOCH + timedelta(days=make_int_parser(64)(value))).date()


def to_millis(value, units_per_milli):
    return abs(make_int_parser(64)(value)) // units_per_milli * (-1 if value < 0 else 1)


def make_timestamp_parser(units_per_milli):
    return lambda value: EPOCH + timedelta(
        milliseconds=to_millis(value, units_per_milli)
    )


def clock(units_per_milli):
    return lambda value: format_iso_time(
        EPOCH + timedelta(milliseconds=to_millis(value, units_per_milli) % 86_400_000)
    )


def format_iso_time(value):
    return f"{value:%H:%M:%S.%f}".rstrip("0").rstrip(".") + "Z"


def make_iso_parser(pattern, parse):
    return lambda value: parse(
        require_valid(value, re.fullmatch(pattern, text(value), re.ASCII))
    )


def parse_images(change, parsers, required=("id",)):
    """Parse a change event's before and after images into rows, or return None if any is invalid."""
    sides = {
        "r": ["after"],
        "c": ["after"],
        "u": ["before", "after"],
        "d": ["before"],
    }.get(change["op"], [])
    try:
        images = {side: parse_json_exact(change[f"{side}_image"]) for side in sides}
        rows = {
            side: {
                name: None if image.get(name) is None else parse(image[name])
                for name, parse in parsers.items()
            }
            for side, image in images.items()
        }
    except (ValueError, AttributeError, OverflowError):
        return None
    return (
        rows
        if all(row[name] is not None for row in rows.values() for name in required)
        else None
    )


def test_courier_mirrors_decode_each_logical_type_and_fill_defaults(
    spark, sample_folder
):
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"\d\d:\d\d:\d\d(\.\d{1,3})?Z"
    temporal_parsers = {
        "trip_east": (day, clock(1000), make_timestamp_parser(1000)),
        "trip_west": (day, clock(10**6), make_timestamp_parser(10**6)),
        "handover": (
            make_iso_parser(date_pattern, date.fromisoformat),
            make_iso_parser(
                time_pattern, lambda value: format_iso_time(time.fromisoformat(value))
            ),
            make_iso_parser(f"{date_pattern}T{time_pattern}", datetime.fromisoformat),
        ),
    }
    common_parsers = {
        "id": make_int_parser(64),
        "state": text,
        "tries": make_int_parser(32),
        "fare": decimal(12, 2),
        "carrier": text,
    }
    defaults = dict(
        state="queued",
        tries=0,
        fare=Decimal("4.5"),
        slot="09:00:00Z",
        left_at=EPOCH.replace(2000),
    )
    expected = {}
    for change in query(
        sample_folder,
        "SELECT DISTINCT * FROM migration_log WHERE db_name = 'courier' ORDER BY seq",
    ):
        if (name := change["table_name"]) in temporal_parsers:
            parsers = common_parsers | dict(
                zip(("due_on", "slot", "left_at"), temporal_parsers[name])
            )
            if row := (parse_images(change, parsers, ("id", "carrier")) or {}).get(
                "after"
            ):
                filled = {
                    column: defaults.get(column) if value is None else value
                    for column, value in row.items()
                }
                mirror = f"ods_sync_{name}"
                expected[mirror, row["id"]] = filled | {
                    "mirror": mirror,
                    "last_seq": change["seq"],
                }
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        mirrors_df = logical_type_sync(spark, sample_folder)
    assert mirrors_df.schema.simpleString() == (
        "struct<mirror:string,id:bigint,state:string,tries:int,fare:decimal(38,20),due_on:date,slot:string,"
        "left_at:timestamp,carrier:string,last_seq:bigint>"
    )
    assert collect_dicts(mirrors_df.orderBy("mirror", "id")) == [
        expected[key] for key in sorted(expected)
    ]


def add(name, parse, value=None):
    return {name: (parse, lambda row: value)}


def move(old_name, new_name, parse, convert=lambda value: value):
    return {old_name: None} | {
        new_name: (
            parse,
            lambda row: None if row[old_name] is None else convert(row[old_name]),
        )
    }


# Effect of each DDL statement, keyed by a substring of it: per column, a parser and a backfill for existing rows.
DDL_EFFECTS = {
    "ADD COLUMN `currency`": add("currency", text, "XTS"),
    "ADD reminders": add("reminders", make_int_parser(32), 0) | add("desk", text, ""),
    "contract_no to": move("contract_no", "contract_code", text),
    "`instalment`": move("period_no", "instalment", make_int_parser(64)),
    "`signed_at`": move(
        "signed_on",
        "signed_at",
        make_timestamp_parser(1),
        lambda signed_on: datetime.combine(signed_on, time(), UTC),
    )
    | move("amount", "amount", decimal(22, 4)),
    "DECIMAL(18,1)": move(
        "due",
        "due",
        decimal(18, 1),
        lambda due: due.quantize(Decimal("0.1"), ROUND_HALF_UP),
    ),
    "ADD status_alt": add("status_alt", text, "unset, it's new"),
    "holder_name": move("holder", "holder_name", text),
    "decimal(20, 2)": move("due", "due", decimal(20, 2)),
    "ADD credit_limit": add("credit_limit", decimal(12, 2), Decimal(-500)),
    "`status` TO": {
        "status": (text, lambda row: row["status_alt"]),
        "status_alt": (text, lambda row: row["status"]),
    },
    "DROP note": {"note": None},
    "note MEDIUMTEXT": add("note", text),
    "MODIFY account_id": move("account_id", "account_id", text, str),
    "payable": add(
        "payable", lambda value: require_valid(value, type(value) is bool), True
    ),
}


def test_mirrors_apply_migration_statements_in_order(spark, sample_folder):
    parse_long = make_int_parser(64)
    parse_money = decimal(18, 2)
    schemas = {
        "data": {
            "id": parse_long,
            "account_id": parse_long,
            "contract_no": text,
            "status": text,
            "amount": parse_money,
        }
        | {
            "signed_on": day,
            "note": text,
            "channel": text,
            "branch_no": make_int_parser(32),
        },
        "data_detail": {
            "id": parse_long,
            "data_id": parse_long,
            "period_no": make_int_parser(32),
            "status": text,
            "due": parse_money,
        }
        | {"updated_at": make_timestamp_parser(1), "note": text},
        "account": {
            "id": parse_long,
            "parent_id": parse_long,
            "holder": text,
            "balance": parse_money,
            "updated_at": make_timestamp_parser(1),
        },
    }
    tables = {name: {} for name in schemas}
    for row in collect_dicts(ddl_applying_sync(spark, sample_folder)):
        tables[row["mirror"].removeprefix("ods_sync_")][row["id"]] = row
    events_sql = "FROM (FROM migration_log UNION BY NAME FROM migration_ddl) WHERE db_name = 'billing' ORDER BY seq"
    for change in query(sample_folder, events_sql):
        if (rows := tables.get(name := change["table_name"])) is None:
            continue
        if change["op"] == "t" or (change["ddl"] or "").startswith("TRUNCATE"):
            rows.clear()
        elif effect := next(
            (
                candidate
                for fragment, candidate in DDL_EFFECTS.items()
                if fragment in (change["ddl"] or "")
            ),
            None,
        ):
            new_columns = {column: spec for column, spec in effect.items() if spec}
            unchanged_columns = {
                column: parse
                for column, parse in schemas[name].items()
                if column not in effect
            }
            schemas[name] = unchanged_columns | {
                column: parse for column, (parse, _) in new_columns.items()
            }
            for row in rows.values():
                row |= {
                    column: backfill(row)
                    for column, (_, backfill) in new_columns.items()
                }
        else:
            for side, row in (parse_images(change, schemas[name]) or {}).items():
                rows.pop(row["id"], None)
                rows |= {row["id"]: row} if side == "after" else {}

    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        mirror_rows = collect_dicts(migration_sync(spark, sample_folder))
    assert set(mirror_rows[0]) == {"mirror"}.union(*schemas.values())
    for name, columns in schemas.items():
        actual = Counter(
            tuple(map(row.get, columns))
            for row in mirror_rows
            if row["mirror"] == f"ods_sync_{name}"
        )
        assert (
            actual
            == Counter(tuple(map(row.get, columns)) for row in tables[name].values())
            != {}
        )


def test_rollback_preserves_later_changes_and_flags_conflicts(spark):
    def make_image(key, row):
        return dict(zip(ORDERS.column_names, (key, *(row or ""))))

    # Per id: name and note before, at the end of, and after the rollback period, then the expected result.
    cases = {
        1: ("ab", "xb", "xc", ("a", "c", "reverted", False)),
        2: ("ab", "xy", "zy", ("z", "b", "reverted", True)),
        3: ("ab", None, None, ("a", "b", "restored", False)),
        4: ("ab", None, "cd", ("c", "d", "none", True)),
        5: ("ab", "xb", None, (None, None, None, True)),
        6: (None, "xy", "xy", (None, None, None, False)),
        7: (None, "xy", "xz", ("x", "z", "none", True)),
        8: ("ab", "xb", "ab", ("a", "b", "none", False)),
        9: (None, None, "cd", ("c", "d", "none", False)),
    }
    changes = [
        make_event(
            10 * stage + key,
            "orders",
            "c" if row else "d",
            make_image(key, row),
            make_image(key, row),
            second=stage,
        )
        for key, case in cases.items()
        for stage, row in enumerate(case[:3])
    ]
    result_df = roll_back(
        history(
            make_df(spark, changes),
            RecordingSnapshotSource(spark, {ORDERS: []}),
            ORDERS,
        ),
        ORDERS,
        at(1),
        at(2),
    )
    assert collect_sorted_tuples(result_df) == [
        (key, *case[3]) for key, case in cases.items()
    ]


def test_rollback_writes_repaired_table_and_conflicts(spark, sample_folder, tmp_path):
    run = BillingRun(spark, sample_folder)
    period = [datetime(2024, 3, 12, hour, tzinfo=UTC) for hour in (0, 12)]
    repaired_df = period_rollback(
        spark, sample_folder, "data", *period, target=str(tmp_path)
    )
    conflicts_df = (
        roll_back(run.history("data"), run.table("data"), *period)
        .filter("is_conflict")
        .select("id")
    )
    assert spark.read.parquet(str(tmp_path / "repaired")).count() == repaired_df.count()
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "conflicts")))
        == collect_sorted_tuples(conflicts_df)
        != []
    )
