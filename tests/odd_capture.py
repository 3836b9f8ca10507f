"""Generate a small CDC capture folder with many edge cases.

All rows are synthetic, and the malformed JSON is intentional. Low-cardinality keys and timestamps
make collisions common, one hot key holds a third of the rows, and commit times, arrival times and
physical row order are all out of order relative to the log sequence.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(18, 2)
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()

_NOTICE_SCHEMA = "id BIGINT, account_id BIGINT, status VARCHAR, body TEXT"
CATALOG = {
    "billing.data": "id BIGINT, account_id BIGINT, contract_no VARCHAR, status VARCHAR, amount DECIMAL, "
    "signed_on DATE, note MEDIUMTEXT",
    "billing.data_detail": "id BIGINT, data_id BIGINT, period_no INT, status VARCHAR, due DECIMAL, "
    "updated_at DATETIME, note MEDIUMTEXT",
    "billing.account": "id BIGINT, parent_id BIGINT, holder VARCHAR, tier INT, balance DECIMAL, updated_at DATETIME",
    "billing_test.data": "id BIGINT, amount DECIMAL",
    "notify.notice_00": _NOTICE_SCHEMA,
    "notify.notice_01": _NOTICE_SCHEMA,
    "notify.notice_00_bak": _NOTICE_SCHEMA,
    "mysql.health_probe": "id BIGINT UNSIGNED, beat_at DATETIME",
    "field.site": "site_code CHAR, spot POINT",
    "pay.payment": "id BIGINT, detail_id BIGINT, trace_no BIGINT UNSIGNED, terminal_no INT UNSIGNED, "
    "attempts TINYINT, amount NUMERIC, fee_rate FLOAT, risk DOUBLE, settled BOOLEAN, pay_way VARCHAR, "
    "receipt VARBINARY, value_day DATE, cutoff TIME, created_at DATETIME, paid_at TIMESTAMP, fiscal_year YEAR",
}
_UNCATALOGED_TABLES = {
    "billing.Data": CATALOG["billing.data"],
    "billing.data\n": "id BIGINT",
    "billing.": "id BIGINT",
    "billing.acc/ount=*": "id BIGINT",
    "notify.notice_07": _NOTICE_SCHEMA,
    "notify.notice_٠١": _NOTICE_SCHEMA,
}
_DECIMAL_PRECISION_SCALE = {"DECIMAL": (18, 2), "NUMERIC": (38, 20)}

_SNAPSHOT_WATERMARKS = {
    "data": (2000, datetime(2024, 3, 6, tzinfo=UTC)),
    "data_detail": (1500, datetime(2024, 3, 6, 0, 0, 5, tzinfo=UTC)),
    "account": (6000, datetime(2024, 3, 18, tzinfo=UTC)),
}
_BASE_TIMES = [
    (3, 6, 0),
    (3, 11, 0),
    (3, 18, 1),
    (3, 19, 0),
    (3, 19, 16),
    (3, 20, 0),
    (3, 21, 12),
    (3, 25, 0),
    (4, 1, 0),
]
_OFFSETS_MICROS = [
    -1,
    0,
    0,
    1,
    9_999_999,
    10_000_000,
    40_000_000,
    70_000_001,
    100_000_001,
]

TEXTS = [
    "paid",
    "paid",
    "Paid",
    "paid ",
    "",
    "null",
    'a","id":7,"',
    "\\",
    "\x00\x1f\t\n\r",
    "😀￿ ",
    "[x]",
    "${a}",
]
_IDS = [0, -3, 2**63 - 1, -(2**63), 2**53 + 1, *range(2, 30)]

# Maps each source type to its (valid, invalid) JSON values.
_JSON_TOKENS_BY_TYPE = {
    "BIGINT": (
        ["1"] * 16 + [str(number) for number in _IDS],
        ['"1"', "1.0", "1e2", str(2**63), "[1]"],
    ),
    "BIGINT UNSIGNED": (["0", "7", str(2**63), str(2**64 - 1)], ["-1", str(2**64)]),
    "INT": (
        ["1", "2", "-2147483648", "2147483647"],
        ["2147483648", "1.5", '""', "true"],
    ),
    "INT UNSIGNED": (["0", "4294967295"], ["4294967296", "-1"]),
    "TINYINT": (["-128", "3", "127"], ["128"]),
    "DECIMAL": (
        ["1.50", "1.5", "15e-1", "1.5000", "0", "-0.01", "9999999999999999.99"],
        ["1.505", '"1.50"', "1e16"],
    ),
    "NUMERIC": (
        [
            "123456789012345678.12345678901234567891",
            "0.005",
            "-2.345",
            "1.2345678901234567891E-1",
        ],
        ["1e18"],
    ),
    "FLOAT": (["0.199", "1", "3e38"], ["4e38", '"NaN"']),
    "DOUBLE": (["4.1566e-05", "1e300"], ['"1"']),
    "BOOLEAN": (["true", "true", "false"], ["1", '"true"']),
    "VARBINARY": (['""', '"AIA="', '"d\\/cNIw=="'], ['"AIA"', '"é==="']),
    "DATE": (["19000", "-1", "-719162", "2932896"], ["2932897", '"0000-00-00"']),
    "DATETIME": (
        ["1710000000120", "-1", "0", "-62135596800000", "253402300799999"],
        ["253402300800000"],
    ),
    "TIME": (["-3600000000", "90000000999", "-1", "120000"], ["0.5"]),
    "TIMESTAMP": (
        ['"2024-02-29T06:07:08Z"', '"0001-01-01T00:00:00.12Z"'],
        ['"2023-02-29T06:07:08Z"', "0"],
    ),
    "YEAR": (["2024"], ['"2024"']),
}
_EXTRA_FIELDS = {
    "channel": ['"web"', '"a\\"b"', "null", "true"],
    "branch_no": ["7", "1.50", "[1,2]"],
    "Channel": ['"other"'],
    "STATUS": ["1"],
    "a.b `c`": ['"x"'],
    "big": ["0.12345678901234567890123456789012345678901234567890"],
    "nested": ['{"id":"x","data_id":[{"}":1}]}', "[" * 12 + "]" * 12],
    "due": ['"soon"', "2.25"],
    "amount": ['"much"', "3.25"],
}


def write(folder, seed, n_events=900):
    generator = _CaptureGenerator(random.Random(seed))
    for name, table in generator.fixed_tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    for name, (table, n_files) in generator.streams(n_events).items():
        (folder / f"{name}.parquet").mkdir()
        row_order = generator.random.sample(range(len(table)), len(table))
        for file_no in range(n_files):
            pq.write_table(
                table.take(row_order[file_no::n_files]),
                folder / f"{name}.parquet" / f"{file_no}.parquet",
            )


def _columns(qualified_name):
    return [
        column.split(" ", 1)
        for column in (CATALOG | _UNCATALOGED_TABLES)[qualified_name].split(", ")
    ]


def _table(rows, **types):
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types.items())
    )


class _CaptureGenerator:
    def __init__(self, rng):
        self.random = rng

    def one_of(self, *choices):
        return self.random.choice(choices)

    def rarely(self, probability=0.03):
        return self.random.random() < probability

    def row_id(self):
        return int(self.one_of(*_JSON_TOKENS_BY_TYPE["BIGINT"][0]))

    def moment(self):
        base_time = (
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
            if self.rarely()
            else datetime(2024, *self.one_of(*_BASE_TIMES), tzinfo=UTC)
        )
        return base_time + timedelta(microseconds=self.one_of(*_OFFSETS_MICROS))

    def token(self, type_name):
        string_tokens = [
            json.dumps(text, ensure_ascii=self.rarely(0.3)) for text in TEXTS
        ], ["5", "{}"]
        valid_tokens, invalid_tokens = _JSON_TOKENS_BY_TYPE.get(
            type_name, string_tokens
        )
        return (
            "null"
            if self.rarely(0.08)
            else self.one_of(*(invalid_tokens if self.rarely(0.012) else valid_tokens))
        )

    def image(self, qualified_name, row_id):
        fields = {
            name: self.token(type_name)
            for name, type_name in _columns(qualified_name)
            if not self.rarely()
        }
        if not self.rarely():
            fields["id"] = str(row_id)
        for name, tokens in _EXTRA_FIELDS.items():
            if self.rarely(0.1):
                fields.setdefault(name, self.one_of(*tokens))
        members = [(json.dumps(name), token) for name, token in fields.items()]
        if self.rarely(0.2):
            self.random.shuffle(members)
        colon, comma, pad = self.one_of(
            *[(":", ",", "")] * 5, (": ", ", ", ""), (" :\t", "\n,", " ")
        )
        text = f"{pad}{{{pad}{comma.join(name + colon + token for name, token in members)}{pad}}}{pad}"
        malformed = (
            None,
            "",
            "null",
            f"[{text}]",
            text[:-2],
            f"{text}x",
            f"{text},{text}",
            f"{text.rstrip()[:-1]},}}",
        )
        return self.one_of(*malformed) if self.rarely() else text

    def change(self, qualified_name, last_images, row_id=None):
        """Return (op, key, before, after). The before image is usually the row's last logged state."""
        op = self.one_of(*"ccuuuuuuddr", self.one_of("t", "U", "", None))
        old_id = row_id or self.row_id()
        new_id = self.row_id() if self.rarely(0.3) else old_id
        before = last_images.get((qualified_name, old_id)) if self.rarely(0.7) else None
        before = (
            (before or self.image(qualified_name, old_id))
            if op in ("u", "d")
            else self.one_of(None, "junk")
        )
        after = last_images[qualified_name, new_id] = (
            self.image(qualified_name, new_id) if op != "d" else None
        )
        return op, new_id, before, after

    def events(self, n_events):
        qualified_names = [
            "billing.data",
            "billing.data_detail",
            "billing.account",
        ] * 9 + [*CATALOG, *_UNCATALOGED_TABLES]
        tables_by_watermark = {
            seq: f"billing.{name}" for name, (seq, _) in _SNAPSHOT_WATERMARKS.items()
        }
        last_images = {}
        for seq in sorted(
            {*self.random.sample(range(-100, 10_000), n_events), *tables_by_watermark}
        ):
            qualified_name = tables_by_watermark.get(seq) or self.one_of(
                *qualified_names
            )
            op, row_id, before, after = self.change(
                qualified_name,
                last_images,
                self.random.randrange(30, 60) * self.rarely(0.15),
            )
            database, table = qualified_name.split(".")
            ddl = (
                self.one_of("", "ALTER TABLE t COMMENT 'x'")
                if op is None or self.rarely(0.01)
                else None
            )
            txn_id = None if self.rarely() else self.random.randrange(3 * n_events)
            table = None if self.rarely(0.01) else table
            row_id = None if self.rarely() else row_id
            event = (
                seq,
                txn_id,
                database,
                table,
                op,
                row_id,
                before,
                after,
                ddl,
                self.moment(),
                self.moment(),
            )
            yield from [event] * (
                40 if self.rarely(0.003) else self.one_of(1, 1, 1, 1, 2, 3)
            )

    def payloads(self, n_messages):
        last_images = {}
        for _ in range(n_messages):
            op, _, before, after = self.change("pay.payment", last_images)
            database, table = self.one_of(
                *[("pay", "payment")] * 9,
                ("pay", "Payment"),
                ("pay_test", "payment"),
                ("pay", 7),
            )
            source = {
                "version": "x",
                "db": database,
                "table": table,
                "pos": "9" if self.rarely() else self.random.randrange(60),
            }
            header = {
                "source": source,
                "op": op,
                "ts_ms": (
                    self.one_of(2**62, 1.5)
                    if self.rarely()
                    else self.one_of(-1, 1710000000120)
                ),
            }
            header |= {"ddl": "ALTER TABLE\n`payment`"} if op is None else {}
            text = f'{{"before":{before or "null"},"after":{after or "null"},{json.dumps(header)[1:]}'.replace(
                ":junk", ":null"
            )
            malformed = (
                None,
                "",
                "[]",
                '{"ts_ms":1}',
                '{"source":[],"op":"c"}',
                "connection reset",
                text[:40],
                f"{text}}}",
            )
            yield from [
                self.one_of(*malformed) if self.rarely(0.08) else text
            ] * self.one_of(1, 1, 1, 2, 3)

    def lines(self, n_lines):
        for line_no in range(n_lines):
            key = self.one_of("hot", "hot", "Hot", "hot ", "", "😀")
            value = self.one_of("x", "y", "X", ",z", "a=>b\n", "v,w")
            text = (
                self.one_of("", key, f"{key},", f"{key},,")
                if self.rarely(0.1)
                else f"{key},{value}"
            )
            yield line_no, self.moment(), text

    def streams(self, n_events):
        change_log = _table(
            self.events(n_events),
            seq=LONG,
            txn_id=LONG,
            db_name=TEXT,
            table_name=TEXT,
            op=TEXT,
            row_id=LONG,
            before_image=TEXT,
            after_image=TEXT,
            ddl=TEXT,
            committed_at=INSTANT,
            arrived_at=INSTANT,
        )
        messages = [
            (msg_no, self.moment(), payload)
            for msg_no, payload in enumerate(self.payloads(n_events // 3))
        ]
        line_schema = {"line_no": LONG, "arrived_at": INSTANT, "line_text": TEXT}
        return {
            "change_log": (change_log, 3),
            "wire_messages": (
                _table(messages, msg_no=LONG, arrived_at=INSTANT, payload=TEXT),
                3,
            ),
            "left_lines": (_table(self.lines(n_events // 5), **line_schema), 3),
            "right_lines": (_table(self.lines(n_events // 5), **line_schema), 2),
        }

    def rows(self, n_rows, **columns):
        """Generate a table with unique IDs. Each other column is given as (Arrow type, values to sample)."""
        ids = [1, *self.random.sample([*_IDS, *range(30, n_rows + 10)], n_rows - 1)]
        sampled_rows = [
            (row_id, *(self.one_of(*values) for _, values in columns.values()))
            for row_id in ids
        ]
        return _table(
            sampled_rows,
            id=LONG,
            **{name: arrow_type for name, (arrow_type, _) in columns.items()},
        )

    def fixed_tables(self):
        text = (TEXT, [None, *TEXTS])
        foreign_key = (LONG, [None] * 5 + [1] * 20 + _IDS)
        small_int = (INT, [None, 1, 2])
        money = MONEY, [
            None,
            Decimal("1.50"),
            Decimal("0.00"),
            Decimal("-9999999999999999.99"),
        ]
        dates = pa.date32(), [
            None,
            date(1, 1, 1),
            date(1582, 10, 10),
            date(1969, 12, 31),
            date(9999, 12, 31),
        ]
        timestamps = INSTANT, [
            None,
            datetime(1, 1, 1, tzinfo=UTC),
            datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
            self.moment(),
        ]
        wide_money = pa.decimal128(20, 4), money[1]
        columns = [
            (
                *qualified_name.split("."),
                name,
                col_no,
                type_name,
                *_DECIMAL_PRECISION_SCALE.get(type_name, (None, None)),
                name == "id",
            )
            for qualified_name in CATALOG
            for col_no, (name, type_name) in enumerate(_columns(qualified_name), 1)
        ]
        return {
            "source_columns": _table(
                self.random.sample(columns, len(columns)),
                db_name=TEXT,
                table_name=TEXT,
                col_name=TEXT,
                col_no=INT,
                type_name=TEXT,
                type_size=INT,
                type_scale=INT,
                is_primary=pa.bool_(),
            ),
            "snapshot_marks": _table(
                [
                    (name, *watermark)
                    for name, watermark in _SNAPSHOT_WATERMARKS.items()
                ],
                table_name=TEXT,
                mark_seq=LONG,
                marked_at=INSTANT,
            ),
            "snap_data": self.rows(
                50,
                account_id=foreign_key,
                contract_no=(TEXT, TEXTS),
                status=text,
                amount=money,
                signed_on=dates,
                note=text,
            ),
            "snap_data_detail": self.rows(
                120,
                data_id=foreign_key,
                period_no=small_int,
                status=text,
                due=money,
                updated_at=timestamps,
                note=text,
            ),
            "snap_account": self.rows(
                50,
                parent_id=foreign_key,
                holder=text,
                tier=small_int,
                balance=money,
                updated_at=timestamps,
            ),
            "dwd_contract_bills": self.rows(
                80,
                data_id=foreign_key,
                contract_no=text,
                period_no=(LONG, small_int[1]),
                status=text,
                amount=wide_money,
                due=wide_money,
                signed_on=dates,
                updated_at=timestamps,
                note=text,
                reviewer=text,
            ),
            "schedule_rows": self.schedules(),
            "wallet_rows": self.wallets(text, dates, timestamps),
        }

    def schedules(self):
        epoch_days = INT, [
            None,
            0,
            -1,
            -141_430,
            -719_163,
            -719_162,
            2_932_896,
            2_932_897,
            2**31 - 1,
            -(2**31),
        ]
        boundaries = [
            2**63 - 1,
            -(2**63),
            -62_135_596_800_001,
            -62_135_596_800_000,
            253_402_300_799_999,
            253_402_300_800_000,
        ]
        time_spec = LONG, [
            None,
            0,
            -1,
            -1000,
            -1_000_000,
            10_000,
            90_000_000_000,
            1_654_718_396_120,
            1_710_037_800_000,
            *boundaries,
        ]
        retry_type = pa.struct([("day_no", INT), ("stamp_ms", LONG)])
        retries = pa.list_(retry_type), [
            None,
            [],
            [None, (None, None), (19_152, -1), (2**31 - 1, 100)],
        ]
        time_columns = dict.fromkeys(
            ["stamp_ms", "stamp_us", "stamp_ns", "time_us", "time_ns", "plain_seconds"],
            time_spec,
        )
        return self.rows(120, day_no=epoch_days, **time_columns, retries=retries)

    def wallets(self, text, dates, timestamps):
        def make_decimals(scale, *unscaled):
            return [
                None,
                *(
                    Decimal(f"{sign * number}e-{scale}")
                    for number in (0, 1, *unscaled)
                    for sign in (1, -1)
                ),
            ]

        def make_map_entries_type(key_type, value_type):
            return pa.list_(pa.struct([("k", key_type), ("v", value_type)]))

        # DST edge cases: nonexistent and ambiguous local times in Shanghai, and a nonexistent one in Los Angeles.
        dst_times = [
            datetime(1986, 5, 4, 2, 30),
            datetime(1986, 9, 14, 1, 30, 0, 1),
            datetime(2024, 3, 10, 2, 30),
        ]
        return self.rows(
            120,
            holder=text,
            tariff=text,
            grade=(pa.int16(), [None, 0, -5]),
            enabled=(pa.bool_(), [None, True, False]),
            credit=(
                pa.decimal128(12, 2),
                make_decimals(2, 127, 128, 129, 256, 32_768, 10**12 - 1),
            ),
            rate=(
                pa.decimal128(38, 20),
                make_decimals(20, 2**63, 2**64 - 1, 2**64, 2**119, 10**38 - 1),
            ),
            fingerprint=(pa.binary(), [None, b"", b"\xff", bytes(range(256))]),
            opened_on=dates,
            seen_at=timestamps,
            server_clock=(
                pa.timestamp("us"),
                [None, datetime(1969, 12, 31, 23, 59, 59, 999_999), *dst_times],
            ),
            tag_list=(pa.list_(TEXT), [None, [], [None, *TEXTS]]),
            attrs=(
                make_map_entries_type(TEXT, TEXT),
                [
                    None,
                    [],
                    [None],
                    [
                        ("b", None),
                        None,
                        (None, "x"),
                        ('"', "\n"),
                        ("b", "again"),
                        ("B", ""),
                    ],
                ],
            ),
            caps=(
                make_map_entries_type(INT, pa.decimal128(12, 2)),
                [
                    None,
                    [],
                    [
                        (30, None),
                        None,
                        (7, Decimal("-1.28")),
                        (7, Decimal(0)),
                        (None, None),
                    ],
                ],
            ),
            issuer=(
                pa.struct([("town", TEXT), ("since_on", pa.date32())]),
                [None, (None, None), ("", date(1969, 1, 1))],
            ),
        )
