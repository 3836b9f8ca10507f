"""Shared DuckDB CTEs used to compute the expected results of the plans.

They are a deliberately simple reference implementation and share no code with the jobs.
"""

CONTRACT_COLUMNS = "id, account_id, contract_no, status, amount, signed_on, note"
BILL_COLUMNS = "id, data_id, period_no, status, due, updated_at, note"
ACCOUNT_COLUMNS = "id, parent_id, holder, tier, balance, updated_at"

LAST_IMAGE_PER_ID = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, sub_seq DESC) = 1"
)


def floor_div(dividend: str, divisor: int | str) -> str:
    return f"(({dividend} - ({dividend} % {divisor} + {divisor}) % {divisor}) // {divisor})"


def window_start_expr(timestamp: str, seconds: int | str = 10) -> str:
    micros = f"({seconds} * 1000000::BIGINT)"
    return f"make_timestamptz({floor_div(f'epoch_us({timestamp})', micros)} * {micros})"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def clock_text(millis: str) -> str:
    time_of_day = f"epoch_ms((({millis}) % 86400000 + 86400000) % 86400000)"
    return rf"regexp_replace(strftime({time_of_day}, '%H:%M:%S.%g'), '(\.000|0{{1,2}})$', '') || 'Z'"


def date_text(days: str) -> str:
    formatted = f"strftime(DATE '1970-01-01' + ({days})::INT, '%Y-%m-%d')"
    return f"CASE WHEN {days} BETWEEN -719162 AND 2932896 THEN {formatted} END"


def instant_text(millis: str) -> str:
    return f"{date_text(floor_div(f'({millis})::HUGEINT', 86400000))} || 'T' || {clock_text(millis)}"


def json_text(**fields: str) -> str:
    """Return SQL that builds a compact JSON object from each field's JSON text expression."""
    members = " || ',' || ".join(
        f"""'"{name}":' || coalesce(({expr})::VARCHAR, 'null')"""
        for name, expr in fields.items()
    )
    return f"'{{' || {members} || '}}'"


def _validated_images_ctes(changes_cte: str, event_key: str) -> str:
    """Build the CTEs ``faults`` (each change's rejection reason, if any) and ``images`` (valid changes' row images).

    The ``exact`` column quotes an image's numbers, since DuckDB would otherwise parse decimals as doubles.
    """
    return rf"""
all_images AS (
    SELECT * EXCLUDE (before_image, after_image), 0 AS sub_seq,
           if(op = 'u', 'UPDATE_BEFORE', 'DELETE') AS row_kind, before_image AS image
    FROM {changes_cte} WHERE op IN ('u', 'd')
    UNION ALL
    SELECT * EXCLUDE (before_image, after_image), 1, if(op = 'u', 'UPDATE_AFTER', 'INSERT'), after_image
    FROM {changes_cte} WHERE op IN ('r', 'c', 'u')
),
documents AS (SELECT *, {_object_or_null("image")} AS doc, {_quote_numbers("doc")} AS exact FROM all_images),
fields AS (
    SELECT {event_key}, type_name, type_size, type_scale,
           json_type(doc, '/' || col_name) AS kind, json_extract_string(exact, '/' || col_name) AS value,
           if(kind IN ('BIGINT', 'UBIGINT'), try_cast(value AS HUGEINT), NULL) AS whole,
           kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           1::HUGEINT << MAP {{'TINYINT': 8, 'SMALLINT': 16, 'MEDIUMINT': 24, 'INT': 32, 'INTEGER': 32, 'BIGINT': 64}}
               [split_part(type_name, ' ', 1)] AS span
    FROM documents JOIN source_columns USING (db_name, table_name)
),
misfits AS (
    SELECT {event_key} FROM fields
    WHERE kind <> 'NULL' AND (CASE
        WHEN span IS NOT NULL AND type_name LIKE '%UNSIGNED' THEN whole BETWEEN 0 AND span - 1
        WHEN span IS NOT NULL THEN whole BETWEEN -span // 2 AND span // 2 - 1
        WHEN regexp_matches(type_name, 'DECIMAL|NUMERIC') THEN is_number
            AND NOT regexp_matches(value, '\.\d{{20}}0*[1-9]')
            AND regexp_full_match(
                right(try_cast(value AS DECIMAL(38, 20))::VARCHAR, 20 - coalesce(type_scale, 20)), '0*')
            AND length(trunc(abs(try_cast(value AS DECIMAL(38, 20))))::VARCHAR) <= coalesce(type_size - type_scale, 18)
        WHEN type_name LIKE 'FLOAT%' THEN is_number AND isfinite(try_cast(value AS FLOAT))
        WHEN type_name LIKE 'DOUBLE%' THEN is_number AND isfinite(try_cast(value AS DOUBLE))
        WHEN type_name = 'BOOLEAN' THEN kind = 'BOOLEAN'
        WHEN type_name = 'YEAR' THEN whole BETWEEN 1 AND 9999
        WHEN type_name = 'DATE' THEN whole BETWEEN -719162 AND 2932896
        WHEN type_name = 'DATETIME' THEN whole BETWEEN -62135596800000 AND 253402300799999
        WHEN type_name = 'TIME' THEN try_cast(whole AS BIGINT) IS NOT NULL
        WHEN type_name = 'TIMESTAMP' THEN value LIKE '____-__-__T__:__:__%Z' AND year(try_cast(value AS TIMESTAMP)) > 0
        WHEN type_name LIKE '%BINARY' THEN kind = 'VARCHAR'
            AND regexp_full_match(value, '[A-Za-z0-9+/]*=?=?') AND length(value) % 4 = 0
        WHEN regexp_matches(type_name, 'CHAR|TEXT') THEN kind = 'VARCHAR'
        ELSE true END) IS NOT true
),
faults AS (
    SELECT {event_key}, CASE
        WHEN bool_or(image IS NULL) THEN 'missing_image'
        WHEN bool_or(doc IS NULL) THEN 'bad_json'
        WHEN bool_or(json_type(doc, '/id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc->>'id' AS BIGINT) IS NULL)
            THEN 'bad_key'
        WHEN {event_key} IN (FROM misfits) THEN 'bad_value' END AS reason
    FROM documents GROUP BY {event_key}
),
images AS (
    SELECT *, try_cast(doc->>'id' AS BIGINT) AS id
    FROM documents WHERE {event_key} IN (SELECT {event_key} FROM faults WHERE reason IS NULL)
)"""


def _object_or_null(expr: str) -> str:
    """Return SQL that nulls out anything but a strict JSON object. DuckDB accepts trailing commas, NaN and Infinity."""
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_strict = rf"NOT regexp_matches({outside_strings}, '(?i),\s*[}}\]]|nan|inf')"
    return rf"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{') AND {is_strict} THEN {expr} END"


def _quote_numbers(expr: str, marker: str = "") -> str:
    return rf"""regexp_replace({expr}, '([{{,]\s*"\w+"\s*:\s*)(-?\d[-+.\deE]*)', '\1"{marker}\2"', 'g')"""


def field(name: str, sql_type: str) -> str:
    """Return SQL that extracts a row image field from ``images`` as ``sql_type``, or null on a type mismatch."""
    value = f"json_extract_string(exact, '/{name}')"
    is_string = f"json_type(doc, '/{name}') = 'VARCHAR'"
    if sql_type == "VARCHAR":
        return f"if({is_string}, {value}, NULL) AS {name}"
    number = f"if({is_string}, NULL, {value})"
    decode_exprs = {
        "DATE": f"try(DATE '1970-01-01' + {number}::INT)",
        "TIMESTAMPTZ": f"try(make_timestamptz({number}::BIGINT * 1000))",
    }
    return (
        f"{decode_exprs.get(sql_type, f'try_cast({number} AS {sql_type})')} AS {name}"
    )


def _table(alias: str, table: str, columns: str, types: str) -> str:
    """Build a table's CTEs: ``_log`` (typed changelog), ``_history`` (snapshot and changes) and ``_now`` (current rows)."""
    typed_columns = ", ".join(
        field(name, sql_type)
        for name, sql_type in zip(columns.split(", "), types.split())
    )
    return f"""
{alias}_log AS (
    SELECT seq, sub_seq, op, row_kind, committed_at, arrived_at, false AS is_snapshot, {typed_columns}
    FROM images WHERE db_name = 'billing' AND table_name = '{table}'
),
{alias}_mark AS (FROM snapshot_marks WHERE table_name = '{table}'),
{alias}_history AS (
    FROM {alias}_log WHERE seq > (SELECT mark_seq FROM {alias}_mark)
    UNION ALL
    SELECT mark_seq, 1, 'r', 'INSERT', marked_at, marked_at, true, {columns} FROM snap_{table}, {alias}_mark
),
{alias}_now AS (SELECT {columns}, seq AS last_seq FROM (FROM {alias}_history {LAST_IMAGE_PER_ID}) WHERE sub_seq = 1)"""


WITH_CHANGES = "WITH changes AS (SELECT DISTINCT * FROM change_log WHERE op IS NOT NULL AND table_name IS NOT NULL)"

WITH_IMAGES = f"{WITH_CHANGES},{_validated_images_ctes('changes', 'seq')}"

WITH_TABLES = ",".join(
    [
        WITH_IMAGES,
        _table(
            "contract",
            "data",
            CONTRACT_COLUMNS,
            "BIGINT BIGINT VARCHAR VARCHAR DECIMAL(18,2) DATE VARCHAR",
        ),
        _table(
            "bill",
            "data_detail",
            BILL_COLUMNS,
            "BIGINT BIGINT INT VARCHAR DECIMAL(18,2) TIMESTAMPTZ VARCHAR",
        ),
        _table(
            "account",
            "account",
            ACCOUNT_COLUMNS,
            "BIGINT BIGINT VARCHAR INT DECIMAL(18,2) TIMESTAMPTZ",
        ),
    ]
)


def _image_in_envelope(name: str) -> str:
    marked_json = f"nullif(json_extract({_quote_numbers('doc', '#number#')}, '/{name}')::VARCHAR, 'null')"
    return rf"""regexp_replace({marked_json}, '"#number#([^"]*)"', '\1', 'g') AS {name}_image"""


def _envelope_value(path: str, json_types: str) -> str:
    return f"if(json_type(doc, '{path}') IN ({json_types}), json_extract_string(doc, '{path}'), NULL)"


_TEXT = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"

WITH_ENVELOPES = f"""
WITH messages AS (
    SELECT msg_no, arrived_at, payload,
           {_envelope_value("/source/db", _TEXT)} AS db_name,
           {_envelope_value("/source/table", _TEXT)} AS table_name,
           try_cast({_envelope_value("/source/pos", _INTEGER)} AS BIGINT) AS seq,
           try_cast({_envelope_value("/ts_ms", _INTEGER)} AS BIGINT) AS ts_ms,
           {_envelope_value("/op", _TEXT)} AS op,
           {_envelope_value("/ddl", _TEXT)} AS ddl,
           {_image_in_envelope("before")},
           {_image_in_envelope("after")}
    FROM (SELECT *, {_object_or_null("payload")} AS doc FROM wire_messages)
),
envelopes AS (
    FROM messages
    WHERE db_name IS NOT NULL AND table_name IS NOT NULL AND seq IS NOT NULL AND coalesce(op, ddl) IS NOT NULL
      AND ts_ms BETWEEN -62135596800000 AND 253402300799999
)"""

WITH_PAYMENTS = f"""{WITH_ENVELOPES},
payment_changes AS (FROM envelopes WHERE db_name = 'pay' AND table_name = 'payment'),
{_validated_images_ctes("payment_changes", "msg_no")},
payment_log AS (
    SELECT seq, sub_seq, msg_no, id, {field("detail_id", "BIGINT")}, {field("trace_no", "DECIMAL(20,0)")},
           {field("terminal_no", "BIGINT")}, {field("attempts", "INT")}, {field("amount", "DECIMAL(38,20)")},
           {field("fee_rate", "FLOAT")}, {field("risk", "DOUBLE")}, {field("settled", "BOOLEAN")},
           {field("pay_way", "VARCHAR")}, try(from_base64(doc->>'receipt')) AS receipt, {field("value_day", "DATE")},
           {clock_text("try_cast(doc->>'cutoff' AS BIGINT) // 1000")} AS cutoff, {field("created_at", "TIMESTAMPTZ")},
           try_cast(doc->>'paid_at' AS TIMESTAMPTZ) AS paid_at, doc->>'fiscal_year' AS fiscal_year
    FROM images
),
payment_now AS (
    FROM payment_log
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, msg_no DESC, sub_seq DESC) = 1 AND sub_seq = 1
)"""
