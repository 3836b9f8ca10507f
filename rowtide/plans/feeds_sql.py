"""Expected results of the feed plans."""

from rowtide.plans.billing_sql import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    WITH_CHANGES,
    WITH_ENVELOPES,
    WITH_IMAGES,
    WITH_PAYMENTS,
    WITH_TABLES,
    date_text,
    field,
    floor_div,
    instant_text,
    json_text,
)

_CONTRACT_JSON = {
    "id": "id",
    "account_id": "account_id",
    "contract_no": "to_json(contract_no)",
    "status": "to_json(status)",
    "amount": "amount",
    "signed_on": "signed_on - DATE '1970-01-01'",
    "note": "to_json(note)",
}
_UPDATED_MILLIS = floor_div("epoch_us(updated_at)", 1000)
_BILL_JSON = {
    "id": "id",
    "data_id": "data_id",
    "period_no": "period_no",
    "status": "to_json(status)",
    "due": "due",
    "updated_at": _UPDATED_MILLIS,
    "note": "to_json(note)",
}
_ACCOUNT_JSON = {
    "id": "id",
    "parent_id": "parent_id",
    "holder": "to_json(holder)",
    "tier": "tier",
    "balance": "balance",
    "updated_at": _UPDATED_MILLIS,
}
_ISO_SIGNED_ON = {"signed_on": f"to_json({date_text(_CONTRACT_JSON['signed_on'])})"}
_ISO_UPDATED_AT = {"updated_at": f"to_json({instant_text(_UPDATED_MILLIS)})"}

DATABASE_SNAPSHOT = f"""
SELECT 'billing' AS db_name, table_name, id AS row_id, 'r' AS op, mark_seq AS seq, marked_at AS committed_at,
       after_image
FROM (
    SELECT 'data' AS table_name, id, {json_text(**_CONTRACT_JSON)} AS after_image FROM snap_data
    UNION ALL SELECT 'data_detail', id, {json_text(**_BILL_JSON)} FROM snap_data_detail
    UNION ALL SELECT 'account', id, {json_text(**_ACCOUNT_JSON)} FROM snap_account
) JOIN snapshot_marks USING (table_name)
"""

SNAPSHOT_THEN_LOG = f"""{WITH_TABLES}
SELECT seq, op, committed_at, {ACCOUNT_COLUMNS} FROM account_history WHERE sub_seq = 1
"""

CAPTURE_FILTER = f"""{WITH_CHANGES}
SELECT seq, table_name, op, before_image, after_image, arrived_at
FROM changes WHERE db_name = 'billing' AND regexp_full_match(table_name, 'data|acc.*') AND op <> 'd'
"""

SKIP_OPERATIONS = f"""{WITH_CHANGES}
SELECT seq, db_name, table_name, op, row_id, committed_at FROM changes WHERE op <> 'd'
"""

ENVELOPE_TO_CHANGELOG = f"""{WITH_IMAGES}
SELECT seq, sub_seq, db_name, table_name, row_kind, image, arrived_at FROM all_images
"""

SPLIT_MASTER_DETAIL = f"""{WITH_IMAGES}
SELECT seq, sub_seq, if(table_name = 'data', 'master', 'detail') AS side,
       if(table_name = 'data', id, try_cast(doc->>'data_id' AS BIGINT)) AS join_key, row_kind, image
FROM images WHERE db_name = 'billing' AND table_name IN ('data', 'data_detail') AND join_key IS NOT NULL
"""

CHANGELOG_TO_TYPED = (
    f"{WITH_TABLES} SELECT seq, sub_seq, row_kind, {BILL_COLUMNS} FROM bill_log"
)

CONFORM_SOURCE_TYPES = f"{WITH_PAYMENTS} SELECT * EXCLUDE (seq, sub_seq) FROM payment_log WHERE sub_seq = 1"

CONFORM_TO_TARGET = f"""{WITH_IMAGES}
SELECT seq, id, {field("data_id", "BIGINT")}, {field("contract_no", "VARCHAR")}, {field("period_no", "BIGINT")},
       {field("status", "VARCHAR")}, {field("amount", "DECIMAL(20,4)")}, {field("due", "DECIMAL(20,4)")},
       {field("signed_on", "DATE")}, {field("updated_at", "TIMESTAMPTZ")}, {field("note", "VARCHAR")},
       {field("reviewer", "VARCHAR")}
FROM images WHERE db_name = 'billing' AND table_name IN ('data', 'data_detail') AND sub_seq = 1
"""

LOG_COMPACTION = f"""{WITH_IMAGES}
SELECT db_name, table_name, id, seq, row_kind, if(sub_seq = 1, image, NULL) AS image
FROM images QUALIFY row_number() OVER (PARTITION BY db_name, table_name, id ORDER BY seq DESC, sub_seq DESC) = 1
"""

SCHEMA_CHANGE_FEED = """
SELECT DISTINCT seq, db_name, table_name, committed_at, ddl
FROM change_log WHERE db_name = 'billing' AND ddl IS NOT NULL
"""

CHANGE_QUARANTINE = f"""{WITH_IMAGES}
SELECT seq, db_name, table_name, op, reason FROM changes JOIN faults USING (seq) WHERE reason IS NOT NULL
UNION ALL SELECT seq, db_name, table_name, op, 'unknown_op' FROM changes WHERE op NOT IN ('r', 'c', 'u', 'd')
"""

ROUTE_BY_TABLE = f"""{WITH_IMAGES}
SELECT db_name || '.' || table_name AS route, seq, sub_seq, row_kind, image
FROM all_images SEMI JOIN source_columns USING (db_name, table_name)
WHERE db_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'innodb', 'sys')
"""

CHANGELOG_ISO_EXPORT = f"""{WITH_TABLES}
SELECT seq, sub_seq, 'data' AS table_name, row_kind, {json_text(**_CONTRACT_JSON | _ISO_SIGNED_ON)} AS image
FROM contract_log WHERE op <> 'd'
UNION ALL SELECT seq, sub_seq, 'data_detail', row_kind, {json_text(**_BILL_JSON | _ISO_UPDATED_AT)}
FROM bill_log WHERE op <> 'd'
UNION ALL SELECT seq, sub_seq, 'account', row_kind, {json_text(**_ACCOUNT_JSON | _ISO_UPDATED_AT)}
FROM account_log WHERE op <> 'd'
"""

REDELIVERY_DEDUP = f"""{WITH_ENVELOPES}
SELECT min(msg_no) AS msg_no, arg_min(arrived_at, msg_no) AS arrived_at, seq, count(*) AS n_deliveries,
       max(msg_no) AS last_msg_no
FROM envelopes GROUP BY payload, seq
"""
