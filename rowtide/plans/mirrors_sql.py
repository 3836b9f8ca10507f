"""Expected results of the mirror plans."""

from rowtide.plans.billing_sql import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    CONTRACT_COLUMNS,
    LAST_IMAGE_PER_ID,
    WITH_IMAGES,
    WITH_PAYMENTS,
    WITH_TABLES,
    field,
)

DATABASE_SYNC = f"""{WITH_TABLES}
SELECT 'ods_sync_data' AS mirror, {CONTRACT_COLUMNS} FROM contract_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
UNION ALL BY NAME
SELECT 'ods_sync_data_detail' AS mirror, {BILL_COLUMNS} FROM bill_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
UNION ALL BY NAME
SELECT 'ods_sync_account' AS mirror, {ACCOUNT_COLUMNS} FROM account_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
"""

DATABASE_SYNC_WITH_DELETES = f"""{WITH_TABLES}
SELECT 'ods_sync_data' AS mirror, {CONTRACT_COLUMNS} FROM contract_now
UNION ALL BY NAME SELECT 'ods_sync_data_detail' AS mirror, {BILL_COLUMNS} FROM bill_now
UNION ALL BY NAME SELECT 'ods_sync_account' AS mirror, {ACCOUNT_COLUMNS} FROM account_now
"""

SOFT_DELETE_MIRROR = f"""{WITH_TABLES}
SELECT {BILL_COLUMNS}, sub_seq = 0 AS is_deleted, if(sub_seq = 0, committed_at, NULL) AS deleted_at, seq AS last_seq
FROM bill_history {LAST_IMAGE_PER_ID}
"""

MIRROR_WITH_NEW_FIELDS = f"""{WITH_TABLES}
SELECT {CONTRACT_COLUMNS}, channel, branch_no
FROM contract_now LEFT JOIN (
    SELECT seq AS last_seq, exact->>'channel' AS channel, exact->>'branch_no' AS branch_no
    FROM images WHERE sub_seq = 1 AND seq > (SELECT mark_seq FROM contract_mark)
) USING (last_seq)
"""

SHARDED_TABLES_MERGE = f"""{WITH_IMAGES}
SELECT table_name AS shard, id, {field("account_id", "BIGINT")}, {field("status", "VARCHAR")},
       {field("body", "VARCHAR")}, seq AS last_seq
FROM images WHERE db_name = 'notify' AND regexp_full_match(table_name, 'notice_[0-9][0-9]')
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, sub_seq DESC) = 1 AND sub_seq = 1
"""

RAW_FEED_SYNC = f"""{WITH_PAYMENTS}
SELECT id, detail_id, trace_no, attempts, amount, settled, pay_way, value_day, created_at, paid_at, seq AS last_seq
FROM payment_now
"""

CHANGELOG_UPSERT = f"{WITH_TABLES} FROM contract_now"

ROW_VERSION_HISTORY = f"""{WITH_TABLES},
intervals AS (
    SELECT id, seq, lead(seq) OVER by_id AS to_seq, lead(committed_at) OVER by_id AS valid_to
    FROM (SELECT DISTINCT id, seq, committed_at FROM contract_history) WINDOW by_id AS (PARTITION BY id ORDER BY seq)
)
SELECT {CONTRACT_COLUMNS}, seq AS from_seq, to_seq, committed_at AS valid_from, valid_to, to_seq IS NULL AS is_current
FROM contract_history JOIN intervals USING (id, seq) WHERE sub_seq = 1
"""
