"""Reference SQL for the expected results of the restart plans."""

from rowtide.plans.billing_sql import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    CONTRACT_COLUMNS,
    LAST_IMAGE_PER_ID,
    WITH_TABLES,
    window_start_expr,
)

RESUMABLE_SYNC = f"""{WITH_TABLES}
SELECT 'stopped' AS stage, {BILL_COLUMNS}, seq AS last_seq FROM bill_history
WHERE sub_seq = 1 AND (is_snapshot OR arrived_at < TIMESTAMPTZ '2024-03-20 00:00:00Z') {LAST_IMAGE_PER_ID}
UNION ALL
SELECT 'resumed', {BILL_COLUMNS}, seq FROM bill_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
"""

NEW_TABLE_BACKFILL = f"""{WITH_TABLES}
SELECT * EXCLUDE (seq), seq AS last_seq FROM (
    SELECT 'ods_sync_data' AS mirror, {CONTRACT_COLUMNS}, seq
    FROM contract_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
    UNION ALL BY NAME
    SELECT 'ods_sync_account' AS mirror, {ACCOUNT_COLUMNS}, seq
    FROM account_history WHERE sub_seq = 1 {LAST_IMAGE_PER_ID}
)
"""

RESYNC_EXISTING_MIRROR = f"""{WITH_TABLES}
SELECT {ACCOUNT_COLUMNS}, origin FROM (
    SELECT *, 'earlier' AS origin FROM account_log WHERE seq <= (SELECT mark_seq FROM account_mark)
    UNION ALL SELECT *, if(is_snapshot, 'snapshot', 'log') FROM account_history
)
WHERE sub_seq = 1 QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, is_snapshot DESC) = 1
"""

RESUMABLE_WIDE_TABLE = f"""{WITH_TABLES}
SELECT d.id, d.data_id, d.status, d.due, m.contract_no, m.amount, {window_start_expr("d.arrived_at")} AS window_start,
       m.seq AS master_seq, d.seq AS detail_seq
FROM contract_log m JOIN bill_log d ON m.id = d.data_id AND {window_start_expr("m.arrived_at")} = {window_start_expr("d.arrived_at")}
WHERE m.op <> 'd' AND d.op <> 'd'
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY (window_start, d.seq, d.sub_seq, m.seq, m.sub_seq) DESC) = 1
"""
