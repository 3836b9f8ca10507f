"""Expected results of the point-in-time plans."""

from rowtide.plans.billing_sql import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    CONTRACT_COLUMNS,
    LAST_IMAGE_PER_ID,
    WITH_TABLES,
)

TABLE_AS_OF_TIME = f"""{WITH_TABLES}
SELECT {BILL_COLUMNS}, seq AS last_seq FROM bill_history
WHERE is_snapshot OR committed_at <= TIMESTAMPTZ '2024-03-21 12:00:00Z' {LAST_IMAGE_PER_ID} AND sub_seq = 1
"""

DAILY_TABLE_PARTITIONS = f"""{WITH_TABLES},
days AS (SELECT DATE '2024-03-18' + range::INT AS business_day FROM range(14))
SELECT business_day, {ACCOUNT_COLUMNS}
FROM days JOIN account_history ON is_snapshot OR epoch_us(committed_at) < epoch_us(business_day + INTERVAL 16 HOUR)
QUALIFY row_number() OVER (PARTITION BY business_day, id ORDER BY seq DESC, sub_seq DESC) = 1 AND sub_seq = 1
"""


def _contracts_before(timestamp: str) -> str:
    return f"""
    SELECT {CONTRACT_COLUMNS} FROM contract_history
    WHERE is_snapshot OR committed_at < TIMESTAMPTZ '{timestamp}' {LAST_IMAGE_PER_ID} AND sub_seq = 1"""


NET_CHANGES = f"""{WITH_TABLES},
old AS ({_contracts_before("2024-03-11 00:00:00Z")}),
new AS ({_contracts_before("2024-03-25 00:00:00Z")})
SELECT if(id IN (SELECT id FROM old), 'update', 'insert') AS net_op, * FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT 'delete', * FROM old ANTI JOIN new USING (id)
"""


def _bills_before(day: str) -> str:
    return f"""
    SELECT {BILL_COLUMNS} FROM bill_history
    WHERE is_snapshot OR committed_at < TIMESTAMPTZ '{day} 00:00:00Z' {LAST_IMAGE_PER_ID} AND sub_seq = 1"""


_ROLLBACK_COLUMNS = ", ".join(
    f"if(bad.id = old.id AND cur.{name} IS NOT DISTINCT FROM bad.{name}, old.{name}, cur.{name}) AS {name}"
    for name in BILL_COLUMNS.split(", ")
)

PERIOD_ROLLBACK = f"""{WITH_TABLES},
old AS ({_bills_before("2024-03-20")}),
bad AS ({_bills_before("2024-03-21")}),
cur AS (SELECT {BILL_COLUMNS} FROM bill_now),
undone AS (
    SELECT {_ROLLBACK_COLUMNS} FROM cur LEFT JOIN bad ON bad.id = cur.id LEFT JOIN old ON old.id = cur.id
    EXCEPT FROM bad ANTI JOIN old USING (id)
)
SELECT *, if(id IN (SELECT id FROM (FROM undone EXCEPT FROM cur)), 'reverted', 'none') AS repair FROM undone
UNION ALL SELECT *, 'restored' FROM old ANTI JOIN bad USING (id) ANTI JOIN cur USING (id)
"""
