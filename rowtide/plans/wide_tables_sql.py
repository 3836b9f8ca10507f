"""Reference SQL for the expected results of the plans that join contracts and bills."""

from rowtide.plans.billing_sql import WITH_PAYMENTS, WITH_TABLES, window_start_expr

_SAME_KEY_AND_WINDOW = f"m.id = d.data_id AND {window_start_expr('m.arrived_at')} = {window_start_expr('d.arrived_at')}"
_MERGED_COLUMNS = "d.id, d.data_id, m.contract_no, d.period_no, d.status, m.amount, d.due, m.signed_on, d.updated_at, d.note"
_WITH_EXPECTED = f"""{WITH_TABLES},
expected AS (SELECT {_MERGED_COLUMNS} FROM bill_now d JOIN contract_now m ON m.id = d.data_id)"""


def _wide_table_sql(pair_predicate: str) -> str:
    return f"""{WITH_TABLES},
winners AS (
    SELECT {_MERGED_COLUMNS}, 'd' IN (m.op, d.op) AS is_removed
    FROM contract_history m JOIN bill_history d ON {_SAME_KEY_AND_WINDOW} WHERE {pair_predicate}
    QUALIFY row_number() OVER (
        PARTITION BY d.id ORDER BY ({window_start_expr("d.arrived_at")}, d.seq, d.sub_seq, m.seq, m.sub_seq) DESC) = 1
)
FROM dwd_contract_bills ANTI JOIN winners USING (id)
UNION ALL BY NAME SELECT * EXCLUDE (is_removed) FROM winners WHERE NOT is_removed
"""


MASTER_DETAIL_WIDE_TABLE = _wide_table_sql("m.op <> 'd' AND d.op <> 'd'")

WIDE_TABLE_WITH_DELETES = _wide_table_sql("true")

TUMBLING_WINDOW_JOIN = f"""{WITH_TABLES}
SELECT m.seq AS master_seq, m.sub_seq AS master_sub_seq, d.seq AS detail_seq, d.sub_seq AS detail_sub_seq,
       {window_start_expr("d.arrived_at")} AS window_start, d.id, d.data_id, d.status, d.due, m.contract_no, m.amount
FROM contract_log m JOIN bill_log d ON {_SAME_KEY_AND_WINDOW}
"""

WINDOW_JOIN_MISSES = f"""{WITH_TABLES},
m AS (SELECT DISTINCT id, arrived_at FROM contract_log WHERE op <> 'd'),
missed AS (FROM bill_log d ANTI JOIN m ON {_SAME_KEY_AND_WINDOW} WHERE d.sub_seq = 1 AND d.data_id IS NOT NULL)
SELECT d.seq, d.id, d.data_id, {window_start_expr("d.arrived_at")} AS window_start,
       least(epoch_us(d.arrived_at) - epoch_us(earlier.arrived_at), epoch_us(later.arrived_at) - epoch_us(d.arrived_at))
           AS nearest_micros
FROM missed d
ASOF LEFT JOIN m earlier ON earlier.id = d.data_id AND earlier.arrived_at <= d.arrived_at
ASOF LEFT JOIN m later ON later.id = d.data_id AND later.arrived_at >= d.arrived_at
"""

WINDOW_SIZE_SWEEP = f"""{WITH_TABLES},
sizes AS (SELECT unnest([1, 10, 60, 600, 3600]) AS window_seconds),
masters AS (
    SELECT window_seconds, id AS data_id, {window_start_expr("arrived_at", "window_seconds")} AS start, count(*) AS m
    FROM contract_log, sizes WHERE op <> 'd' GROUP BY ALL
),
details AS (
    SELECT window_seconds, data_id, {window_start_expr("arrived_at", "window_seconds")} AS start, count(*) AS n
    FROM bill_log, sizes WHERE op <> 'd' AND data_id IS NOT NULL GROUP BY ALL
)
SELECT window_seconds, coalesce(sum(n), 0)::BIGINT AS n_details,
       coalesce(sum(n) FILTER (m > 0), 0)::BIGINT AS n_matched,
       coalesce(sum(m * n), 0)::BIGINT AS n_pairs, coalesce(max(m * n), 0) AS max_pairs
FROM sizes LEFT JOIN details USING (window_seconds) LEFT JOIN masters USING (window_seconds, data_id, start)
GROUP BY window_seconds
"""

WIDE_TABLE_REBUILD = f"""{_WITH_EXPECTED}
SELECT expected.*, stored.reviewer FROM expected LEFT JOIN dwd_contract_bills stored USING (id)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(expected.{name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
    for name in "data_id contract_no period_no status amount due signed_on updated_at note".split()
)

WIDE_TABLE_DRIFT = f"""{_WITH_EXPECTED}
SELECT id, CASE WHEN stored.id IS NULL THEN 'missing' WHEN expected.id IS NULL THEN 'extra' ELSE 'stale' END AS finding,
       [name FOR name IN [{_DIFFERING_COLUMNS}] IF name IS NOT NULL AND finding = 'stale'] AS stale_columns
FROM expected FULL JOIN dwd_contract_bills stored USING (id) WHERE finding <> 'stale' OR len(stale_columns) > 0
"""

CONTINUOUS_THREE_TABLE_JOIN = f"""{WITH_TABLES}
SELECT b.id, b.data_id, b.status, b.due, c.contract_no, c.amount, c.account_id, a.holder, a.balance
FROM bill_now b LEFT JOIN contract_now c ON c.id = b.data_id LEFT JOIN account_now a ON a.id = c.account_id
"""

CONTRACT_TOTALS_VIEW = f"""{WITH_TABLES}
SELECT data_id, count(*) AS n_bills, count(*) FILTER (status = 'paid') AS n_paid, sum(due) AS total_due,
       max(due) AS max_due
FROM bill_now WHERE data_id IS NOT NULL GROUP BY data_id
"""

MASTER_AS_OF_DETAIL_CHANGE = f"""{WITH_TABLES},
states AS (
    SELECT id, seq, if(sub_seq = 1, {{'seq': seq, 'status': status, 'amount': amount}}, NULL) AS held
    FROM contract_history QUALIFY row_number() OVER (PARTITION BY id, seq ORDER BY sub_seq DESC) = 1
)
SELECT d.seq, d.id, d.data_id, d.due, m.held.seq AS master_seq, m.held.status AS master_status, m.held.amount AS amount
FROM (FROM bill_history WHERE sub_seq = 1 AND NOT is_snapshot) d
ASOF LEFT JOIN states m ON m.id = d.data_id AND m.seq < d.seq
"""

NESTED_CONTRACT_DOCUMENTS = f"""{WITH_TABLES}
SELECT id, contract_no, status, amount, coalesce(bills, []) AS bills
FROM contract_now LEFT JOIN (
    SELECT data_id,
           list({{'id': id, 'period_no': period_no, 'status': status, 'due': due}} ORDER BY period_no NULLS LAST, id)
               AS bills
    FROM bill_now GROUP BY data_id
) ON data_id = id
"""

BILL_PAYMENT_MATCH = f"""{WITH_TABLES},
paid AS (
    {WITH_PAYMENTS}
    SELECT detail_id AS id, count(*) AS n, sum(round(amount, 2)) AS total
    FROM payment_now WHERE settled AND detail_id IS NOT NULL GROUP BY detail_id
)
SELECT id AS detail_id, bill_now.id IS NOT NULL AS has_bill, due, coalesce(n, 0) AS n_payments,
       coalesce(total, 0) AS paid, due - coalesce(total, 0) AS outstanding
FROM bill_now FULL JOIN paid USING (id)
"""
