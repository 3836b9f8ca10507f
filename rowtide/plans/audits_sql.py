"""DuckDB reference queries for the expected results of the audit plans."""

from rowtide.plans.billing_sql import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    CONTRACT_COLUMNS,
    LAST_IMAGE_PER_ID,
    WITH_CHANGES,
    WITH_IMAGES,
    WITH_TABLES,
    utc_day,
)

FIELD_LEVEL_CHANGES = f"""{WITH_IMAGES},
cells AS (
    SELECT seq, sub_seq, table_name, committed_at, id, col_name,
           if(type_name = 'DECIMAL',
              try_cast(json_extract_string(exact, '/' || col_name) AS DECIMAL(18, 2))::VARCHAR,
              json_extract_string(doc, '/' || col_name)) AS value
    FROM images JOIN source_columns USING (db_name, table_name) WHERE db_name = 'billing' AND op = 'u'
)
SELECT seq, new.table_name, new.committed_at, new.id, col_name, old.value AS old_value, new.value AS new_value
FROM cells old JOIN cells new USING (seq, col_name)
WHERE old.sub_seq = 0 AND new.sub_seq = 1 AND old.value IS DISTINCT FROM new.value
"""

CHANGE_CHAIN_AUDIT = f"""{WITH_TABLES},
contents AS (
    SELECT seq, sub_seq, op, id, 'data' AS table_name, ({CONTRACT_COLUMNS})::VARCHAR AS content FROM contract_log
    UNION ALL SELECT seq, sub_seq, op, id, 'data_detail', ({BILL_COLUMNS})::VARCHAR FROM bill_log
    UNION ALL SELECT seq, sub_seq, op, id, 'account', ({ACCOUNT_COLUMNS})::VARCHAR FROM account_log
)
SELECT seq, sub_seq, table_name, id, CASE
           WHEN sub_seq = 0 AND lag(sub_seq) OVER chain = 0 THEN 'lost_insert'
           WHEN sub_seq = 0 AND lag(content) OVER chain <> content THEN 'lost_update'
           WHEN sub_seq = 1 AND lag(sub_seq) OVER chain = 1 AND op <> 'r' THEN 'lost_delete'
       END AS problem, lag(seq) OVER chain AS previous_seq
FROM contents WINDOW chain AS (PARTITION BY table_name, id ORDER BY seq, sub_seq) QUALIFY problem IS NOT NULL
"""

OUT_OF_ORDER_CHANGES = f"""{WITH_CHANGES}
SELECT seq, db_name, table_name, row_id,
       max(seq) OVER (same_row ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_seq,
       epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER (same_row ORDER BY seq DESC) AS behind_micros
FROM changes WHERE row_id IS NOT NULL
WINDOW same_row AS (PARTITION BY db_name, table_name, row_id) QUALIFY newest_seq > seq
"""

SNAPSHOT_LOG_RECONCILE = f"""{WITH_TABLES},
logged AS (
    SELECT id, seq, sub_seq, ({ACCOUNT_COLUMNS}) AS content
    FROM account_log, account_mark WHERE seq <= mark_seq {LAST_IMAGE_PER_ID}
),
unsettled AS (
    SELECT id FROM account_log, account_mark WHERE seq > mark_seq AND committed_at < marked_at + INTERVAL 1 HOUR
),
seen AS (SELECT id, ({ACCOUNT_COLUMNS}) AS content FROM snap_account)
SELECT id, seq AS last_seq, CASE
           WHEN sub_seq = 0 THEN if(seen.id IS NULL, 'match', 'not_deleted')
           WHEN seen.id IS NULL THEN 'missing'
           ELSE if(logged.content IS DISTINCT FROM seen.content, 'differs', 'match')
       END AS finding
FROM logged ANTI JOIN unsettled USING (id) LEFT JOIN seen USING (id)
"""

SCHEMA_DRIFT_REPORT = f"""{WITH_IMAGES},
names AS (
    SELECT seq, db_name, table_name, json_keys(doc) AS found, listed
    FROM images JOIN (SELECT db_name, table_name, list(col_name) AS listed FROM source_columns GROUP BY ALL)
        USING (db_name, table_name)
    WHERE sub_seq = 1
)
SELECT db_name, table_name, field_name, if(list_contains(found, field_name), 'added', 'absent') AS drift,
       count(*) AS n_images, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, unnest(found || listed) AS field_name FROM names)
WHERE list_contains(found, field_name) <> list_contains(listed, field_name) GROUP BY ALL
"""

DAILY_CONTROL_TOTALS = f"""{WITH_TABLES},
states AS (
    SELECT *, sub_seq AS present, sub_seq * coalesce(money, 0)::DECIMAL(28, 2) AS held FROM (
        SELECT 'data' AS table_name, id, seq, sub_seq, row_kind, committed_at, amount AS money FROM contract_history
        UNION ALL SELECT 'data_detail', id, seq, sub_seq, row_kind, committed_at, due FROM bill_history
        UNION ALL SELECT 'account', id, seq, sub_seq, row_kind, committed_at, balance FROM account_history
    )
),
effects AS (
    SELECT *, present - lag(present, 1, 0) OVER chain AS on_rows, held - lag(held, 1, 0) OVER chain AS on_money
    FROM states WINDOW chain AS (PARTITION BY table_name, id ORDER BY seq, sub_seq)
),
days AS (
    SELECT table_name, {utc_day("committed_at")} AS booked_on,
           count(*) FILTER (row_kind <> 'UPDATE_BEFORE') AS n_entries,
           sum(on_rows)::BIGINT AS row_change, sum(on_money) AS money_change
    FROM effects GROUP BY ALL
)
SELECT *, (sum(row_change) OVER to_date)::BIGINT AS closing_rows, sum(money_change) OVER to_date AS closing_money
FROM days WINDOW to_date AS (PARTITION BY table_name ORDER BY booked_on)
"""

KEY_LINEAGE = f"""{WITH_TABLES},
departures AS (
    SELECT seq, max(id) FILTER (sub_seq = 0) AS old_id, max(id) FILTER (sub_seq = 1) AS new_id
    FROM bill_log WHERE op IN ('u', 'd') GROUP BY seq HAVING old_id IS DISTINCT FROM new_id
),
moves AS (
    SELECT m.*, if(s.new_id IS NULL, NULL, s.seq) AS next_move, s.seq IS NOT NULL AS has_successor
    FROM departures m ASOF LEFT JOIN departures s ON s.old_id = m.new_id AND s.seq > m.seq WHERE m.new_id IS NOT NULL
)
FROM (
    WITH RECURSIVE chains AS (
        SELECT seq, old_id, new_id, new_id AS final_id, 1::BIGINT AS n_moves, has_successor AS is_deleted
        FROM moves WHERE next_move IS NULL
        UNION ALL
        SELECT m.seq, m.old_id, m.new_id, c.final_id, c.n_moves + 1, c.is_deleted
        FROM moves m JOIN chains c ON m.next_move = c.seq
    )
    FROM chains
)
"""

CASCADE_DELETE_CLOSURE = f"""{WITH_TABLES},
links AS (
    SELECT 'account' AS table_name, id, 'account' AS parent_table, parent_id FROM account_now
    UNION ALL SELECT 'data', id, 'account', account_id FROM contract_now
    UNION ALL SELECT 'data_detail', id, 'data', data_id FROM bill_now
)
FROM (
    WITH RECURSIVE orphans AS (
        SELECT table_name, id, parent_table AS missing_table, parent_id AS missing_id, 1 AS depth
        FROM links l ANTI JOIN links p ON p.table_name = l.parent_table AND p.id = l.parent_id
        WHERE parent_id IS NOT NULL
        UNION ALL
        SELECT l.table_name, l.id, o.missing_table, o.missing_id, o.depth + 1
        FROM links l JOIN orphans o ON o.table_name = l.parent_table AND o.id = l.parent_id
    )
    FROM orphans
)
"""
