"""Expected results of the monitoring plans that produce exact values."""

from rowtide.plans.billing_sql import WITH_CHANGES, window_start_expr

ARRIVAL_TIME_WINDOWS = f"""{WITH_CHANGES}
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, db_name, table_name, count(*) AS n_changes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, {window_start_expr("arrived_at")} AS window_start FROM changes) GROUP BY ALL
"""

TRANSACTION_ASSEMBLY = f"""{WITH_CHANGES}
SELECT txn_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_changes,
       list_sort(list(DISTINCT db_name || '.' || table_name)) AS table_paths, max(arrived_at) AS complete_at,
       count(DISTINCT {window_start_expr("arrived_at")}) AS n_windows
FROM changes WHERE txn_id IS NOT NULL GROUP BY txn_id
"""

REPLICATION_BACKLOG = f"""{WITH_CHANGES},
minutes AS (
    SELECT db_name, {window_start_expr("moment", 60)} AS minute_start, count(*) FILTER (is_commit) AS n_committed,
           count(*) FILTER (NOT is_commit) AS n_arrived
    FROM (SELECT db_name, unnest([committed_at, arrived_at]) AS moment, unnest([true, false]) AS is_commit FROM changes)
    GROUP BY ALL
)
SELECT *, (sum(n_committed - n_arrived) OVER (PARTITION BY db_name ORDER BY minute_start))::BIGINT AS backlog
FROM minutes
"""

HOT_ROW_KEYS = f"""{WITH_CHANGES}
SELECT db_name, table_name, row_number() OVER (same_table ORDER BY count(*) DESC, row_id) AS place, row_id,
       count(*) AS approx_changes, (sum(count(*)) OVER same_table)::BIGINT AS n_changes
FROM changes WHERE row_id IS NOT NULL GROUP BY db_name, table_name, row_id
WINDOW same_table AS (PARTITION BY db_name, table_name) QUALIFY place <= 10
"""
