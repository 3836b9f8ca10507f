"""Reference SQL for the expected results of the session plans."""

from rowtide.plans.billing_sql import WITH_TABLES


def _sessionize(events_table: str, key: str) -> str:
    """Build SQL that adds ``session_start`` to each event. A gap of over 30 seconds starts a new session."""
    window_spec = f"PARTITION BY {key} ORDER BY arrived_at"
    return f"""
    SELECT *, max(if(pause <= 30000000, NULL, arrived_at)) OVER ({window_spec}) AS session_start
    FROM (
        SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER ({window_spec})) AS pause
        FROM {events_table}
    )"""


_WITH_LINES = f"""
WITH lines AS (
    SELECT side, line_no, arrived_at, split_part(line_text, ',', 1) AS line_key,
           split_part(line_text, ',', 2) AS line_value
    FROM (SELECT 'left' AS side, * FROM left_lines UNION ALL SELECT 'right', * FROM right_lines)
    WHERE contains(rtrim(line_text, ','), ',')
),
placed AS ({_sessionize("lines", "line_key")}),
whole AS (
    SELECT line_key, session_start, max(arrived_at) + INTERVAL 30 SECOND AS session_end,
           coalesce(list(line_value ORDER BY arrived_at, line_no) FILTER (side = 'left'), []) AS left_values,
           coalesce(list(line_value ORDER BY arrived_at, line_no) FILTER (side = 'right'), []) AS right_values
    FROM placed GROUP BY line_key, session_start
),
so_far AS (
    SELECT side, line_no, line_key, session_start,
           coalesce(list(line_value) FILTER (side = 'left') OVER up_to_here, []) AS left_values,
           coalesce(list(line_value) FILTER (side = 'right') OVER up_to_here, []) AS right_values
    FROM placed WINDOW up_to_here AS (PARTITION BY line_key, session_start ORDER BY arrived_at, side, line_no)
)"""

_REPORT = """concat(
    'data stream first:', chr(10), array_to_string([line_key || '=>' || v || chr(10) FOR v IN left_values], ''),
    'data stream second:', chr(10), array_to_string([line_key || '=>' || v FOR v IN right_values], '')) AS report"""

KEY_VALUE_LINES = f"{_WITH_LINES} FROM lines"

SESSION_COGROUP = f"{_WITH_LINES} FROM whole"

SESSION_COGROUP_RUNNING = f"{_WITH_LINES} FROM so_far"

SESSION_COGROUP_JOB = (
    f"{_WITH_LINES} SELECT side, line_no, line_key, {_REPORT} FROM so_far"
)

COGROUP_REPORT = f"{_WITH_LINES} SELECT line_key, session_start, {_REPORT} FROM whole"

SESSION_UNMATCHED_VALUES = f"""{_WITH_LINES}
SELECT line_key, session_start, line_value, count(*) FILTER (side = 'left') AS n_left,
       count(*) FILTER (side = 'right') AS n_right
FROM placed GROUP BY ALL HAVING n_left <> n_right
"""

MASTER_DETAIL_SESSIONS = f"""{WITH_TABLES},
edits AS (
    SELECT id AS data_id, arrived_at, seq AS master_seq, amount FROM contract_log WHERE sub_seq = 1
    UNION ALL BY NAME
    SELECT data_id, arrived_at, id AS bill_id FROM bill_log WHERE sub_seq = 1 AND data_id IS NOT NULL
)
SELECT data_id, session_start, max(arrived_at) + INTERVAL 30 SECOND AS session_end, count(master_seq) AS n_masters,
       count(bill_id) AS n_details, count(DISTINCT bill_id) AS n_bills, arg_max_null(amount, master_seq) AS amount
FROM ({_sessionize("edits", "data_id")}) GROUP BY data_id, session_start
"""
