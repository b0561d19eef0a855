"""DuckDB reference SQL for each stream's expected output after all rows are processed."""

from daybook.queries.rules_sql import (
    HAS_REAL_ACCOUNTS,
    STATUSES,
    TRANSACTION_LINES,
    clean_transactions,
    metrics,
    round_timestamps_sql,
)

STREAM_LOAD_TRANSACTIONS = f"""
    WITH batch AS (FROM {TRANSACTION_LINES} WHERE reason IS NULL)
    FROM {clean_transactions("batch")}"""

STREAM_GLOBAL_METRICS = f"SELECT * FROM {metrics()}"

STREAM_LATEST_RATES = """
    SELECT currency_code, currency_code_with, max(date_update) AS date_update,
        first(currency_with_div ORDER BY date_update DESC, currency_with_div DESC)
            AS currency_with_div,
        count(DISTINCT date_update) AS updates
    FROM src_currencies WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

STREAM_DEDUP_TRANSACTIONS = (
    f"SELECT DISTINCT * FROM {round_timestamps_sql('src_transactions')}"
)

STREAM_HOURLY_VOLUME = f"""
    SELECT date_trunc('hour', transaction_dt) AS hour_start, currency_code, status,
        count(*) AS row_count, sum(amount)::DECIMAL(38, 0) AS amount_sum
    FROM (SELECT DISTINCT * FROM src_transactions)
    WHERE {HAS_REAL_ACCOUNTS} AND transaction_dt IS NOT NULL GROUP BY ALL"""

STREAM_CHARGEBACK_MATCHES = """
    WITH steps AS (
        SELECT DISTINCT operation_id, transaction_dt, status FROM src_transactions
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL)
    SELECT back.operation_id, back.transaction_dt AS chargeback_dt, paid.transaction_dt AS done_dt,
        done_dt::DATE AS mart_day,
        date_diff('microsecond', done_dt, chargeback_dt) / 1e6 AS delay_seconds
    FROM steps AS back
    LEFT JOIN steps AS paid ON paid.operation_id = back.operation_id AND paid.status = 'done'
        AND paid.transaction_dt
            BETWEEN back.transaction_dt - INTERVAL 720 HOUR AND back.transaction_dt
    WHERE back.status = 'chargeback'"""

STREAM_OVERDUE_OPERATIONS = f"""
    WITH operations AS (
        SELECT operation_id, min(transaction_dt) AS first_dt,
            min(transaction_dt) FILTER (status IN ('blocked', 'done', 'chargeback')) AS outcome_dt,
            max(max(transaction_dt)) OVER () AS clock
        FROM src_transactions
        WHERE operation_id IS NOT NULL AND list_contains({STATUSES}, status)
        GROUP BY operation_id)
    SELECT operation_id, first_dt, outcome_dt, if(outcome_dt IS NULL, 'open', 'late') AS state
    FROM operations WHERE coalesce(outcome_dt, clock) > first_dt + INTERVAL 1 HOUR"""

STREAM_AUTHORISATION_BURSTS = """
    WITH marked AS (
        SELECT *, (transaction_dt <= lag(transaction_dt) OVER in_time + INTERVAL 300 SECOND)
            IS NOT TRUE AS starts
        FROM src_transactions
        WHERE transaction_type = 'authorisation' AND account_number_from > 0
            AND operation_id IS NOT NULL AND transaction_dt IS NOT NULL
        WINDOW in_time AS (PARTITION BY account_number_from ORDER BY transaction_dt)),
    numbered AS (
        SELECT *, count_if(starts)
            OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS session_no
        FROM marked)
    SELECT account_number_from, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
        count(DISTINCT operation_id) AS operations
    FROM numbered GROUP BY account_number_from, session_no HAVING operations >= 5"""
