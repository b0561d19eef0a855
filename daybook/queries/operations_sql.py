"""DuckDB reference SQL for the operation lifecycle reports."""

from daybook.queries.rules_sql import HAS_REAL_ACCOUNTS, STATUSES

# Deduplicated status events, numbered in order within each operation.
_EVENTS = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY operation_id ORDER BY transaction_dt, list_position({STATUSES}, status)
        ) AS place
    FROM (
        SELECT DISTINCT operation_id, transaction_dt, status FROM src_transactions
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
            AND list_contains({STATUSES}, status)))"""

OPERATION_CURRENT_STATUS = f"""
    SELECT operation_id, arg_max(status, place) AS status, max(transaction_dt) AS status_dt,
        min(transaction_dt) AS first_dt, count(*) AS events, bool_or(status = 'done') AS ever_done,
        bool_or(status = 'chargeback') AS ever_charged_back
    FROM {_EVENTS} GROUP BY operation_id"""

OPERATION_STATUS_HISTORY = f"""
    WITH islands AS (
        SELECT *,
            place - row_number() OVER (PARTITION BY operation_id, status ORDER BY place) AS island
        FROM {_EVENTS}),
    spells AS (
        SELECT operation_id, status, min(place) AS place, min(transaction_dt) AS valid_from,
            count(*) AS events
        FROM islands GROUP BY operation_id, status, island)
    SELECT operation_id, row_number() OVER in_turn AS version, status, valid_from,
        lead(valid_from) OVER in_turn AS valid_to, events
    FROM spells WINDOW in_turn AS (PARTITION BY operation_id ORDER BY place)"""

STATUS_TRANSITIONS = f"""
    WITH moves AS (
        SELECT operation_id, transaction_dt::DATE AS day, status AS to_status,
            lag(status, 1, 'start') OVER in_turn AS from_status,
            date_diff('microsecond', lag(transaction_dt) OVER in_turn, transaction_dt) / 1e6 AS took
        FROM {_EVENTS} WINDOW in_turn AS (PARTITION BY operation_id ORDER BY place))
    SELECT day, from_status, to_status, count(*) AS moves,
        count(DISTINCT operation_id) AS operations, avg(took) AS mean_seconds,
        max(took) AS max_seconds
    FROM moves GROUP BY ALL"""

SETTLEMENT_TIME_PERCENTILES = """
    WITH started AS (
        SELECT *, min(transaction_dt) FILTER (status = 'queued')
            OVER (PARTITION BY operation_id, transaction_type) AS start_dt
        FROM src_transactions WHERE operation_id IS NOT NULL AND transaction_type IS NOT NULL),
    durations AS (
        SELECT start_dt::DATE AS day, transaction_type,
            min(date_diff('microsecond', start_dt, transaction_dt))
                FILTER (status = 'done' AND transaction_dt >= start_dt) / 1e6 AS took
        FROM started WHERE start_dt IS NOT NULL GROUP BY operation_id, transaction_type, start_dt),
    lists AS (
        SELECT day, transaction_type, count(*) AS started, count(took) AS finished,
            list(took ORDER BY took NULLS LAST) AS sorted
        FROM durations GROUP BY ALL)
    SELECT day, transaction_type, started, finished,
        sorted[ceil(0.50 * finished)::BIGINT] AS p50_seconds,
        sorted[ceil(0.95 * finished)::BIGINT] AS p95_seconds,
        sorted[ceil(0.99 * finished)::BIGINT] AS p99_seconds
    FROM lists"""

OPEN_OPERATIONS_BY_DAY = f"""
    WITH steps AS {_EVENTS},
    states AS (
        SELECT day, arg_max(status, place) AS state, min(transaction_dt) AS first_dt,
            state IN ('queued', 'in_progress') AS is_open
        FROM (SELECT DISTINCT transaction_dt::DATE AS day FROM steps)
        JOIN steps ON transaction_dt::DATE <= day GROUP BY day, operation_id)
    SELECT day, count(*) FILTER (state = 'queued') AS queued,
        count(*) FILTER (state = 'in_progress') AS in_progress,
        count(*) FILTER (is_open AND first_dt < day) AS carried_over,
        min(first_dt) FILTER (is_open) AS oldest_first_dt
    FROM states GROUP BY day"""

CHARGEBACK_OPERATIONS = """
    SELECT operation_id, count(*) FILTER (status = 'chargeback') AS chargeback_rows,
        count(*) FILTER (status = 'done') AS done_rows,
        min(transaction_dt) FILTER (status = 'chargeback') AS first_chargeback_dt,
        min(transaction_dt) FILTER (status = 'done') AS first_done_dt,
        first_chargeback_dt::DATE - first_done_dt::DATE AS days_between
    FROM stg_transactions GROUP BY operation_id HAVING chargeback_rows > 0"""

OUTCOMES_BY_COUNTRY_AND_TYPE = f"""
    SELECT ['country_type', 'country', 'type', 'total'][grouping(country, transaction_type) + 1]
            AS level,
        country, transaction_type, count(DISTINCT operation_id) AS operations,
        count(DISTINCT operation_id) FILTER (status = 'done') AS done,
        count(DISTINCT operation_id) FILTER (status = 'blocked') AS blocked,
        count(DISTINCT operation_id) FILTER (status = 'chargeback') AS charged_back,
        charged_back / operations AS chargeback_share
    FROM stg_transactions WHERE {HAS_REAL_ACCOUNTS}
    GROUP BY CUBE (country, transaction_type) HAVING operations > 0"""
