"""DuckDB reference SQL for the payer and payee reports."""

from daybook.queries.rules_sql import (
    IS_CHARGED_BACK,
    LATEST_RATES,
    IS_REAL_PAYMENT,
    IS_TRANSFER_TYPE,
    priced,
    settled_payments_sql,
)

ROLLING_ACTIVE_PAYERS = f"""
    WITH visits AS (
        SELECT DISTINCT day AS seen, currency_code, account_number_from AS payer,
            min(day) OVER (PARTITION BY currency_code, account_number_from) AS first_seen
        FROM {settled_payments_sql()} WHERE day IS NOT NULL AND currency_code IS NOT NULL)
    SELECT day, currency_code, count(DISTINCT payer) FILTER (seen = day) AS payers_1d,
        count(DISTINCT payer) FILTER (seen > day - 7) AS payers_7d,
        count(DISTINCT payer) AS payers_28d,
        count(DISTINCT payer) FILTER (first_seen = day) AS new_payers
    FROM (SELECT DISTINCT seen AS day, currency_code FROM visits) JOIN visits USING (currency_code)
    WHERE seen BETWEEN day - 27 AND day GROUP BY ALL"""

TOP_PAYERS_PER_DAY = f"""
    WITH payers AS (
        SELECT day, account_number_from, sum(if(amount < 0, -usd, usd)) AS volume_usd,
            count(DISTINCT operation_id) AS operations
        FROM {priced(settled_payments_sql(), LATEST_RATES)}
        WHERE day IS NOT NULL AND currency_code IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
    SELECT day,
        row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC, account_number_from) AS place,
        account_number_from, volume_usd, operations,
        volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY day), 0) AS share
    FROM payers QUALIFY place <= 10"""

ACCOUNT_DAILY_POSITION = f"""
    WITH flows AS (
        SELECT CASE WHEN ends_with(transaction_type, '_incoming') THEN account_number_to
                WHEN ends_with(transaction_type, '_outgoing') THEN account_number_from
                END AS account,
            currency_code, transaction_dt::DATE AS day, count(*) AS row_count,
            sum(amount)::DECIMAL(38, 0) AS net_amount
        FROM stg_transactions
        WHERE status = 'done' AND transaction_dt IS NOT NULL AND currency_code IS NOT NULL
            AND amount IS NOT NULL AND NOT {IS_CHARGED_BACK}
        GROUP BY ALL)
    SELECT *, sum(net_amount) OVER (PARTITION BY account, currency_code ORDER BY day) AS position
    FROM flows WHERE account > 0"""

CHARGEBACK_RATE_BY_PAYEE = f"""
    SELECT date_trunc('month', transaction_dt)::DATE AS month, account_number_to,
        count(DISTINCT operation_id) AS operations, count(DISTINCT account_number_from) AS payers,
        count(DISTINCT operation_id) FILTER ({IS_CHARGED_BACK}) AS charged_back,
        charged_back / operations AS chargeback_rate
    FROM stg_transactions WHERE {IS_REAL_PAYMENT} AND transaction_dt IS NOT NULL GROUP BY 1, 2"""

_LEG_MATCH_KEY = (
    "day, family, account_number_from, account_number_to, currency_code, abs_amount"
)

TRANSFER_LEG_MATCHING = f"""
    WITH legs AS (
        SELECT *, transaction_dt::DATE AS day, split_part(transaction_type, '_', 1) AS family,
            split_part(transaction_type, '_', 2) AS direction,
            abs(amount::DECIMAL(19, 0)) AS abs_amount,
            row_number() OVER (
                PARTITION BY {_LEG_MATCH_KEY}, direction ORDER BY transaction_dt, operation_id
            ) AS pair_no
        FROM stg_transactions
        WHERE status = 'done' AND {IS_TRANSFER_TYPE} AND account_number_from IS NOT NULL
            AND account_number_to IS NOT NULL AND currency_code IS NOT NULL
            AND amount IS NOT NULL AND transaction_dt IS NOT NULL)
    SELECT {_LEG_MATCH_KEY}, pair_no, sent.operation_id AS outgoing_id,
        received.operation_id AS incoming_id
    FROM (FROM legs WHERE direction = 'outgoing') AS sent
    FULL JOIN (FROM legs WHERE direction = 'incoming') AS received USING ({_LEG_MATCH_KEY}, pair_no)"""

REPEATED_PAYMENTS = f"""
    SELECT operation_id, transaction_dt, account_number_from, amount,
        lag(operation_id) OVER alike AS previous_id, lag(transaction_dt) OVER alike AS previous_dt
    FROM stg_transactions
    WHERE {IS_REAL_PAYMENT} AND amount <> 0 AND currency_code IS NOT NULL
        AND transaction_type IS NOT NULL AND transaction_dt IS NOT NULL
    WINDOW alike AS (
        PARTITION BY account_number_from, account_number_to, currency_code, transaction_type, amount
        ORDER BY transaction_dt, operation_id)
    QUALIFY previous_id <> operation_id AND transaction_dt <= previous_dt + INTERVAL 120 SECOND"""

PAYER_COHORT_RETENTION = f"""
    WITH visits AS (
        SELECT DISTINCT account_number_from, date_trunc('week', day)::DATE AS week,
            min(week) OVER (PARTITION BY account_number_from) AS cohort_week
        FROM {settled_payments_sql()} WHERE day IS NOT NULL)
    SELECT cohort_week, active_week, (active_week - cohort_week) // 7 AS weeks_since,
        count(DISTINCT account_number_from) AS cohort_size,
        count(*) FILTER (week = active_week) AS active_payers,
        active_payers / cohort_size AS retention
    FROM visits JOIN (SELECT DISTINCT week AS active_week FROM visits) ON active_week >= cohort_week
    GROUP BY cohort_week, active_week"""
