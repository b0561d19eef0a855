"""DuckDB reference SQL for the data quality checks on the source, staging and the mart."""

from daybook.queries.rules_sql import (
    IS_CHARGED_BACK,
    CLOSING_QUOTES,
    USD_RATES,
    IS_MART_TYPE,
    HAS_REAL_ACCOUNTS,
    IS_REAL_PAYMENT,
    SOURCE_EMPTY_AS_NULL,
    STATUSES,
    EXCEEDS_MAX_LENGTH,
    TRANSACTION_COLUMNS,
    metrics,
    priced,
    round_timestamps_sql,
    settled_payments_sql,
)

_MERGE_KEY = "operation_id, account_number_from, account_number_to, transaction_dt"
_UPDATE_COLUMNS = "(currency_code, country, status, transaction_type, amount)"

DEDUP_TRANSACTIONS = f"SELECT *, count(*) AS copies FROM {round_timestamps_sql('src_transactions')} GROUP BY ALL"

DEDUP_CURRENCIES = f"""
    SELECT *, count(*) AS copies FROM {round_timestamps_sql("src_currencies", "date_update")} GROUP BY ALL"""


def _key_violations_sql(dedup_sql: str, *key_columns: str) -> str:
    return f"""
    SELECT {", ".join(key_columns)}, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in key_columns)} THEN 'null_key'
            WHEN distinct_rows > 1 THEN 'conflict' ELSE 'repeat' END AS kind
    FROM ({dedup_sql}) GROUP BY {", ".join(key_columns)} HAVING kind = 'null_key' OR row_count > 1"""


KEY_VIOLATIONS_TRANSACTIONS = _key_violations_sql(
    DEDUP_TRANSACTIONS, "operation_id", "transaction_dt", "status"
)

KEY_VIOLATIONS_CURRENCIES = _key_violations_sql(
    DEDUP_CURRENCIES, "date_update", "currency_code", "currency_code_with"
)

MERGE_TRANSACTIONS_CHANGES = f"""
    WITH batch AS (
        SELECT *, count(*) OVER (PARTITION BY {_MERGE_KEY}) AS batch_rows
        FROM (SELECT DISTINCT * FROM {round_timestamps_sql("src_transactions")})),
    held AS (
        SELECT {_MERGE_KEY}, count(*) AS staged_rows, first({_UPDATE_COLUMNS}) AS staged_values,
            first(status) AS staged_status, first(amount) AS staged_amount
        FROM stg_transactions GROUP BY ALL)
    SELECT {TRANSACTION_COLUMNS},
        CASE WHEN staged_rows IS NULL THEN 'insert'
            WHEN staged_rows > 1 OR batch_rows > 1 THEN 'ambiguous'
            WHEN {_UPDATE_COLUMNS} IS NOT DISTINCT FROM staged_values THEN 'unchanged'
            ELSE 'update' END AS action,
        CASE WHEN action = 'update' THEN staged_status END AS old_status,
        CASE WHEN action = 'update' THEN staged_amount END AS old_amount
    FROM batch LEFT JOIN held USING ({_MERGE_KEY})"""

MERGE_CURRENCIES_CHANGES = f"""
    WITH offered AS (
        SELECT date_update, currency_code, currency_code_with, count(*) AS versions,
            CASE WHEN count(*) = 1 THEN first(currency_with_div) END AS new_rate
        FROM ({DEDUP_CURRENCIES})
        WHERE date_update IS NOT NULL AND currency_code IS NOT NULL
            AND currency_code_with IS NOT NULL
        GROUP BY ALL)
    SELECT date_update, currency_code, currency_code_with, versions,
        currency_with_div AS old_rate, new_rate,
        CASE WHEN versions > 1 THEN 'conflict' WHEN held.date_update IS NULL THEN 'insert'
            WHEN old_rate IS NOT DISTINCT FROM new_rate THEN 'unchanged' ELSE 'update' END AS action
    FROM offered
    LEFT JOIN stg_currencies AS held USING (date_update, currency_code, currency_code_with)"""

CONSTRAINT_REPORT = f"""
    WITH judged AS (
        SELECT transaction_dt::DATE AS day, count(*) OVER (PARTITION BY day) AS day_rows, [
            CASE WHEN coalesce(operation_id, '') = '' THEN 'null_operation' END,
            CASE WHEN account_number_from IS NULL OR account_number_to IS NULL
                OR currency_code IS NULL OR country IS NULL OR status IS NULL
                OR transaction_type IS NULL OR amount IS NULL OR transaction_dt IS NULL
                THEN 'null_value' END,
            CASE WHEN {EXCEEDS_MAX_LENGTH} THEN 'too_long' END,
            CASE WHEN NOT list_contains({STATUSES}, status) THEN 'unknown_status' END,
            CASE WHEN NOT regexp_full_match(transaction_type,
                'authorisation|c2a_incoming|(sbp|transfer|c2b_partner)_(incoming|outgoing)')
                THEN 'unknown_type' END,
            CASE WHEN currency_code IS NOT NULL AND currency_code NOT IN
                (SELECT currency_code FROM src_currencies WHERE currency_code IS NOT NULL)
                THEN 'unknown_currency' END,
            CASE WHEN account_number_from <= 0 OR account_number_to <= 0 THEN 'test_account' END,
            CASE WHEN transaction_type LIKE '%incoming' AND amount < 0
                OR transaction_type LIKE '%outgoing' AND amount > 0 THEN 'wrong_sign' END
            ] AS rules
        FROM src_transactions)
    SELECT day, rule, count(*) AS bad_rows, day_rows
    FROM (SELECT day, day_rows, unnest(rules) AS rule FROM judged)
    WHERE rule IS NOT NULL GROUP BY ALL"""

_STAGING_EMPTY_AS_NULL = SOURCE_EMPTY_AS_NULL.replace("src_", "stg_")

RECONCILE_SOURCE_STAGING = f"""
    WITH offered AS {round_timestamps_sql(SOURCE_EMPTY_AS_NULL)},
    held AS {round_timestamps_sql(_STAGING_EMPTY_AS_NULL)},
    sides AS (
        SELECT *, 0 AS side FROM (FROM offered INTERSECT FROM held)
        UNION ALL SELECT *, 1 FROM (FROM offered EXCEPT FROM held)
        UNION ALL SELECT *, -1 FROM (FROM held EXCEPT FROM offered))
    SELECT transaction_dt::DATE AS day, currency_code, count(*) FILTER (side = 0) AS in_both,
        count(*) FILTER (side = 1) AS only_source, count(*) FILTER (side = -1) AS only_staging,
        coalesce(sum(side * amount::HUGEINT) FILTER (status = 'done'), 0)::DECIMAL(38, 0)
            AS amount_gap
    FROM sides GROUP BY ALL"""

MART_DRIFT_AUDIT = f"""
    WITH fresh AS (FROM {metrics()} WHERE date_update IN (SELECT date_update FROM mart_published))
    SELECT date_update, currency_from,
        published.amount_total AS old_total, fresh.amount_total AS new_total,
        published.cnt_transactions AS old_count, fresh.cnt_transactions AS new_count,
        CASE WHEN old_total IS NULL THEN 'missing' WHEN new_total IS NULL THEN 'surplus'
            WHEN old_total = new_total AND old_count = new_count THEN 'same'
            ELSE 'changed' END AS verdict
    FROM mart_published AS published FULL JOIN fresh USING (date_update, currency_from)"""

MART_EXCLUSION_FUNNEL = f"""
    SELECT day, currency_code, outcome, count(*) AS row_count,
        count(DISTINCT operation_id) AS operations, sum(amount)::DECIMAL(38, 0) AS amount_sum
    FROM (
        SELECT *, transaction_dt::DATE AS day,
            CASE WHEN status IS DISTINCT FROM 'done' THEN 'not_done'
                WHEN ({HAS_REAL_ACCOUNTS}) IS NOT TRUE THEN 'test_account'
                WHEN {IS_MART_TYPE} IS NOT TRUE THEN 'other_type'
                WHEN {IS_CHARGED_BACK} THEN 'charged_back'
                WHEN transaction_dt IS NULL OR currency_code IS NULL THEN 'incomplete'
                ELSE 'counted' END AS outcome
        FROM stg_transactions)
    GROUP BY ALL"""

LATE_CHARGEBACK_IMPACT = f"""
    WITH at_close AS (
        SELECT *, transaction_dt::DATE AS day, {IS_CHARGED_BACK} AS withdrawn
        FROM stg_transactions AS paid
        WHERE {IS_REAL_PAYMENT} AND {IS_MART_TYPE}
            AND transaction_dt IS NOT NULL AND currency_code IS NOT NULL
            AND NOT EXISTS (
                FROM stg_transactions AS back
                WHERE back.operation_id = paid.operation_id AND back.status = 'chargeback'
                    AND (back.transaction_dt::DATE > paid.transaction_dt::DATE) IS NOT TRUE))
    SELECT day, currency_code, count(DISTINCT operation_id) AS operations_at_close,
        count(DISTINCT operation_id) FILTER (withdrawn) AS operations_withdrawn,
        coalesce(sum(usd), 0) AS amount_at_close,
        coalesce(sum(usd) FILTER (withdrawn), 0) AS amount_withdrawn
    FROM {priced("at_close")} GROUP BY ALL"""

RATE_COVERAGE_AUDIT = f"""
    WITH totals AS (
        SELECT day, currency_code, count(*) AS settled_rows,
            coalesce(sum(amount), 0)::DECIMAL(38, 0) AS net_amount
        FROM {settled_payments_sql()} WHERE day IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL)
    SELECT day, currency_code, settled_rows, net_amount, count(rate_dt) AS rate_rows,
        CASE WHEN rate_rows > 1 THEN 'several'
            WHEN rate_rows = 0 THEN if(currency_code = 420, 'dollar', 'missing')
            WHEN min(currency_with_div) > 0 THEN 'ok' ELSE 'unusable' END AS verdict
    FROM totals LEFT JOIN {USD_RATES.format(rates="stg_currencies")} USING (day, currency_code)
    GROUP BY day, currency_code, settled_rows, net_amount"""

RATE_CROSS_CHECK = f"""
    WITH quotes AS {CLOSING_QUOTES},
    worth AS (
        SELECT day, currency_code AS code, rate::DECIMAL(12, 3) AS usd
        FROM quotes WHERE currency_code_with = 420
        UNION SELECT day, 420, 1 FROM quotes)
    SELECT quotes.*, priced.usd / unit.usd AS implied_rate,
        rate * unit.usd NOT BETWEEN 0.95 * priced.usd AND 1.05 * priced.usd AS suspect
    FROM quotes
    JOIN worth AS priced ON priced.day = quotes.day AND priced.code = currency_code
    JOIN worth AS unit ON unit.day = quotes.day AND unit.code = currency_code_with"""

RATE_JUMP_EXPOSURE = f"""
    WITH rates AS (
        SELECT day, currency_code, rate_dt, currency_with_div AS rate,
            quantile_disc(rate, 0.5) FILTER (rate > 0) OVER (
                PARTITION BY currency_code ORDER BY day
                RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING) AS usual_rate
        FROM {USD_RATES.format(rates="stg_currencies")}
        WHERE day IS NOT NULL AND currency_code IS NOT NULL)
    SELECT rates.*, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS net_amount,
        (net_amount * (coalesce(rate, 1) - usual_rate))::DECIMAL(38, 3) AS usd_at_stake
    FROM rates LEFT JOIN {settled_payments_sql()} USING (day, currency_code)
    WHERE rate <= 0 OR coalesce(rate, 1) NOT BETWEEN 0.5 * usual_rate AND 2 * usual_rate
    GROUP BY rates.day, rates.currency_code, rate_dt, rate, usual_rate"""

STAGING_ORPHANS = f"""
    WITH orphans AS (
        SELECT operation_id, count(*) AS staged_rows, min(transaction_dt) AS first_dt,
            max(transaction_dt) AS last_dt
        FROM stg_transactions ANTI JOIN src_transactions USING (operation_id) GROUP BY ALL),
    mart_days AS (
        SELECT operation_id, day AS mart_day, count(*) AS counted FROM {settled_payments_sql()}
        WHERE day IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL)
    SELECT operation_id, mart_day, coalesce(counted, 0) AS settled_rows, staged_rows, first_dt,
        last_dt
    FROM orphans LEFT JOIN mart_days USING (operation_id)"""
