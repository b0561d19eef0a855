"""DuckDB reference SQL for the exact values used to validate the approximate queries."""

from daybook.queries.rules_sql import IS_REAL_PAYMENT, settled_payments_sql

_SETTLED = f"(FROM {settled_payments_sql()} WHERE day IS NOT NULL AND currency_code IS NOT NULL)"

EXACT_DAILY_COUNTS = f"""
    SELECT day, currency_code, count(*) AS settled_rows,
        count(DISTINCT operation_id) AS operations, count(DISTINCT account_number_from) AS payers
    FROM {_SETTLED} GROUP BY ALL"""

EXACT_PAYERS_BY_PERIOD = f"""
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, currency_code,
        count(DISTINCT day) AS days, count(DISTINCT account_number_from) AS payers
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {_SETTLED})
    GROUP BY grain, period_start, ROLLUP (currency_code)"""

SORTED_PAYMENT_SIZES = f"""
    SELECT currency_code, transaction_type, list_sort(list(abs(amount::HUGEINT))) AS sizes
    FROM stg_transactions
    WHERE {IS_REAL_PAYMENT} AND COLUMNS('currency_code|transaction_type|amount') IS NOT NULL
    GROUP BY ALL"""

EXACT_ROWS_PER_ACCOUNT = """
    SELECT role, account, sum(count(*)) OVER (PARTITION BY role) AS role_rows, count(*) AS row_count
    FROM (SELECT account_number_from AS payer, account_number_to AS payee FROM src_transactions)
    UNPIVOT (account FOR role IN (payer, payee)) GROUP BY role, account"""
