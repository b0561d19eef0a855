"""DuckDB reference SQL for the turnover reports."""

from daybook.queries.rules_sql import CLOSING_QUOTES, priced, settled_payments_sql

SETTLED_TRANSACTIONS_USD = f"""
    SELECT operation_id, transaction_dt, rate_dt, account_number_from,
        currency_code AS currency_from, amount, rate, usd AS usd_amount
    FROM {priced(settled_payments_sql())}"""

SETTLED_USD_AS_OF = f"""
    WITH known AS (
        FROM stg_currencies
        WHERE currency_code_with = 420 AND currency_code <> 420 AND currency_with_div > 0)
    SELECT operation_id, transaction_dt, paid.currency_code, amount,
        if(paid.currency_code = 420, 1, currency_with_div)::DECIMAL(5, 3) AS rate,
        date_update AS rate_dt, (amount::DECIMAL(30, 0) * rate)::DECIMAL(38, 3) AS usd_amount
    FROM {settled_payments_sql()} AS paid
    ASOF LEFT JOIN known
        ON paid.currency_code = known.currency_code AND transaction_dt >= date_update"""

GROSS_AND_NET_TURNOVER = f"""
    SELECT day, currency_code,
        coalesce(sum(size) FILTER (transaction_type LIKE '%incoming'), 0) AS incoming_usd,
        coalesce(sum(size) FILTER (transaction_type LIKE '%outgoing'), 0) AS outgoing_usd,
        coalesce(sum(size), 0) AS gross_usd, coalesce(sum(usd), 0) AS net_usd
    FROM (SELECT *, if(amount < 0, -usd, usd) AS size FROM {priced(settled_payments_sql())})
    WHERE day IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL"""

GLOBAL_METRICS_BY_PERIOD = f"""
    WITH cells AS (
        SELECT *, unnest(['week', 'month', 'all']) AS grain,
            unnest([date_trunc('week', day), date_trunc('month', day), NULL])::DATE AS period_start
        FROM {priced(settled_payments_sql())} WHERE day IS NOT NULL AND currency_code IS NOT NULL)
    SELECT grain, period_start, currency_code AS currency_from,
        coalesce(sum(usd), 0) AS amount_total, count(DISTINCT operation_id) AS cnt_transactions,
        count(DISTINCT account_number_from) AS cnt_accounts
    FROM cells GROUP BY grain, period_start, ROLLUP (currency_code)"""

TURNOVER_IN_OTHER_CURRENCIES = f"""
    WITH totals AS (
        SELECT day, currency_code, sum(amount)::DECIMAL(38, 0) AS net_amount FROM {settled_payments_sql()}
        WHERE day IS NOT NULL AND currency_code IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
    quotes AS (
        FROM {CLOSING_QUOTES} UNION ALL SELECT day, currency_code, currency_code, 1.000 FROM totals)
    SELECT day, currency_code AS currency_from, currency_code_with AS report_currency, net_amount,
        rate, net_amount * rate AS converted_amount
    FROM totals JOIN quotes USING (day, currency_code)"""
