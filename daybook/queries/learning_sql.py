"""DuckDB reference SQL for the observed (non-predicted) columns of the model outputs."""

from daybook.queries.rules_sql import IS_CHARGED_BACK, IS_REAL_PAYMENT

_DONE_ROWS = f"stg_transactions WHERE {IS_REAL_PAYMENT} AND transaction_dt IS NOT NULL"

OPERATIONS_TO_SCORE = f"""
    SELECT operation_id, min(transaction_dt) AS done_dt, {IS_CHARGED_BACK} AS charged_back
    FROM {_DONE_ROWS} GROUP BY operation_id HAVING done_dt >= '2022-10-24'"""

PAYER_BEHAVIOUR = f"""
    SELECT account_number_from, count(DISTINCT operation_id) AS operations,
        count(DISTINCT account_number_to) AS payees,
        count(DISTINCT transaction_dt::DATE) AS active_days,
        avg(if(regexp_matches(transaction_type, '^(sbp|transfer)_'), 1, 0)) AS transfer_share
    FROM {_DONE_ROWS} GROUP BY ALL"""

FORECAST_WEEK_VOLUMES = """
    SELECT currency_code, DATE '2022-11-07' + ahead::INT AS day,
        count(DISTINCT operation_id) FILTER (transaction_dt::DATE - DATE '2022-11-07' = ahead)
            AS actual
    FROM (SELECT *, unnest(range(7)) AS ahead FROM src_transactions)
    WHERE status = 'done' AND operation_id IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY currency_code, ahead HAVING min(transaction_dt) < '2022-11-07'"""
