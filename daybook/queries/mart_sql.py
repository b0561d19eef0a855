"""DuckDB reference SQL for the expected output of the mart publishing jobs."""

from daybook.queries.ingest_sql import post_import_ctes
from daybook.queries.rules_sql import (
    LATEST_RATES,
    SOURCE_EMPTY_AS_NULL,
    clean_rates_sql,
    clean_transactions,
    upsert_rates_sql,
    metrics,
    priced,
    settled_payments_sql,
)


def _overwrite_days_sql(date_filter: str) -> str:
    return f"""
    SELECT * FROM mart_published WHERE NOT date_update {date_filter}
    UNION ALL SELECT * FROM {metrics()} WHERE date_update {date_filter}"""


GLOBAL_METRICS_DAY = _overwrite_days_sql("= '2022-10-15'")

GLOBAL_METRICS_BACKFILL = _overwrite_days_sql("BETWEEN '2022-09-30' AND '2022-10-31'")

GLOBAL_METRICS_REFRESH_AFFECTED = _overwrite_days_sql("""IN (
    SELECT DATE '2022-10-15'
    UNION
    SELECT transaction_dt::DATE FROM stg_transactions
    WHERE status = 'done' AND transaction_dt IS NOT NULL AND operation_id IN (
        SELECT operation_id FROM stg_transactions
        WHERE status = 'chargeback' AND transaction_dt::DATE = '2022-10-15'))""")

GLOBAL_METRICS_ALL_DAYS = (
    f"SELECT * FROM {metrics()} ORDER BY date_update, currency_from"
)

GLOBAL_METRICS_LATEST_RATE = f"SELECT * FROM {metrics(rates=LATEST_RATES)}"

GLOBAL_METRICS_OMISSIONS = f"""
    SELECT day AS date_update, currency_code AS currency_from,
        CASE WHEN day IS NULL THEN 'null_day' WHEN currency_code IS NULL THEN 'null_currency'
            WHEN sum(usd) IS NULL THEN 'null_total'
            WHEN abs(sum(usd)) >= 9999999999999999.995 THEN 'overflow' END AS reason,
        sum(usd) AS exact_total, count(DISTINCT operation_id) AS cnt_transactions
    FROM {priced(settled_payments_sql())} GROUP BY day, currency_code HAVING reason IS NOT NULL"""

SOURCE_TO_MART_DAY = f"""{post_import_ctes("2022-10-15", "2022-10-15")}
    FROM {metrics("new_transactions", "new_currencies")} WHERE date_update = '2022-10-15'"""

WAREHOUSE_REBUILD = f"""
    WITH transactions AS {clean_transactions(SOURCE_EMPTY_AS_NULL)},
    rates AS {clean_rates_sql("src_currencies")}
    FROM {metrics("transactions", "rates")}"""

EXPORT_MART_PLAIN = f"SELECT * FROM {metrics()}"


def _usd_totals_sql(rates: str, alias: str) -> str:
    return f"""(
        SELECT day, currency_code, coalesce(sum(usd), 0)::DECIMAL(38, 3) AS {alias}
        FROM {priced(settled_payments_sql(), rates)} GROUP BY ALL)"""


RATE_REVISION_RESTATEMENT = f"""
    WITH clean AS {clean_rates_sql("src_currencies")}, merged AS {upsert_rates_sql("clean")}
    SELECT *, new_total - old_total AS difference
    FROM {_usd_totals_sql("stg_currencies", "old_total")}
    JOIN {_usd_totals_sql("merged", "new_total")} USING (day, currency_code)
    WHERE new_total <> old_total"""

DASHBOARD_GLOBAL_METRICS = """
    WITH cells AS (
        SELECT * REPLACE (amount_total::DECIMAL(28, 2) AS amount_total),
            cnt_transactions / nullif(sum(cnt_transactions) OVER of_day, 0) AS transactions_share,
            rank() OVER (of_day ORDER BY amount_total DESC) AS amount_rank
        FROM mart_published WINDOW of_day AS (PARTITION BY date_update)
        UNION ALL BY NAME
        SELECT date_update, sum(amount_total)::DECIMAL(28, 2) AS amount_total,
            sum(cnt_transactions)::BIGINT AS cnt_transactions,
            CASE WHEN sum(cnt_transactions) <> 0 THEN 1 END AS transactions_share
        FROM mart_published GROUP BY date_update)
    SELECT *, amount_total / nullif(cnt_transactions, 0) AS amount_per_transaction,
        count(*) OVER last_7_days AS days_in_7d,
        sum(amount_total) OVER last_7_days AS amount_7d,
        (sum(cnt_transactions) OVER last_7_days)::BIGINT AS transactions_7d,
        amount_total - max(amount_total) OVER a_week_ago AS amount_change_on_week,
        cnt_transactions / nullif(max(cnt_transactions) OVER a_week_ago, 0) - 1
            AS transactions_growth_on_week,
        sum(amount_total) OVER series AS amount_to_date
    FROM cells
    WINDOW series AS (PARTITION BY currency_from ORDER BY date_update),
        last_7_days AS (series RANGE INTERVAL 6 DAY PRECEDING),
        a_week_ago AS (
            series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)"""
