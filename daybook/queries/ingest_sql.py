"""DuckDB reference SQL for the expected output of the ingestion jobs."""

from daybook.queries.rules_sql import (
    RATE_COLUMNS,
    RATE_LINES,
    HEADER_ALIGNED_LINES,
    SOURCE_EMPTY_AS_NULL,
    EXCEEDS_MAX_LENGTH,
    TRANSACTION_COLUMNS,
    TRANSACTION_LINES,
    clean_rates_sql,
    clean_transactions,
    upsert_rates_sql,
    upsert_transactions_sql,
    round_timestamps_sql,
)


def post_import_ctes(first_day: str, last_day: str) -> str:
    """Build CTEs for each table's source rows in the range, cleaned rows and upserted staging."""
    date_filter = f"BETWEEN '{first_day}' AND '{last_day}'"
    return f"""
    WITH read_transactions AS (FROM {SOURCE_EMPTY_AS_NULL} WHERE transaction_dt::DATE {date_filter}),
    read_currencies AS (FROM src_currencies WHERE date_update::DATE {date_filter}),
    clean_transactions AS {clean_transactions("read_transactions")},
    clean_currencies AS {clean_rates_sql("read_currencies")},
    new_transactions AS {upsert_transactions_sql("clean_transactions")},
    new_currencies AS {upsert_rates_sql("clean_currencies")}"""


EXTRACT_TRANSACTIONS_DAY = f"""
    SELECT * FROM {SOURCE_EMPTY_AS_NULL} WHERE transaction_dt::DATE = '2022-10-15'"""

EXTRACT_CURRENCIES_DAY = (
    "SELECT * FROM src_currencies WHERE date_update::DATE = '2022-10-15'"
)

LOAD_TRANSACTIONS_DAY = f"""
    WITH batch AS (FROM {TRANSACTION_LINES} WHERE reason IS NULL AND extract_day = '2022-10-15'),
    clean AS {clean_transactions("batch")}
    FROM {upsert_transactions_sql("clean")}"""

LOAD_CURRENCIES_DAY = f"""
    WITH batch AS (FROM {RATE_LINES} WHERE reason IS NULL AND extract_day = '2022-10-15'),
    clean AS {clean_rates_sql("batch")}
    FROM {upsert_rates_sql("clean")}"""

IMPORT_DAY = post_import_ctes("2022-10-15", "2022-10-15") + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, extracted AS rows_extracted, merged AS rows_merged,
        staged_before + merged - staged AS rows_replaced, staged AS rows_staged
    FROM (SELECT (SELECT count(*) FROM read_{table}) AS extracted,
        (SELECT count(*) FROM clean_{table}) AS merged,
        (SELECT count(*) FROM stg_{table}) AS staged_before,
        (SELECT count(*) FROM new_{table}) AS staged)"""
    for table in ("transactions", "currencies")
)

IMPORT_BACKFILL = f"""{post_import_ctes("2022-09-30", "2022-10-31")}
    SELECT 'transactions' AS table_name, transaction_dt::DATE AS day, count(*) AS row_count,
        sum(amount)::DECIMAL(38, 3) AS value_sum
    FROM new_transactions GROUP BY ALL
    UNION ALL
    SELECT 'currencies', date_update::DATE, count(*), sum(currency_with_div)
    FROM new_currencies GROUP BY ALL"""

IMPORT_CATCH_UP = f"""
    WITH behind AS (
        FROM (
            SELECT day, source_rows,
                (SELECT count(*) FROM stg_transactions WHERE transaction_dt::DATE = day)
                    AS staged_before
            FROM (SELECT transaction_dt::DATE AS day, count(*) AS source_rows
                FROM src_transactions WHERE transaction_dt IS NOT NULL GROUP BY ALL))
        WHERE staged_before < source_rows / 2),
    batch AS (
        FROM {SOURCE_EMPTY_AS_NULL} WHERE transaction_dt::DATE IN (SELECT day FROM behind)),
    clean AS {clean_transactions("batch")},
    staged AS {upsert_transactions_sql("clean")}
    SELECT *, (SELECT count(*) FROM staged WHERE transaction_dt::DATE = day) AS staged_after
    FROM behind"""

_CLEAN_BY_EXTRACT_DAY = f"""(
    FROM (SELECT DISTINCT {TRANSACTION_COLUMNS}, extract_day
        FROM {round_timestamps_sql(TRANSACTION_LINES)} WHERE reason IS NULL)
    WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL AND status IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY extract_day, operation_id, transaction_dt, status) = 1)"""


def _sequential_load_sql(batches: str) -> str:
    return f"""
    WITH clean AS (FROM {batches}),
    ever_staged AS (FROM clean UNION ALL SELECT *, DATE '-infinity' FROM stg_transactions)
    SELECT {TRANSACTION_COLUMNS} FROM ever_staged AS held
    WHERE NOT EXISTS (
        FROM clean AS later
        WHERE later.extract_day > held.extract_day AND later.operation_id = held.operation_id
            AND later.transaction_dt = held.transaction_dt
            AND (later.status = held.status
                OR later.account_number_from = held.account_number_from
                AND later.account_number_to = held.account_number_to))"""


LOAD_RESTART_AFTER_STOP = _sequential_load_sql(_CLEAN_BY_EXTRACT_DAY)

LOAD_ONLY_EXTRACTED_DAYS = f"""
    WITH days AS (SELECT DATE '2022-09-30' + range::INTEGER AS day FROM range(32)),
    batches AS (FROM {_CLEAN_BY_EXTRACT_DAY} WHERE extract_day IN (FROM days)),
    staged AS ({_sequential_load_sql("batches")})
    SELECT day,
        if(day IN (SELECT extract_day FROM csv_transactions), 'loaded', 'refused') AS outcome,
        CASE WHEN day IN (SELECT extract_day FROM csv_transactions)
            THEN (SELECT count(*) FROM batches WHERE extract_day = day) END AS rows_merged,
        (SELECT count(*) FROM staged WHERE transaction_dt::DATE = day) AS staged_after
    FROM days"""

RELOAD_REJECTS_BY_HEADER = f"""
    WITH batch AS (FROM {HEADER_ALIGNED_LINES} WHERE reason IS NULL),
    clean AS {clean_transactions("batch")}
    FROM {upsert_transactions_sql("clean")}"""

LOAD_DAYS_ALL_OR_NOTHING = f"""
    WITH dated AS (
        SELECT *, transaction_dt::DATE AS day, {EXCEEDS_MAX_LENGTH} AS rejected
        FROM {SOURCE_EMPTY_AS_NULL} WHERE transaction_dt IS NOT NULL),
    distinct_rows AS (SELECT *, count(*) AS copies FROM {round_timestamps_sql("dated")} GROUP BY ALL),
    judged AS (
        SELECT *, operation_id IS NULL OR status IS NULL AS null_key,
            count(*) OVER (PARTITION BY day, rejected, operation_id, transaction_dt, status)
                AS rivals
        FROM distinct_rows)
    SELECT day, sum(copies)::BIGINT AS rows_read,
        sum(if(rejected, copies, 0))::BIGINT AS rows_rejected,
        count(*) FILTER (NOT rejected) AS rows_clean,
        count(*) FILTER (NOT rejected AND null_key) AS null_key_rows,
        count(*) FILTER (NOT rejected AND NOT null_key AND rivals > 1) AS repeated_key_rows,
        null_key_rows + repeated_key_rows = 0 AS committed
    FROM judged GROUP BY day"""

REJECTED_LINES = f"""
    SELECT 'transactions' AS table_name, file_name, line_no, extract_day, reason, line
    FROM {TRANSACTION_LINES} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'currencies', file_name, line_no, extract_day, reason, line
    FROM {RATE_LINES} WHERE reason IS NOT NULL"""


def _rejects_sql(table: str, lines: str, columns: str, *key_cols: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, extract_day, reason, 1 AS copies FROM {lines}
    UNION ALL
    SELECT '{table}', extract_day,
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in key_cols)} THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY extract_day, {", ".join(key_cols)}) > 1 THEN 'repeated_key'
            END,
        count(*)
    FROM {round_timestamps_sql(lines, time=key_cols[0])} WHERE reason IS NULL GROUP BY extract_day, {columns}"""


_TRANSACTION_KEY = ("transaction_dt", "operation_id", "status")
_RATE_KEY = ("date_update", "currency_code", "currency_code_with")

LOAD_REJECT_SUMMARY = f"""
    SELECT table_name, extract_day, reason, count(*) AS records, sum(copies)::BIGINT AS row_count
    FROM ({_rejects_sql("transactions", TRANSACTION_LINES, TRANSACTION_COLUMNS, *_TRANSACTION_KEY)}
        UNION ALL {_rejects_sql("currencies", RATE_LINES, RATE_COLUMNS, *_RATE_KEY)})
    WHERE extract_day = '2022-10-15' AND reason IS NOT NULL GROUP BY ALL"""

WRITE_DAY_PARTITIONS = """
    SELECT coalesce(transaction_dt::DATE, DATE '1900-01-01') AS day, count(*) AS row_count,
        count(DISTINCT operation_id) AS operations, sum(amount)::DECIMAL(38, 0) AS amount_sum,
        min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
    FROM src_transactions GROUP BY ALL"""
