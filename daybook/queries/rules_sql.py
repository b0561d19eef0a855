"""Warehouse business rules as DuckDB SQL fragments, used to build the reference queries.

They are independent of the library code and written for clarity rather than performance.
"""

TRANSACTION_VALUE_COLUMNS = """operation_id, account_number_from, account_number_to, currency_code,
    country, status, transaction_type, amount"""
TRANSACTION_COLUMNS = f"{TRANSACTION_VALUE_COLUMNS}, transaction_dt"
RATE_COLUMNS = "date_update, currency_code, currency_code_with, currency_with_div"

HAS_REAL_ACCOUNTS = "account_number_from > 0 AND account_number_to > 0"
IS_REAL_PAYMENT = f"status = 'done' AND {HAS_REAL_ACCOUNTS}"
IS_TRANSFER_TYPE = """transaction_type IN
    ('sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')"""
# Transaction types included in the mart.
IS_MART_TYPE = """transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
    'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')"""
STATUSES = "['queued', 'in_progress', 'blocked', 'done', 'chargeback']"
IS_CHARGED_BACK = """operation_id IN
    (SELECT operation_id FROM stg_transactions WHERE status = 'chargeback')"""
EXCEEDS_MAX_LENGTH = """coalesce(length(operation_id) > 60
    OR greatest(length(country), length(status), length(transaction_type)) > 30, false)"""

SOURCE_EMPTY_AS_NULL = """(
    SELECT * REPLACE (
        nullif(operation_id, '') AS operation_id, nullif(country, '') AS country,
        nullif(status, '') AS status, nullif(transaction_type, '') AS transaction_type)
    FROM src_transactions)"""

USD_RATES = """(
    SELECT date_update::DATE AS day, currency_code, date_update AS rate_dt, currency_with_div
    FROM {rates} WHERE currency_code_with = 420)"""

LATEST_RATES = """(
    FROM stg_currencies
    QUALIFY row_number() OVER (
        PARTITION BY date_update::DATE, currency_code, currency_code_with
        ORDER BY date_update DESC) = 1)"""

CLOSING_QUOTES = """(
    SELECT date_update::DATE AS day, currency_code, currency_code_with,
        arg_max(currency_with_div, date_update) AS rate
    FROM stg_currencies
    WHERE date_update IS NOT NULL AND currency_code <> currency_code_with AND currency_with_div > 0
    GROUP BY ALL)"""


def round_timestamps_sql(table: str, time: str = "transaction_dt") -> str:
    """Return SQL that rounds the table's `time` column to the nearest second."""
    rounded = f"date_trunc('second', {time} + INTERVAL 500 MILLISECOND)"
    return f"(SELECT * REPLACE ({rounded} AS {time}) FROM {table})"


def settled_payments_sql(transactions: str = "stg_transactions") -> str:
    """Return SQL for the settled payments included in the mart, with a `day` column."""
    return f"""(
        SELECT *, transaction_dt::DATE AS day FROM {transactions}
        WHERE {IS_REAL_PAYMENT} AND {IS_MART_TYPE} AND operation_id NOT IN
            (SELECT operation_id FROM {transactions} WHERE status = 'chargeback'))"""


def priced(payments: str, rates: str = "stg_currencies") -> str:
    """Return SQL that joins each payment to every USD rate for its day, adding `rate` and `usd`."""
    return f"""(
        SELECT *, coalesce(currency_with_div, 1)::DECIMAL(5, 3) AS rate,
            (amount::DECIMAL(30, 0) * rate)::DECIMAL(38, 3) AS usd
        FROM {payments} LEFT JOIN {USD_RATES.format(rates=rates)} USING (day, currency_code))"""


def metrics(
    transactions: str = "stg_transactions", rates: str = "stg_currencies"
) -> str:
    """Return SQL that computes the full mart.

    The average is rounded with integer arithmetic because DuckDB divides decimals as doubles.
    """
    return f"""(
        SELECT day AS date_update, currency_code AS currency_from,
            TRY_CAST(round(total, 2) AS DECIMAL(18, 2)) AS amount_total,
            operations AS cnt_transactions, payers AS cnt_accounts_make_transactions,
            ((200 * operations + payers) // (2 * payers) * 0.01)::DECIMAL(16, 2)
                AS avg_transactions_per_account
        FROM (
            SELECT day, currency_code, sum(usd) AS total,
                count(DISTINCT operation_id) AS operations,
                count(DISTINCT account_number_from) AS payers
            FROM {priced(settled_payments_sql(transactions), rates)} GROUP BY ALL)
        WHERE day IS NOT NULL AND currency_code IS NOT NULL AND amount_total IS NOT NULL)"""


def clean_transactions(batch: str) -> str:
    """Return SQL for the deduplicated batch rows that satisfy the staging constraints."""
    return f"""(
        FROM (SELECT DISTINCT {TRANSACTION_COLUMNS} FROM {round_timestamps_sql(batch)} WHERE NOT {EXCEEDS_MAX_LENGTH})
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL AND status IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY operation_id, transaction_dt, status) = 1)"""


def clean_rates_sql(batch: str) -> str:
    return f"""(
        FROM (SELECT DISTINCT {RATE_COLUMNS} FROM {round_timestamps_sql(batch, "date_update")})
        WHERE date_update IS NOT NULL AND currency_code IS NOT NULL
            AND currency_code_with IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY date_update, currency_code, currency_code_with) = 1)"""


def upsert_transactions_sql(clean_batch: str) -> str:
    """Return SQL for the staged transactions after upserting a cleaned batch."""
    return f"""(
        FROM stg_transactions
        ANTI JOIN {clean_batch} AS by_key USING (operation_id, transaction_dt, status)
        ANTI JOIN {clean_batch} AS by_accounts
            USING (operation_id, account_number_from, account_number_to, transaction_dt)
        UNION ALL FROM {clean_batch})"""


def upsert_rates_sql(clean_batch: str) -> str:
    return f"""(
        FROM stg_currencies ANTI JOIN {clean_batch} USING (date_update, currency_code, currency_code_with)
        UNION ALL FROM {clean_batch})"""


_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_TYPE_PATTERNS = {
    "BIGINT": r"-?[0-9]+",
    "DECIMAL(5, 3)": r"-?[0-9]+(\.[0-9]+)?",
    "TIMESTAMP": r"[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?",
}


def split_lines_sql(table: str) -> str:
    """Return SQL that splits raw CSV lines into `fields`, or null if the quoting is malformed."""
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
        FROM {table})"""


def _parse_lines_sql(
    lines: str, columns: str, sql_types: list[str], exceeds_max_length: str
) -> str:
    select_exprs, type_errors = [], []
    for position, (name, sql_type) in enumerate(
        zip(columns.split(","), sql_types), start=1
    ):
        field = f"fields[{position}]"
        if sql_type == "VARCHAR":
            select_exprs.append(f"{field} AS {name}")
            continue
        matches_type = f"regexp_full_match({field}, '{_TYPE_PATTERNS[sql_type]}')"
        select_exprs.append(
            f"CASE WHEN {matches_type} THEN TRY_CAST({field} AS {sql_type}) END AS {name}"
        )
        type_errors.append(f"{field} IS NOT NULL AND {name} IS NULL")
    return f"""(
        SELECT *, CASE WHEN len(fields) IS DISTINCT FROM {len(sql_types)} THEN 'shape'
            WHEN {" OR ".join(type_errors)} THEN 'type' WHEN {exceeds_max_length} THEN 'length' END AS reason
        FROM (SELECT *, {", ".join(select_exprs)} FROM {lines} WHERE line_no > 1))"""


TRANSACTION_COLUMN_NAMES = [name.strip() for name in TRANSACTION_COLUMNS.split(",")]
_TRANSACTION_COLUMN_TYPES = [
    "VARCHAR",
    *["BIGINT"] * 3,
    *["VARCHAR"] * 3,
    "BIGINT",
    "TIMESTAMP",
]
_RATE_COLUMN_TYPES = ["TIMESTAMP", "BIGINT", "BIGINT", "DECIMAL(5, 3)"]

# Lines from files with reordered or extra columns, with fields realigned to the table schema.
_HEADER_ALIGNED_FIELDS = f"""(
    WITH lines AS {split_lines_sql("csv_transactions")},
    headers AS (SELECT file_name, fields AS header FROM lines WHERE line_no = 1)
    SELECT line_no, CASE WHEN len(fields) = len(header) THEN
        [fields[list_position(header, name)] FOR name IN {TRANSACTION_COLUMN_NAMES}] END AS fields
    FROM lines JOIN headers USING (file_name)
    WHERE header IS DISTINCT FROM {TRANSACTION_COLUMN_NAMES} AND list_sort({TRANSACTION_COLUMN_NAMES})
        = list_sort([name FOR name IN header IF list_contains({TRANSACTION_COLUMN_NAMES}, name)]))"""

TRANSACTION_LINES = _parse_lines_sql(
    split_lines_sql("csv_transactions"),
    TRANSACTION_COLUMNS,
    _TRANSACTION_COLUMN_TYPES,
    EXCEEDS_MAX_LENGTH,
)
HEADER_ALIGNED_LINES = _parse_lines_sql(
    _HEADER_ALIGNED_FIELDS,
    TRANSACTION_COLUMNS,
    _TRANSACTION_COLUMN_TYPES,
    EXCEEDS_MAX_LENGTH,
)
RATE_LINES = _parse_lines_sql(
    split_lines_sql("csv_currencies"), RATE_COLUMNS, _RATE_COLUMN_TYPES, "false"
)
