"""DuckDB reference SQL for the landing file queries."""

from daybook.queries.rules_sql import (
    RATE_COLUMNS,
    RATE_LINES,
    SOURCE_EMPTY_AS_NULL,
    TRANSACTION_COLUMNS,
    TRANSACTION_LINES,
    TRANSACTION_COLUMN_NAMES,
    TRANSACTION_VALUE_COLUMNS,
    round_timestamps_sql,
    split_lines_sql,
)

_ORDER_BY_NULLS_FIRST = ", ".join(
    f"{name} NULLS FIRST" for name in TRANSACTION_VALUE_COLUMNS.split(",")
)
_FIELDS_BY_NAME = ", ".join(
    f"list_reverse(fields)[list_position(list_reverse(header), '{name.strip()}')] AS {name}"
    for name in TRANSACTION_COLUMNS.split(",")
)

EXTRACT_PAGES = f"""
    SELECT extract_day, place // 1000 AS page_no, place % 1000 + 1 AS row_in_page,
        {TRANSACTION_COLUMNS}
    FROM (
        SELECT *, transaction_dt::DATE AS extract_day, row_number() OVER (
            PARTITION BY extract_day ORDER BY transaction_dt, {_ORDER_BY_NULLS_FIRST}) - 1 AS place
        FROM src_transactions WHERE transaction_dt IS NOT NULL)"""

VALID_TRANSACTION_LINES = f"""
    SELECT file_name, line_no, {TRANSACTION_COLUMNS} FROM {round_timestamps_sql(TRANSACTION_LINES)}
    WHERE reason IS NULL ORDER BY extract_day, file_name, line_no"""

VALID_RATE_LINES = f"""
    SELECT file_name, line_no, {RATE_COLUMNS} FROM {round_timestamps_sql(RATE_LINES, "date_update")}
    WHERE reason IS NULL ORDER BY extract_day, file_name, line_no"""

READ_LANDING_BY_HEADER = f"""
    WITH lines AS {split_lines_sql("csv_transactions")},
    headers AS (SELECT file_name, fields AS header FROM lines WHERE line_no = 1)
    SELECT file_name, line_no, {_FIELDS_BY_NAME}
    FROM lines JOIN headers USING (file_name) WHERE line_no > 1 AND len(fields) = len(header)"""

LANDED_DUPLICATE_LINES = f"""
    SELECT file_name, line_no, extract_day, row_number() OVER copies AS copy_no,
        first(file_name) OVER copies AS kept_file, first(line_no) OVER copies AS kept_line
    FROM {round_timestamps_sql(TRANSACTION_LINES)} WHERE reason IS NULL
    WINDOW copies AS (PARTITION BY extract_day, {TRANSACTION_COLUMNS} ORDER BY file_name, line_no)
    QUALIFY copy_no > 1"""

LANDING_COMPLETENESS = f"""
    WITH lines AS {TRANSACTION_LINES},
    landed AS (SELECT extract_day AS day, {TRANSACTION_COLUMNS} FROM lines WHERE reason IS NULL),
    offered AS (SELECT transaction_dt::DATE AS day, * FROM {SOURCE_EMPTY_AS_NULL}),
    rejected AS (SELECT extract_day AS day FROM lines WHERE reason IS NOT NULL),
    missing AS (FROM offered EXCEPT ALL FROM landed),
    surplus AS (FROM landed EXCEPT ALL FROM offered)
    SELECT extract_day,
        (SELECT count(*) FROM offered WHERE day = extract_day) AS source_rows,
        (SELECT count(*) FROM landed WHERE day = extract_day) AS landed_rows,
        (SELECT count(*) FROM rejected WHERE day = extract_day) AS rejected_lines,
        (SELECT count(*) FROM missing WHERE day = extract_day) AS missing_rows,
        (SELECT count(*) FROM surplus WHERE day = extract_day) AS surplus_rows
    FROM (SELECT DISTINCT extract_day FROM csv_transactions)"""

LANDING_PAGE_GAPS = f"""
    WITH files AS (
        SELECT extract_day, file_name,
            regexp_replace(file_name, '[0-9]+[.]csv$', '*.csv') AS series,
            TRY_CAST(regexp_extract(file_name, '_([0-9]+)[.]csv$', 1) AS BIGINT) AS page,
            count(*) FILTER (line_no = 1 AND list_has_any(fields, {TRANSACTION_COLUMN_NAMES})) AS headers
        FROM {split_lines_sql("csv_transactions")} GROUP BY ALL),
    gaps AS (
        SELECT *, (SELECT coalesce(max(page) + 1, 0) FROM files AS other
            WHERE (other.extract_day, other.series) = (own.extract_day, own.series)
                AND other.page < own.page) AS due
        FROM files AS own)
    SELECT extract_day, 'missing_pages' AS finding, series AS file_name, due AS first_page,
        page - 1 AS last_page
    FROM gaps WHERE due < page
    UNION ALL SELECT extract_day, 'no_header', file_name, page, page FROM files WHERE headers = 0
    UNION ALL SELECT extract_day, 'no_page_number', file_name, page, page FROM files
    WHERE page IS NULL"""
