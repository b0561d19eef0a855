"""DuckDB reference SQL for the graph queries over transfers and currency quotes."""

from daybook.queries.rules_sql import (
    IS_CHARGED_BACK,
    CLOSING_QUOTES,
    IS_REAL_PAYMENT,
    IS_TRANSFER_TYPE,
)

_TRANSFERS = f"""(
    SELECT operation_id, account_number_from AS payer, account_number_to AS payee, transaction_dt,
        {IS_CHARGED_BACK} AS charged_back
    FROM stg_transactions WHERE {IS_REAL_PAYMENT} AND {IS_TRANSFER_TYPE})"""

LINKED_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT unnest([payer, payee]) AS account, unnest([payee, payer]) AS other
        FROM {_TRANSFERS}),
    reach(account, origin) AS (
        SELECT account, account FROM links GROUP BY account HAVING account <= min(other)
        UNION SELECT other, origin FROM reach JOIN links USING (account) WHERE other > origin)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT account, min(origin) AS group_id FROM reach GROUP BY account)"""

ACCOUNT_FLOW_RANK = f"""
    WITH RECURSIVE links AS (
        SELECT payer, payee, weight / sum(weight) OVER (PARTITION BY payer) AS share
        FROM (SELECT payer, payee, count(DISTINCT operation_id) AS weight
            FROM {_TRANSFERS} WHERE payer <> payee GROUP BY ALL)),
    accounts AS (SELECT payer AS account FROM links UNION SELECT payee FROM links),
    scores(step, account, score) AS (
        SELECT 0, account, 1 / count(*) OVER () FROM accounts
        UNION ALL
        SELECT step + 1, account, 0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * (1 - sum(received) OVER ())) / count(*) OVER ()
        FROM scores LEFT JOIN (
            SELECT payee AS account, sum(score * share) AS received
            FROM scores JOIN links ON payer = account GROUP BY payee) USING (account)
        WHERE step < 20)
    SELECT account, score FROM scores WHERE step = 20"""

CHARGEBACK_FUNDS_TRACE = f"""
    WITH RECURSIVE transfers AS (FROM {_TRANSFERS} WHERE transaction_dt IS NOT NULL),
    tainted AS (
        FROM transfers WHERE charged_back
        UNION
        FROM transfers SEMI JOIN tainted
            ON tainted.payee = transfers.payer
            AND tainted.transaction_dt <= transfers.transaction_dt)
    SELECT payee AS account, min(transaction_dt) AS reached_dt, count(*) AS tainted_transfers,
        bool_or(charged_back) AS direct
    FROM tainted GROUP BY payee"""

RATE_ROUTES_TO_USD = f"""
    WITH RECURSIVE quotes AS {CLOSING_QUOTES},
    routes(day, currency_code, hops, next_currency, usd_rate) USING KEY (day, currency_code) AS (
        SELECT DISTINCT day, 420::BIGINT, 0::BIGINT, NULL::BIGINT, 1::DOUBLE FROM quotes
        UNION ALL
        SELECT open.day, open.currency_code, min(hops) + 1, min(open.currency_code_with),
            arg_min(rate * usd_rate, open.currency_code_with)
        FROM (FROM quotes ANTI JOIN recurring.routes USING (day, currency_code)) AS open
        JOIN routes ON routes.day = open.day AND routes.currency_code = open.currency_code_with
        GROUP BY ALL)
    SELECT * FROM (
        SELECT DISTINCT day, unnest([currency_code, currency_code_with]) AS currency_code
        FROM quotes)
    LEFT JOIN routes USING (day, currency_code) WHERE currency_code <> 420"""
