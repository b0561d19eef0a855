"""Warehouse table definitions and business constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# The currency code of the US dollar.
USD_CODE = 420

# Operation statuses, in lifecycle order.
STATUSES = ("queued", "in_progress", "blocked", "done", "chargeback")
QUEUED, IN_PROGRESS, BLOCKED, DONE, CHARGEBACK = STATUSES

# Transaction types included in the mart.
MART_TYPES = (
    "c2a_incoming",
    "c2b_partner_incoming",
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
)
# Transaction types that move money between two clients.
TRANSFER_TYPES = (
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
)
AUTHORISATION = "authorisation"
KNOWN_TYPES = (AUTHORISATION, *MART_TYPES, "c2b_partner_outgoing")

# Number of records per landing file and rows per extract page.
PAGE_ROWS = 1000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    `types` maps each column to its Spark SQL type, in table order. `key` is the unique key.
    `merge_key` is an alternate key that upserts also match on. Each daily partition is sorted by
    `sort_by`; `small_days` indicates that a daily partition always fits in one file.
    """

    name: str
    types: Mapping[str, str]
    time_column: str
    key: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    small_days: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def identities(self) -> list[tuple[str, ...]]:
        """The keys used to match incoming rows to stored rows in an upsert."""
        return [key for key in (self.key, self.merge_key) if key]

    def columns_outside(self, key: tuple[str, ...]) -> list[str]:
        return [name for name in self.types if name not in key]


TRANSACTIONS = TableSpec(
    name="transactions",
    types={
        "operation_id": "string",
        "account_number_from": "bigint",
        "account_number_to": "bigint",
        "currency_code": "bigint",
        "country": "string",
        "status": "string",
        "transaction_type": "string",
        "amount": "bigint",
        "transaction_dt": "timestamp_ntz",
    },
    time_column="transaction_dt",
    key=("operation_id", "transaction_dt", "status"),
    merge_key=(
        "operation_id",
        "account_number_from",
        "account_number_to",
        "transaction_dt",
    ),
    required=("operation_id",),
    max_lengths={
        "operation_id": 60,
        "country": 30,
        "status": 30,
        "transaction_type": 30,
    },
    # Sort by status first so chargeback scans across all partitions can skip most of each file.
    sort_by=("status", "transaction_dt"),
)

# Raw source transactions: no key, and may contain duplicates.
RAW_TRANSACTIONS = replace(
    TRANSACTIONS,
    name="raw_transactions",
    key=(),
    merge_key=(),
    required=(),
    max_lengths={},
    sort_by=("transaction_dt",),
)

CURRENCIES = TableSpec(
    name="currencies",
    types={
        "date_update": "timestamp_ntz",
        "currency_code": "bigint",
        "currency_code_with": "bigint",
        "currency_with_div": "decimal(5,3)",
    },
    time_column="date_update",
    key=("date_update", "currency_code", "currency_code_with"),
    sort_by=("date_update", "currency_code"),
    small_days=True,
)

# The data mart. `amount_total` is signed and, like every amount, in minor units.
GLOBAL_METRICS = TableSpec(
    name="global_metrics",
    types={
        "date_update": "date",
        "currency_from": "bigint",
        "amount_total": "decimal(18,2)",
        "cnt_transactions": "bigint",
        "cnt_accounts_make_transactions": "bigint",
        "avg_transactions_per_account": "decimal(16,2)",
    },
    time_column="date_update",
    key=("date_update", "currency_from"),
    required=("date_update", "currency_from", "amount_total", "cnt_transactions"),
    sort_by=("currency_from",),
    small_days=True,
)

# Groups of settled payments excluded from the mart, with the reason for each.
OMISSIONS = TableSpec(
    name="omissions",
    types={
        "date_update": "date",
        "currency_from": "bigint",
        "reason": "string",
        "exact_total": "decimal(38,3)",
        "cnt_transactions": "bigint",
    },
    time_column="date_update",
    sort_by=("currency_from",),
    small_days=True,
)

# Landing files as one row per record; line 1 of a file is its header.
LANDED_LINES = TableSpec(
    name="landed_lines",
    types={
        "file_name": "string",
        "line_no": "bigint",
        "extract_day": "date",
        "line": "string",
    },
    time_column="extract_day",
    key=("file_name", "line_no"),
)

# Records rejected during loads. An unparseable line keeps its location and raw text; a row that
# fails validation is serialized once as a CSV record, with its occurrence count.
REJECTS = TableSpec(
    name="rejects",
    types={
        "table_name": "string",
        "file_name": "string",
        "line_no": "bigint",
        "extract_day": "date",
        "reason": "string",
        "line": "string",
        "copies": "bigint",
    },
    time_column="extract_day",
    sort_by=("file_name", "line_no"),
)

SOURCE_TABLES = {spec.name: spec for spec in (TRANSACTIONS, CURRENCIES)}


class UnknownTableError(ValueError):
    """Raised when the requested table is not a known source table."""


def get_source_table(name: str) -> TableSpec:
    """Look up a source table by name."""
    if name not in SOURCE_TABLES:
        raise UnknownTableError(
            f"unknown table {name!r}; expected one of {sorted(SOURCE_TABLES)}"
        )
    return SOURCE_TABLES[name]
