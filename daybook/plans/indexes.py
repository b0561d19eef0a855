"""Narrow staging indexes that record the days each operation was completed or charged back.

A chargeback cancels its operation regardless of when it arrives, so each mart partition depends on
the full history. The indexes provide that history without scanning other staging partitions.

Each index tracks the staging partition versions it was built from and refreshes those that differ.
Loads refresh the indexes immediately and readers check again, so an interrupted job or another
writer never causes a stale read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.payments import has_status
from daybook.functions.times import parse_collected_days
from daybook.model import CHARGEBACK, DONE, TRANSACTIONS, TableSpec
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.table import DayPartitionedTable

_TYPES = {"operation_id": "string", "status": "string", "status_day": "date"}


def get_operations_by_status(warehouse: Warehouse, status: str) -> DataFrame:
    """Return `operation_id`, `status` and `status_day` for staged rows with the given status."""
    if warehouse.origin is not None:
        # Exports have no index, and building one would cost more than this scan.
        return _build_index_entries(warehouse.staging(TRANSACTIONS).read(), status)
    return _refresh_index(warehouse, status).read()


def update_indexes(warehouse: Warehouse) -> None:
    tasks = (
        partial(_refresh_index, warehouse, status) for status in (DONE, CHARGEBACK)
    )
    if warehouse.origin is None:
        run_concurrently(warehouse.spark, *tasks)


def _refresh_index(warehouse: Warehouse, status: str) -> DayPartitionedTable:
    staging = warehouse.staging(TRANSACTIONS)
    spec = TableSpec(f"{status}_index", _TYPES, "status_day", sort_by=("operation_id",))
    index = warehouse.derived(spec)
    version_diff = staging.stamps.items() ^ index.progress.get("mirrors", {}).items()
    if stale_days := parse_collected_days({day for day, _ in version_diff}):
        index.write(
            _build_index_entries(staging.read(stale_days), status),
            stale_days,
            {"mirrors": staging.stamps},
        )
    return index


def _build_index_entries(transactions: DataFrame, status: str) -> DataFrame:
    status_day = F.to_date("transaction_dt").alias("status_day")
    return transactions.filter(has_status(status)).select(
        "operation_id", "status", status_day
    )
