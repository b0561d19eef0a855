"""Ingestion jobs that load source data into staging."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import get_target_day
from daybook.model import CURRENCIES, SOURCE_TABLES, TRANSACTIONS, TableSpec
from daybook.plans import extract, imports, load, repairs, strict
from daybook.plans.warehouse import Warehouse
from daybook.queries.setting import (
    FIRST_LOGICAL_DATE,
    LAST_LOGICAL_DATE,
    LOGICAL_DATE,
    empty_warehouse,
    create_working_copy,
)
from daybook.reports.landing import summarize_rejects
from daybook.reports.source import compute_control_totals, summarize_partitions
from daybook.session import run_concurrently
from daybook.sources.snapshot import ExportedLanding, Snapshot


def extract_transactions_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Extract one day of transactions to CSV landing files and return their contents."""
    return _extract_day(Snapshot(spark, data_dir), TRANSACTIONS, logical_date)


def extract_currencies_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Extract one day of exchange rates to CSV landing files and return their contents."""
    return _extract_day(Snapshot(spark, data_dir), CURRENCIES, logical_date)


def load_transactions_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Load one day of transaction landing files and return the full staging table."""
    return _load(Snapshot(spark, data_dir), TRANSACTIONS, logical_date)


def load_currencies_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Load one day of exchange rate landing files and return the full staging table."""
    return _load(Snapshot(spark, data_dir), CURRENCIES, logical_date)


def import_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Extract and load one day of both source tables into staging and return row counts."""
    snapshot = Snapshot(spark, data_dir)
    return imports.import_day(snapshot, create_working_copy(snapshot), logical_date)


def import_backfill(
    spark: SparkSession,
    data_dir: str,
    first_logical_date: date = FIRST_LOGICAL_DATE,
    last_logical_date: date = LAST_LOGICAL_DATE,
) -> DataFrame:
    """Backfill a date range and return daily control totals for both staging tables."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(snapshot)
    imports.import_range(snapshot, warehouse, first_logical_date, last_logical_date)
    amount_totals = compute_control_totals(
        warehouse.staging(TRANSACTIONS).read(), TRANSACTIONS, "amount"
    )
    rate_totals = compute_control_totals(
        warehouse.staging(CURRENCIES).read(), CURRENCIES, "currency_with_div"
    )
    return amount_totals.unionByName(rate_totals)


def import_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import transactions for days with failed or missed runs and return their row counts."""
    snapshot = Snapshot(spark, data_dir)
    return imports.catch_up(snapshot, create_working_copy(snapshot), TRANSACTIONS.name)


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by stopping the load of pending files in its last batch and restarting it.

    Returns the full staging table, which matches the result of an uninterrupted load.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(snapshot)
    landing = snapshot.landing(TRANSACTIONS)
    run_load = partial(load.load_waiting, warehouse, TRANSACTIONS.name, landing)
    extract_days = list(landing.extracts)
    with suppress(load.LoadStoppedError):
        run_load(
            days_per_commit=max(len(extract_days) - 1, 1),
            stop_requested=lambda days: extract_days[-1] in days,
        )
    run_load()
    return warehouse.staging(TRANSACTIONS).read()


def load_only_extracted_days(
    spark: SparkSession,
    data_dir: str,
    first_logical_date: date = FIRST_LOGICAL_DATE,
    last_logical_date: date = LAST_LOGICAL_DATE,
) -> DataFrame:
    """Load a date range, rejecting days that were never extracted, and return daily outcomes."""
    snapshot = Snapshot(spark, data_dir)
    date_range = (first_logical_date, last_logical_date)
    landing = snapshot.landing(TRANSACTIONS)
    return load.load_range(
        create_working_copy(snapshot), TRANSACTIONS.name, *date_range, landing
    )


def reload_rejects_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rejects from positional parsing, then reload files with reordered columns by header.

    Returns the full staging table after the reload.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(snapshot)
    landing = snapshot.landing(TRANSACTIONS)
    load.record_bad_lines(warehouse, TRANSACTIONS.name, landing)
    repairs.reload_by_header(warehouse, TRANSACTIONS.name, landing)
    return warehouse.staging(TRANSACTIONS).read()


def load_days_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load each day into empty staging, enforcing the key, and return daily outcomes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = empty_warehouse(spark)
    return strict.load_all_or_nothing(snapshot, warehouse, TRANSACTIONS.name)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record malformed landing lines for both source tables and return the reject table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = empty_warehouse(spark)
    tasks = (
        partial(load.record_bad_lines, warehouse, name, snapshot.landing(spec))
        for name, spec in SOURCE_TABLES.items()
    )
    run_concurrently(spark, *tasks)
    return warehouse.rejects().read().drop("copies")


def load_reject_summary(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Load one day of landing files for both source tables and return reject counts by reason."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = empty_warehouse(spark)
    tasks = (
        partial(_load_if_extracted, snapshot, warehouse, spec, logical_date)
        for spec in SOURCE_TABLES.values()
    )
    run_concurrently(spark, *tasks)
    return summarize_rejects(warehouse.rejects().read())


def write_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw transactions partitioned by day and return a summary of each partition."""
    archive = extract.archive_transactions(
        Snapshot(spark, data_dir), empty_warehouse(spark)
    )
    return summarize_partitions(archive.read_with_day())


def _extract_day(export: Snapshot, spec: TableSpec, logical_date: date) -> DataFrame:
    warehouse = empty_warehouse(export.spark)
    extract.extract_day(export, warehouse, spec.name, logical_date)
    return warehouse.landing(spec).read([get_target_day(logical_date)])


def _load(export: Snapshot, spec: TableSpec, logical_date: date) -> DataFrame:
    warehouse = create_working_copy(export)
    _load_if_extracted(export, warehouse, spec, logical_date)
    return warehouse.staging(spec).read()


def _load_if_extracted(
    export: Snapshot, warehouse: Warehouse, spec: TableSpec, logical_date: date
) -> None:
    """Load the target day, or do nothing if the snapshot has no landing files for it."""
    day_landing = ExportedLanding(
        export.landing(spec).lines([get_target_day(logical_date)])
    )
    with suppress(load.NotExtractedError):
        load.load_day(warehouse, spec.name, logical_date, day_landing)
