"""Streaming queries. Each processes all snapshot rows and returns its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.model import CURRENCIES, TRANSACTIONS, TableSpec
from daybook.plans.warehouse import Warehouse
from daybook.queries.setting import empty_warehouse
from daybook.sources.snapshot import Snapshot
from daybook.streaming import (
    bursts,
    chargebacks,
    mart,
    overdue,
    rates,
    staging,
    traffic,
)


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transaction lines from the landing zone into an empty staging table."""
    lines = Snapshot(spark, data_dir).landing_stream(TRANSACTIONS)
    warehouse = empty_warehouse(spark)
    staging.start_load_stream(warehouse, TRANSACTIONS.name, lines).awaitTermination()
    return warehouse.staging(TRANSACTIONS).read()


def stream_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart as staged rows arrive, retracting charged-back operations."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = empty_warehouse(spark)
    staged = snapshot.staging_stream(TRANSACTIONS)
    mart.start_publish_stream(
        warehouse, staged, snapshot.staging(CURRENCIES)
    ).awaitTermination()
    return warehouse.mart().read()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rate for each currency pair."""
    updates = Snapshot(spark, data_dir).source_stream(CURRENCIES)
    warehouse = empty_warehouse(spark)
    rates.track_rates(warehouse, updates).awaitTermination()
    return warehouse.derived(rates.CURRENT_RATES).read()


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate source transactions, regardless of how often or how late they arrive."""
    return _run_streaming_job(
        spark, data_dir, traffic.pass_on_once, traffic.DISTINCT_TRANSACTIONS
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume by hour, currency and status."""
    return _run_streaming_job(
        spark, data_dir, traffic.count_by_hour, traffic.HOURLY_VOLUME
    )


def stream_chargeback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each chargeback to the settlement it reverses and the mart day to correct."""
    table = chargebacks.CHARGEBACK_MATCHES
    return _run_streaming_job(spark, data_dir, chargebacks.match_chargebacks, table)


def stream_overdue_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag operations that do not reach a terminal status within an hour."""
    return _run_streaming_job(
        spark, data_dir, overdue.raise_overdue, overdue.OVERDUE_OPERATIONS
    )


def stream_authorisation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts with many authorisations in quick succession."""
    return _run_streaming_job(
        spark, data_dir, bursts.detect_bursts, bursts.AUTHORISATION_BURSTS
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    table: TableSpec,
) -> DataFrame:
    warehouse = empty_warehouse(spark)
    job(
        warehouse, Snapshot(spark, data_dir).source_stream(TRANSACTIONS)
    ).awaitTermination()
    return warehouse.derived(table).read()
