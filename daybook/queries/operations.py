"""Queries on the operation lifecycle, from queued to a terminal status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import lifecycle, outcomes
from daybook.sources.snapshot import Snapshot


def operation_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each operation in the source."""
    return lifecycle.get_current_status(Snapshot(spark, data_dir).source_transactions)


def operation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's status history with validity intervals."""
    return lifecycle.build_status_history(Snapshot(spark, data_dir).source_transactions)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of status transitions per day."""
    return lifecycle.summarize_status_transitions(
        Snapshot(spark, data_dir).source_transactions
    )


def settlement_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued-to-done duration percentiles per day and transaction type."""
    return lifecycle.compute_settlement_percentiles(
        Snapshot(spark, data_dir).source_transactions
    )


def open_operations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of open operations at the end of each day."""
    return lifecycle.compute_daily_backlog(
        Snapshot(spark, data_dir).source_transactions
    )


def chargeback_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged operations with a chargeback, which the mart treats as cancelled."""
    return outcomes.chargebacks(Snapshot(spark, data_dir).staged_transactions)


def outcomes_by_country_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count done, blocked and charged-back operations by country and type, with subtotals."""
    return outcomes.count_by_country_and_type(
        Snapshot(spark, data_dir).staged_transactions
    )
