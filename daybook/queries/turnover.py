"""Turnover queries over settled payments that complement the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import turnover
from daybook.sources.snapshot import Snapshot


def settled_transactions_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled payments that feed the mart, with their rates and USD amounts."""
    snapshot = Snapshot(spark, data_dir)
    return turnover.convert_payments_to_usd(
        snapshot.staged_transactions, snapshot.staged_rates
    )


def settled_usd_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each settled payment to USD at the latest rate as of its transaction time."""
    snapshot = Snapshot(spark, data_dir)
    return turnover.convert_payments_as_of(
        snapshot.staged_transactions, snapshot.staged_rates
    )


def gross_and_net_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incoming, outgoing, gross and net USD turnover per day and currency."""
    snapshot = Snapshot(spark, data_dir)
    return turnover.compute_gross_and_net(
        snapshot.staged_transactions, snapshot.staged_rates
    )


def global_metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and all-time mart metrics with exact distinct counts."""
    snapshot = Snapshot(spark, data_dir)
    return turnover.aggregate_by_period(
        snapshot.staged_transactions, snapshot.staged_rates
    )


def turnover_in_other_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each daily total to every currency it is quoted against."""
    snapshot = Snapshot(spark, data_dir)
    return turnover.convert_to_quoted_currencies(
        snapshot.staged_transactions, snapshot.staged_rates
    )
