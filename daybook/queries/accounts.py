"""Account-level queries on payers and payees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import accounts, matching
from daybook.sources.snapshot import Snapshot


def rolling_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day distinct payers and first-time payers per currency."""
    return accounts.active_payers(Snapshot(spark, data_dir).staged_transactions)


def payer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly payer retention, with cohorts defined by the week of first payment."""
    return accounts.compute_cohort_retention(
        Snapshot(spark, data_dir).staged_transactions
    )


def top_payers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payers per day by USD volume."""
    snapshot = Snapshot(spark, data_dir)
    return accounts.rank_top_payers(snapshot.staged_transactions, snapshot.staged_rates)


def account_daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net flow and running position per account and currency."""
    return accounts.compute_daily_positions(
        Snapshot(spark, data_dir).staged_transactions
    )


def chargeback_rate_by_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly chargeback rate per payee to identify partners that cause disputes."""
    return accounts.compute_payee_chargeback_rates(
        Snapshot(spark, data_dir).staged_transactions
    )


def transfer_leg_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the outgoing and incoming legs of transfers between clients, keeping unmatched legs."""
    return matching.match_transfer_legs(Snapshot(spark, data_dir).staged_transactions)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: one payment under two operation IDs within two minutes."""
    return matching.find_duplicate_charges(
        Snapshot(spark, data_dir).staged_transactions
    )
