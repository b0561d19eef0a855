"""Data quality checks for the source, staging and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.model import CURRENCIES, TRANSACTIONS
from daybook.operators.cleaning import deduplicate
from daybook.operators.constraints import find_key_violations
from daybook.operators.merging import preview_rates_merge, preview_transactions_merge
from daybook.reports import mart, source
from daybook.sources.snapshot import Snapshot


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate source transactions at staging precision, with occurrence counts."""
    return deduplicate(Snapshot(spark, data_dir).source_transactions, TRANSACTIONS)


def dedup_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate source rates at staging precision, with occurrence counts."""
    return deduplicate(Snapshot(spark, data_dir).source_rates, CURRENCIES)


def key_violations_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source transaction keys that would violate the staging primary key."""
    return find_key_violations(
        Snapshot(spark, data_dir).source_transactions, TRANSACTIONS
    )


def key_violations_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rate keys that would violate the staging primary key."""
    return find_key_violations(Snapshot(spark, data_dir).source_rates, CURRENCIES)


def merge_transactions_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of all source transactions into staging."""
    snapshot = Snapshot(spark, data_dir)
    return preview_transactions_merge(
        snapshot.source_transactions, snapshot.staged_transactions
    )


def merge_currencies_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of all source rates into staging."""
    snapshot = Snapshot(spark, data_dir)
    return preview_rates_merge(snapshot.source_rates, snapshot.staged_rates)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source transactions that violate each constraint or validation rule, per day."""
    snapshot = Snapshot(spark, data_dir)
    return source.count_rule_violations(
        snapshot.source_transactions, snapshot.source_rates
    )


def reconcile_source_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows and amounts between the source and staging, per day and currency."""
    snapshot = Snapshot(spark, data_dir)
    return source.reconcile(snapshot.source_transactions, snapshot.staged_transactions)


def staging_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged operations missing from the source, and the mart days they affect."""
    snapshot = Snapshot(spark, data_dir)
    return source.find_orphaned_operations(
        snapshot.source_transactions, snapshot.staged_transactions
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published mart with the same days recomputed from current staging data."""
    snapshot = Snapshot(spark, data_dir)
    return mart.detect_drift(
        snapshot.published_mart, snapshot.staging(TRANSACTIONS), snapshot.staged_rates
    )


def mart_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows included in the mart or excluded by each rule, per day and currency."""
    return mart.build_exclusion_funnel(Snapshot(spark, data_dir).staged_transactions)


def late_chargeback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each closed day's total was reversed by later chargebacks."""
    snapshot = Snapshot(spark, data_dir)
    return mart.compute_late_chargeback_impact(
        snapshot.staged_transactions, snapshot.staged_rates
    )


def rate_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mart totals that depend on a missing, invalid or duplicate exchange rate."""
    snapshot = Snapshot(spark, data_dir)
    return mart.check_rate_coverage(snapshot.staged_transactions, snapshot.staged_rates)


def rate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's quotes with the cross rates implied by the USD quotes."""
    return mart.check_cross_rates(Snapshot(spark, data_dir).staged_rates)


def rate_jump_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero or outlier USD rates and compute their impact on the totals."""
    snapshot = Snapshot(spark, data_dir)
    return mart.detect_rate_jumps(snapshot.staged_transactions, snapshot.staged_rates)
