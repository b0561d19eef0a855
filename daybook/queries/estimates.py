"""Approximate aggregations for daily volumes where exact queries are too slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.publish import publish_payer_sketches
from daybook.queries.setting import create_working_copy
from daybook.reports import estimates
from daybook.sources.snapshot import Snapshot


def approx_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mart's distinct operation and payer counts."""
    return estimates.estimate_daily_counts(
        Snapshot(spark, data_dir).staged_transactions
    )


def approx_payers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily payer sketches and merge them into weekly and monthly distinct counts."""
    sketch_table = publish_payer_sketches(
        create_working_copy(Snapshot(spark, data_dir))
    )
    return estimates.estimate_payers_by_period(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per currency and transaction type."""
    return estimates.estimate_amount_quantiles(
        Snapshot(spark, data_dir).staged_transactions
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter payer and payee accounts in the source transactions."""
    return estimates.find_heavy_hitter_accounts(
        Snapshot(spark, data_dir).source_transactions
    )
