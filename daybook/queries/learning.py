"""Queries that train models on the snapshot's payments and return their predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.learning import forecast, outliers, risk, segments
from daybook.sources.scratch import generate_output_path
from daybook.sources.snapshot import Snapshot

FIRST_SCORED_DAY = date(2022, 10, 24)
FIRST_FORECAST_DAY = date(2022, 11, 7)


def chargeback_risk_scores(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a chargeback model on operations before `first_day`, then score the rest."""
    transactions = Snapshot(spark, data_dir).staged_transactions
    model = risk.RiskModel.train(transactions, before=first_day)
    model.save(generate_output_path(spark, "risk-model"))
    return risk.score_since(model, transactions, first_day)


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payer to one of five segments and return it with its behavioural features."""
    return segments.segment_payers(Snapshot(spark, data_dir).staged_transactions)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return a one-week forecast of completed operations per day and currency, with actuals."""
    return forecast.forecast_volumes(
        Snapshot(spark, data_dir).source_transactions, first_day
    )


def unusual_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed operations that are outliers for their payer, with the reason for each."""
    return outliers.unusual_operations(Snapshot(spark, data_dir).staged_transactions)
