"""Graph queries over account transfers and currency quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import networks
from daybook.sources.snapshot import Snapshot


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph."""
    return networks.find_connected_accounts(
        Snapshot(spark, data_dir).staged_transactions
    )


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank to measure its centrality as a transfer recipient."""
    return networks.compute_account_pagerank(
        Snapshot(spark, data_dir).staged_transactions
    )


def chargeback_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that charged-back transfer funds could have reached, with the earliest time."""
    return networks.find_tainted_accounts(Snapshot(spark, data_dir).staged_transactions)


def rate_routes_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD rate, using cross rates when there is no direct quote."""
    return networks.find_shortest_usd_routes(Snapshot(spark, data_dir).staged_rates)
