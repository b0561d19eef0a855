"""Jobs that publish the mart and build the downstream dashboard feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import get_target_day
from daybook.model import GLOBAL_METRICS
from daybook.operators.metrics import mart_rows, metric_groups, omitted_groups
from daybook.operators.rates import latest_daily_rates
from daybook.operators.settlement import settled_payments
from daybook.plans import flows, publish, repairs
from daybook.queries.setting import (
    FIRST_LOGICAL_DATE,
    LAST_LOGICAL_DATE,
    LOGICAL_DATE,
    empty_warehouse,
    create_working_copy,
)
from daybook.reports.dashboard import build_dashboard_feed
from daybook.sources.scratch import generate_output_path
from daybook.sources.snapshot import Snapshot


def global_metrics_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Overwrite one day in the published mart and return the full mart."""
    warehouse = create_working_copy(Snapshot(spark, data_dir))
    publish.publish_day(warehouse, logical_date)
    return warehouse.mart().read()


def global_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    first_logical_date: date = FIRST_LOGICAL_DATE,
    last_logical_date: date = LAST_LOGICAL_DATE,
) -> DataFrame:
    """Overwrite a date range, clearing days without payments, and return the full mart."""
    warehouse = create_working_copy(Snapshot(spark, data_dir))
    publish.publish_range(warehouse, first_logical_date, last_logical_date)
    return warehouse.mart().read()


def global_metrics_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the mart from staging and return it sorted by day and currency."""
    warehouse = create_working_copy(Snapshot(spark, data_dir))
    publish.publish(warehouse)
    return warehouse.mart().read().orderBy(*GLOBAL_METRICS.key)


def global_metrics_refresh_affected(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Refresh the target day and any days affected by its chargebacks, and return the full mart."""
    warehouse = create_working_copy(Snapshot(spark, data_dir))
    publish.refresh_affected_days(warehouse, logical_date)
    return warehouse.mart().read()


def global_metrics_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart with each day's latest rate so rate updates do not cause double counting."""
    snapshot = Snapshot(spark, data_dir)
    rates = latest_daily_rates(snapshot.staged_rates)
    return mart_rows(
        metric_groups(settled_payments(snapshot.staged_transactions), rates)
    )


def global_metrics_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled payment groups excluded from the mart, with the reason for each."""
    snapshot = Snapshot(spark, data_dir)
    return omitted_groups(
        metric_groups(
            settled_payments(snapshot.staged_transactions), snapshot.staged_rates
        )
    )


def source_to_mart_day(
    spark: SparkSession, data_dir: str, logical_date: date = LOGICAL_DATE
) -> DataFrame:
    """Run the daily source-to-mart pipeline and return the mart rows for the target day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(snapshot)
    flows.run_day(snapshot, warehouse, logical_date)
    return warehouse.mart().read([get_target_day(logical_date)])


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the mart from the full source history and return the mart."""
    warehouse = empty_warehouse(spark)
    flows.rebuild(Snapshot(spark, data_dir), warehouse)
    return warehouse.mart().read()


def export_mart_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published mart export twice and return what a plain file reader sees."""
    snapshot = Snapshot(spark, data_dir)
    output_path = generate_output_path(spark, "exports")
    warehouse = create_working_copy(snapshot)
    publish.get_mart_export_table(warehouse, output_path).publish(
        snapshot.published_mart
    )
    publish.export_mart(warehouse, output_path)
    return publish.export_mart(warehouse, output_path).read()


def rate_revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and revised rates, republish affected days, and return changes in USD totals."""
    snapshot = Snapshot(spark, data_dir)
    return repairs.restate_rates(snapshot, create_working_copy(snapshot))


def dashboard_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the published mart with daily totals, shares, ranks and weekly trends."""
    return build_dashboard_feed(Snapshot(spark, data_dir).published_mart)
