"""Compute and publish the mart from staging."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.times import get_target_day, get_target_days
from daybook.model import CHARGEBACK, CURRENCIES, DONE, GLOBAL_METRICS, TRANSACTIONS
from daybook.operators.constraints import enforce_constraints
from daybook.operators.joins import broadcast_if_small
from daybook.operators.metrics import mart_rows, metric_groups, omitted_groups
from daybook.operators.rates import latest_daily_rates
from daybook.operators.settlement import charged_back_operations, settled_payments
from daybook.plans.indexes import get_operations_by_status
from daybook.plans.warehouse import Warehouse
from daybook.reports.estimates import PAYER_SKETCHES, payer_sketches
from daybook.session import run_concurrently
from daybook.sources.plain import ExportTable
from daybook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from daybook.sources.table import DayPartitionedTable, get_partition_sizes

log = logging.getLogger(__name__)


def publish_day(
    warehouse: Warehouse, logical_date: date, latest_rate: bool = False
) -> None:
    """Overwrite the mart partition for the target day."""
    publish(warehouse, [get_target_day(logical_date)], latest_rate)


def publish_range(
    warehouse: Warehouse,
    first_logical_date: date,
    last_logical_date: date,
    latest_rate: bool = False,
) -> None:
    """Overwrite the target days for a range of logical dates, in one pass over staging."""
    publish(
        warehouse, get_target_days(first_logical_date, last_logical_date), latest_rate
    )


def refresh_affected_days(
    warehouse: Warehouse, logical_date: date, latest_rate: bool = False
) -> list[date]:
    """Republish the target day and any days invalidated by its chargebacks; return all of them."""
    target_day = get_target_day(logical_date)
    new_transactions = (
        warehouse.staging(TRANSACTIONS)
        .read([target_day])
        .filter(all_not_null("transaction_dt"))
    )
    with temporary_tables():
        chargebacks, metrics = materialize_with_metrics(
            charged_back_operations(new_transactions), rows=F.count("*")
        )
        completed_operations = get_operations_by_status(warehouse, DONE).filter(
            all_not_null("status_day")
        )
        reversed_operations = completed_operations.join(
            broadcast_if_small(chargebacks, metrics["rows"]), "operation_id", "semi"
        )
        affected_days = sorted(
            {target_day, *get_partition_sizes(reversed_operations, "status_day")}
        )
    log.info("days affected by %s: %s", target_day, ", ".join(map(str, affected_days)))
    publish(warehouse, affected_days, latest_rate)
    return affected_days


def publish(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    latest_rate: bool = False,
) -> None:
    """Recompute the mart for `days` (all days if None).

    Each payment is converted at every USD rate for its day, or only the latest with `latest_rate`.
    """
    payments = read_settled_payments(warehouse, days)
    rates = warehouse.staging(CURRENCIES).read(days)
    groups = metric_groups(
        payments, latest_daily_rates(rates) if latest_rate else rates
    )
    replace_days(warehouse, groups, days)


@temporary_tables()
def replace_days(
    warehouse: Warehouse, groups: DataFrame, days: Collection[date] | None
) -> None:
    """Atomically overwrite the mart partitions for `days` (all days if None) with `groups`.

    Days with no groups are cleared. Groups the mart cannot store go to the omissions table.
    """
    groups, metrics = materialize_with_metrics(groups, omitted=F.count("reason"))
    mart = warehouse.mart()
    omissions = warehouse.omissions()

    def write_omissions() -> None:
        if metrics["omitted"]:
            log.warning(
                "the mart leaves out %d groups: see %s",
                metrics["omitted"],
                omissions.path,
            )
        omissions.write(
            omitted_groups(groups), omissions.days if days is None else days
        )

    def write_mart_draft() -> str:
        enforce_constraints(mart_rows(groups), GLOBAL_METRICS)
        return mart.draft(mart_rows(groups))

    draft, _ = run_concurrently(warehouse.spark, write_mart_draft, write_omissions)
    mart.commit(draft, replacing=mart.days if days is None else days)


def publish_payer_sketches(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DayPartitionedTable:
    """Overwrite the stored payer sketches for `days` (all days if None)."""
    sketch_table = warehouse.derived(PAYER_SKETCHES)
    sketches = payer_sketches(read_settled_payments(warehouse, days))
    sketch_table.write(sketches, replacing=sketch_table.days if days is None else days)
    return sketch_table


@temporary_tables()
def export_mart(warehouse: Warehouse, place: str) -> ExportTable:
    """Compute the full mart from staging and export it as a plain table under the path `place`."""
    groups = metric_groups(
        read_settled_payments(warehouse, None), warehouse.staging(CURRENCIES).read()
    )
    mart_df = materialize(mart_rows(groups))
    export_table = get_mart_export_table(warehouse, place)
    enforce_constraints(mart_df, GLOBAL_METRICS)
    export_table.publish(mart_df)
    return export_table


def get_mart_export_table(warehouse: Warehouse, place: str) -> ExportTable:
    return ExportTable(
        warehouse.spark, place, replace(GLOBAL_METRICS, name=warehouse.mart_name)
    )


def read_settled_payments(
    warehouse: Warehouse, days: Collection[date] | None
) -> DataFrame:
    """Read settled payments for `days` (all days if None), scanning only those partitions."""
    transactions = warehouse.staging(TRANSACTIONS).read(days)
    return settled_payments(
        transactions, get_operations_by_status(warehouse, CHARGEBACK)
    )
