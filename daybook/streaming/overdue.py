"""Detect operations that do not reach a terminal status by their deadline."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_not_null
from daybook.functions.payments import has_status
from daybook.functions.times import partition_day, seconds
from daybook.model import BLOCKED, CHARGEBACK, DONE, STATUSES, TableSpec
from daybook.plans.warehouse import Warehouse
from daybook.sources.table import DayPartitionedTable
from daybook.streaming.runner import MicroBatch, start

# Maximum time allowed between an operation's first status and a terminal status.
OVERDUE_THRESHOLD = timedelta(hours=1)

OVERDUE_OPERATIONS = TableSpec(
    name="overdue_operations",
    types={
        "operation_id": "string",
        "first_dt": "timestamp_ntz",
        "outcome_dt": "timestamp_ntz",
        "state": "string",
    },
    time_column="first_dt",
    key=("operation_id",),
    sort_by=("first_dt",),
)
# Overdue operations, plus open operations that have not yet passed their deadline.
_WATCH_LIST = replace(OVERDUE_OPERATIONS, name="overdue_operations_watch_list")


def raise_overdue(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `OVERDUE_OPERATIONS`, either finished 'late' or still 'open'.

    Deadlines are checked against the maximum event time seen so far, so replays are deterministic.
    """

    def process_batch(batch: MicroBatch) -> None:
        watch_list = warehouse.derived(_WATCH_LIST)
        _update_watch_list(watch_list, batch)
        _publish_overdue(warehouse.derived(OVERDUE_OPERATIONS), watch_list, batch)

    name = OVERDUE_OPERATIONS.name
    operations = _get_operation_times(transactions)
    return start(
        warehouse, name, operations, "day", process_batch, every, compute_once=True
    )


def _get_operation_times(transactions: DataFrame) -> DataFrame:
    """Return each operation's timestamps, with one row per `day` partition that may contain it."""
    event_time = F.col("transaction_dt")
    return (
        transactions.filter(
            has_status(*STATUSES) & all_not_null("operation_id", "transaction_dt")
        )
        .groupBy("operation_id")
        .agg(
            F.min(event_time).alias("first_dt"),
            F.min(F.when(has_status(BLOCKED, DONE, CHARGEBACK), event_time)).alias(
                "outcome_dt"
            ),
            F.max(event_time).alias("last_dt"),
            F.collect_set(partition_day("transaction_dt")).alias("day"),
        )
        .withColumn("day", F.explode("day"))
    )


def _update_watch_list(watch_list: DayPartitionedTable, batch: MicroBatch) -> None:
    state = F.when(F.isnull("outcome_dt"), "open").when(
        F.col("outcome_dt") > _deadline(), "late"
    )
    updated_rows = batch.rows.withColumn("state", state).filter(
        all_not_null("state") & (F.col("day") == partition_day("first_dt"))
    )
    unchanged_rows = watch_list.read(batch.days).join(
        batch.rows, "operation_id", "left_anti"
    )
    watch_list.write(
        unchanged_rows.unionByName(updated_rows.select(unchanged_rows.columns)),
        replacing=batch.days,
    )


def _publish_overdue(
    overdue_table: DayPartitionedTable,
    watch_list: DayPartitionedTable,
    batch: MicroBatch,
) -> None:
    """Rewrite the partitions that changed or may contain newly expired deadlines."""
    max_event_time = batch.rows.agg(F.max("last_dt")).first()[0]
    days = set(batch.days)
    if "clock" in overdue_table.progress:
        previous_max = datetime.fromisoformat(overdue_table.progress["clock"])
        days.update(
            day
            for day in watch_list.days
            if day >= (previous_max - OVERDUE_THRESHOLD).date()
        )
        max_event_time = max(max_event_time, previous_max)
    overdue_rows = watch_list.read(days).filter(
        _deadline() < F.lit(str(max_event_time)).cast("timestamp_ntz")
    )
    overdue_table.write(
        overdue_rows, replacing=days, progress={"clock": str(max_event_time)}
    )


def _deadline() -> Column:
    return F.col("first_dt") + seconds(OVERDUE_THRESHOLD.total_seconds())
