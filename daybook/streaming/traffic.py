"""Deduplicate source transactions and aggregate their hourly volume."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_not_null
from daybook.functions.money import total
from daybook.functions.payments import between_real_accounts
from daybook.functions.times import slot_start
from daybook.model import RAW_TRANSACTIONS, TableSpec
from daybook.operators.cleaning import round_to_staging_precision
from daybook.plans.warehouse import Warehouse
from daybook.sources.scratch import materialize
from daybook.streaming.runner import TableChange, MicroBatch, merge_totals, start

DISTINCT_TRANSACTIONS = replace(RAW_TRANSACTIONS, name="distinct_transactions")

HOURLY_VOLUME = TableSpec(
    name="hourly_volume",
    types={
        "hour_start": "timestamp_ntz",
        "currency_code": "bigint",
        "status": "string",
        "row_count": "bigint",
        "amount_sum": "decimal(38,0)",
    },
    time_column="hour_start",
    sort_by=("hour_start", "currency_code"),
    small_days=True,
)
_COUNTED_ROWS = replace(RAW_TRANSACTIONS, name="hourly_volume_rows")


def pass_on_once(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Round rows to staging precision, deduplicate them and append to `DISTINCT_TRANSACTIONS`."""
    spec = DISTINCT_TRANSACTIONS

    def process_batch(batch: MicroBatch) -> None:
        batch.add_unseen_to(warehouse.derived(spec))

    rounded = round_to_staging_precision(transactions, spec)
    return start(warehouse, spec.name, rounded, spec.time_column, process_batch, every)


def count_by_hour(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_VOLUME` counts and amounts for distinct transactions between real accounts.

    Each row is aggregated once: only new rows are added to the stored hourly totals.
    """

    def process_batch(batch: MicroBatch) -> None:
        counted_table = warehouse.derived(_COUNTED_ROWS)
        hourly_table = warehouse.derived(HOURLY_VOLUME)
        new_rows = materialize(batch.unseen_in(counted_table))
        hour_start = slot_start("transaction_dt", 3600).alias("hour_start")
        deltas = new_rows.groupBy(hour_start, "currency_code", "status").agg(
            F.count("*").alias("row_count"), total("amount").alias("amount_sum")
        )
        updated_totals = merge_totals(
            hourly_table.read(batch.days), deltas, "row_count", "amount_sum"
        )
        batch.apply(
            TableChange(hourly_table, updated_totals, replacing=batch.days),
            TableChange(counted_table, new_rows, sizes=batch.days),
        )

    valid_transactions = transactions.filter(
        between_real_accounts() & all_not_null("transaction_dt")
    )
    return start(
        warehouse,
        HOURLY_VOLUME.name,
        valid_transactions,
        "transaction_dt",
        process_batch,
        every,
    )
