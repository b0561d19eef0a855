"""Incrementally update the mart as staged rows arrive.

Each micro-batch computes deltas to the stored totals. To maintain the two distinct counts, it looks
up the stored rows for its operations and the stored payment counts for its payers.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.money import to_exact_amount, total
from daybook.functions.payments import is_mart_eligible, has_status
from daybook.functions.times import partition_day
from daybook.model import CHARGEBACK, DONE, GLOBAL_METRICS, TRANSACTIONS, TableSpec
from daybook.operators.joins import lookup_join
from daybook.operators.metrics import convert_group_totals
from daybook.plans.publish import replace_days
from daybook.plans.warehouse import Warehouse
from daybook.sources.scratch import materialize
from daybook.sources.table import DayReader, get_partition_sizes
from daybook.streaming.runner import TableChange, MicroBatch, merge_totals, start

_PAYER = "account_number_from"
_GROUP = {"paid_on": "date", "currency_code": "bigint"}
_ENTRY = ("operation_id", _PAYER, "currency_code", "status", "amount", "transaction_dt")
# `amounts` counts non-null amounts, because a sum over no values must be null rather than 0.
_COUNTS = ("amounts", "cnt_transactions", "cnt_accounts_make_transactions")

# Each day's payments, together with the chargebacks that cancel any of them.
_LEDGER = TableSpec(
    name="global_metrics_ledger",
    types={name: TRANSACTIONS.types[name] for name in _ENTRY},
    time_column="transaction_dt",
)
# Deltas that sum to the number of settled `payments` per payer, day and currency.
_PAYERS = TableSpec(
    name="global_metrics_payers",
    types={**_GROUP, _PAYER: "bigint", "payments": "bigint"},
    time_column="paid_on",
)
_TOTALS = TableSpec(
    name="global_metrics_totals",
    types={**_GROUP, "amount": "decimal(38,0)", **dict.fromkeys(_COUNTS, "bigint")},
    time_column="paid_on",
    small_days=True,
)


def start_publish_stream(
    warehouse: Warehouse, staged: DataFrame, rates: DayReader, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the mart partitions affected by new payments or chargebacks."""

    def publish_batch(batch: MicroBatch) -> None:
        if not batch.is_in(warehouse.derived(_LEDGER)):
            _process_batch(warehouse, batch)
        totals = (
            warehouse.derived(_TOTALS)
            .read(batch.days)
            .withColumnRenamed("paid_on", "day")
        )
        totals = totals.withColumn("amount", F.expr("if(amounts > 0, amount, NULL)"))
        replace_days(
            warehouse, convert_group_totals(totals, rates.read(batch.days)), batch.days
        )

    payments = staged.filter(is_mart_eligible()).select(*_ENTRY)
    entries = payments.unionByName(
        _backdate_chargebacks(staged), allowMissingColumns=True
    )
    name = GLOBAL_METRICS.name
    return start(
        warehouse,
        name,
        entries,
        "transaction_dt",
        publish_batch,
        every,
        compute_once=True,
    )


def _process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    ledger, payers, totals = map(warehouse.derived, (_LEDGER, _PAYERS, _TOTALS))
    payment_deltas = materialize(
        _compute_payment_deltas(
            batch.narrow(ledger.read(batch.days), "operation_id"), batch.rows
        )
    )
    sign = F.col("payments")
    operation_deltas = payment_deltas.groupBy(*_GROUP, "operation_id").agg(
        total(to_exact_amount("amount") * sign).alias("amount"),
        F.sum(F.when(F.isnotnull("amount"), sign)).alias("amounts"),
        (F.max(F.col("counted") + sign) - F.max("counted")).alias("cnt_transactions"),
    )
    nonzero_deltas = payment_deltas.filter(sign != 0).select(_PAYERS.columns)
    stored_payers = payers.read(batch.days)
    if payers.folders(batch.days):
        delta_batch = replace(
            batch,
            rows=nonzero_deltas,
            days=get_partition_sizes(nonzero_deltas, "paid_on"),
        )
        stored_payers = delta_batch.narrow(stored_payers, *_GROUP, _PAYER)
    metric_deltas = operation_deltas.drop("operation_id").unionByName(
        _compute_payer_deltas(stored_payers, nonzero_deltas), allowMissingColumns=True
    )
    updated_totals = merge_totals(
        totals.read(batch.days), metric_deltas, "amount", *_COUNTS
    )
    batch.apply(
        TableChange(
            totals, updated_totals.filter("cnt_transactions > 0"), replacing=batch.days
        ),
        TableChange(
            payers,
            nonzero_deltas.groupBy(*_GROUP, _PAYER).agg(F.sum(sign).alias("payments")),
        ),
        TableChange(ledger, batch.rows, sizes=batch.days),
    )


def _compute_payment_deltas(earlier: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return each payment with its previous count (1 or 0) in `counted` and delta in `payments`."""
    entries = earlier.withColumn("old", F.lit(True)).unionByName(
        new_entries.withColumn("old", F.lit(False))
    )
    chargebacks = entries.filter(has_status(CHARGEBACK)).groupBy("operation_id")
    cancelled_operations = chargebacks.agg(F.bool_or("old").alias("cancelled_before"))
    counted_expr = "int(old AND cancelled_before IS NOT TRUE)"
    return lookup_join(
        entries.filter(has_status(DONE)), cancelled_operations, ["operation_id"]
    ).selectExpr(
        "date(transaction_dt) AS paid_on",
        "currency_code",
        "operation_id",
        _PAYER,
        "amount",
        f"{counted_expr} AS counted",
        f"int(cancelled_before IS NULL) - {counted_expr} AS payments",
    )


def _compute_payer_deltas(earlier: DataFrame, payment_deltas: DataFrame) -> DataFrame:
    """Return the distinct-count delta per group and payer: 1 if added, -1 if removed, else 0."""
    combined = earlier.selectExpr("*", "payments AS before").unionByName(
        payment_deltas.selectExpr("*", "0 AS before")
    )
    delta_expr = "int(sum(payments) > 0) - int(sum(before) > 0) AS cnt_accounts_make_transactions"
    return combined.groupBy(*_GROUP, _PAYER).agg(F.expr(delta_expr)).drop(_PAYER)


def _backdate_chargebacks(staged: DataFrame) -> DataFrame:
    """Emit a chargeback row for each payment day of a cancelled operation, in any arrival order.

    The state store tracks each operation's payment days, so micro-batches avoid a history scan.
    """
    paid_on = F.when(
        is_mart_eligible(), partition_day("transaction_dt").cast("timestamp_ntz")
    )
    return (
        staged.filter(is_mart_eligible() | has_status(CHARGEBACK))
        .groupBy("operation_id")
        .agg(
            F.bool_or(has_status(CHARGEBACK)).alias("charged_back"),
            F.collect_set(paid_on).alias("days"),
        )
        .filter("charged_back")
        .select("operation_id", F.explode("days").alias("transaction_dt"))
        .withColumn("status", F.lit(CHARGEBACK))
    )
