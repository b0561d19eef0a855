"""Track the latest exchange rate for each currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.model import CURRENCIES, TableSpec
from daybook.operators.merging import upsert
from daybook.plans.warehouse import Warehouse
from daybook.streaming.runner import MicroBatch, start

CURRENT_RATES = TableSpec(
    name="current_rates",
    types={
        "currency_code": "bigint",
        "currency_code_with": "bigint",
        "date_update": "timestamp_ntz",
        "currency_with_div": "decimal(5,3)",
        "updates": "bigint",
    },
    time_column="date_update",
    key=("currency_code", "currency_code_with"),
    sort_by=("currency_code", "currency_code_with"),
    small_days=True,
)


def track_rates(
    warehouse: Warehouse, rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each pair's latest rate into `CURRENT_RATES`, breaking ties by the highest rate.

    `updates` counts the pair's distinct update timestamps. Rows containing nulls are dropped.
    """
    spec = CURRENT_RATES
    non_null_rates = rates.dropna()
    distinct_updates = non_null_rates.dropDuplicates(list(CURRENCIES.key)).withColumn(
        "is_new", F.lit(True)
    )
    latest_rates = (
        non_null_rates.unionByName(distinct_updates, allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            F.max(F.struct("date_update", "currency_with_div")).alias("latest"),
            F.count("is_new").alias("updates"),
        )
        .select(*spec.key, "latest.*", "updates")
    )

    def upsert_batch(batch: MicroBatch) -> None:
        rates_table = warehouse.derived(spec)
        rates_table.replace_all(upsert(rates_table.read(), batch.rows, spec))

    return start(
        warehouse,
        spec.name,
        latest_rates,
        spec.time_column,
        upsert_batch,
        every,
        compute_once=True,
    )
