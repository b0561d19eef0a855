"""Reports on operation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import safe_divide
from daybook.functions.payments import between_real_accounts, has_status
from daybook.model import BLOCKED, CHARGEBACK, DONE

# Aggregation level names, indexed by grouping id.
_GROUPING_LEVELS = ("country_type", "country", "type", "total")
_OUTCOMES = {"done": DONE, "blocked": BLOCKED, "charged_back": CHARGEBACK}


def chargebacks(transactions: DataFrame) -> DataFrame:
    """Return charged-back operations with their first done and first chargeback timestamps."""
    is_chargeback = has_status(CHARGEBACK)
    is_done = has_status(DONE)
    event_time = F.col("transaction_dt")
    per_operation = (
        transactions.filter(has_status(CHARGEBACK, DONE))
        .groupBy("operation_id")
        .agg(
            F.count_if(is_chargeback).alias("chargeback_rows"),
            F.count_if(is_done).alias("done_rows"),
            F.min(F.when(is_chargeback, event_time)).alias("first_chargeback_dt"),
            F.min(F.when(is_done, event_time)).alias("first_done_dt"),
        )
    )
    days_between = F.datediff("first_chargeback_dt", "first_done_dt").cast("bigint")
    charged_back = per_operation.filter(F.col("chargeback_rows") > 0)
    return charged_back.withColumn("days_between", days_between)


def count_by_country_and_type(transactions: DataFrame) -> DataFrame:
    """Count distinct done, blocked and charged-back operations by country and type, with subtotals."""
    dimensions = ("country", "transaction_type")
    grouping_sets = [
        ("operation_id", *cols)
        for cols in (dimensions, dimensions[:1], dimensions[1:], ())
    ]
    per_operation = (
        transactions.filter(between_real_accounts())
        .groupingSets(grouping_sets, "operation_id", *dimensions)
        .agg(
            F.get(
                F.array(*map(F.lit, _GROUPING_LEVELS)), F.grouping_id().cast("int")
            ).alias("level"),
            *(
                F.bool_or(has_status(status)).alias(name)
                for name, status in _OUTCOMES.items()
            ),
        )
    )
    counts = per_operation.groupBy("level", *dimensions).agg(
        F.count("*").alias("operations"),
        *(F.count_if(name).alias(name) for name in _OUTCOMES),
    )
    return counts.withColumn(
        "chargeback_share", safe_divide("charged_back", "operations")
    )
