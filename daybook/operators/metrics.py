"""Data mart metrics aggregated by day and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import convert_amount, total
from daybook.model import GLOBAL_METRICS, OMISSIONS
from daybook.operators.rates import DAY_AND_CURRENCY, with_summed_rate


def metric_groups(payments: DataFrame, rates: DataFrame) -> DataFrame:
    return convert_group_totals(group_totals(payments), rates)


def group_totals(payments: DataFrame) -> DataFrame:
    """Sum settled payment amounts and count distinct operations and payers by day and currency.

    The distinct counts are exact. Spark shuffles on the counted column as well as the grouping key,
    so a dominant currency is distributed across all tasks.
    """
    return payments.groupBy(DAY_AND_CURRENCY).agg(
        total("amount").alias("amount"),
        F.count_distinct("operation_id").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )


def convert_group_totals(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute mart metrics from group totals, with a `reason` for groups the mart cannot store."""
    types = GLOBAL_METRICS.types
    exact_total = convert_amount("amount", "rate")
    average = F.col("cnt_transactions").cast("decimal(19,0)") / F.col(
        "cnt_accounts_make_transactions"
    )
    metrics = with_summed_rate(totals, rates).select(
        F.col("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        exact_total.alias("exact_total"),
        exact_total.try_cast(types["amount_total"]).alias("amount_total"),
        "cnt_transactions",
        "cnt_accounts_make_transactions",
        average.cast(types["avg_transactions_per_account"]).alias(
            "avg_transactions_per_account"
        ),
    )
    reason = (
        F.when(F.isnull("date_update"), "null_day")
        .when(F.isnull("currency_from"), "null_currency")
        .when(F.isnull("exact_total"), "null_total")
        .when(F.isnull("amount_total"), "overflow")
    )
    return metrics.withColumn("reason", reason)


def mart_rows(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.isnull("reason")).select(GLOBAL_METRICS.columns)


def omitted_groups(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.isnotnull("reason")).select(OMISSIONS.columns)
