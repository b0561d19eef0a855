"""Settled payment turnover: per payment, gross and net, by period, and in other currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.money import convert_amount, abs_amount, or_zero, total
from daybook.functions.periods import GRAINS, reporting_cells
from daybook.operators.rates import (
    DAY_AND_CURRENCY,
    closing_quotes,
    par_rate,
    join_daily_rates,
    with_rate_as_of,
    with_summed_rate,
)
from daybook.operators.settlement import settled_payments, settled_with_day_and_currency


def convert_payments_to_usd(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the mart's detail rows: one per settled payment and USD rate on the payment's day."""
    return join_daily_rates(settled_payments(transactions), rates).select(
        "operation_id",
        "transaction_dt",
        "rate_dt",
        "account_number_from",
        F.col("currency_code").alias("currency_from"),
        "amount",
        "rate",
        convert_amount("amount", "rate").alias("usd_amount"),
    )


def convert_payments_as_of(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each settled payment to USD with an as-of join. Missing rates are not defaulted."""
    return with_rate_as_of(settled_payments(transactions), rates).select(
        "operation_id",
        "transaction_dt",
        "currency_code",
        "amount",
        "rate",
        "rate_dt",
        convert_amount("amount", "rate").alias("usd_amount"),
    )


def compute_gross_and_net(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute USD turnover per day and currency.

    Incoming, outgoing and gross totals use absolute amounts. Net is signed, as in the mart.
    """
    is_incoming = F.col("transaction_type").endswith("incoming")
    unsigned_amount = abs_amount("amount")
    totals = (
        settled_with_day_and_currency(transactions)
        .groupBy(DAY_AND_CURRENCY)
        .agg(
            or_zero(total(F.when(is_incoming, unsigned_amount))).alias("incoming"),
            or_zero(total(F.when(~is_incoming, unsigned_amount))).alias("outgoing"),
            or_zero(total("amount")).alias("net"),
        )
        .withColumn("gross", F.col("incoming") + F.col("outgoing"))
    )
    metrics = ("incoming", "outgoing", "gross", "net")
    return with_summed_rate(totals, rates).select(
        *DAY_AND_CURRENCY,
        *(convert_amount(name, "rate").alias(f"{name}_usd") for name in metrics),
    )


def aggregate_by_period(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate the mart's metrics by week, month and all time, per currency and overall.

    Grouping sets would shuffle every payment twelve times for the two distinct counts. Instead,
    each operation and account is shuffled once, then exploded into its reporting cells.
    """
    payments = settled_with_day_and_currency(transactions)
    stacked_ids = F.stack(
        F.lit(2),
        *(F.col("operation_id"), F.lit(None)),
        *(F.lit(None), F.col("account_number_from")),
    ).alias("operation", "account")
    # Each collected set is bounded: one entry per day and currency, regardless of the row count.
    counts_by_activity = (
        payments.select(*DAY_AND_CURRENCY, stacked_ids)
        .groupBy("operation", "account")
        .agg(F.collect_set(F.struct(*DAY_AND_CURRENCY)).alias("seen"))
        .groupBy("seen")
        .agg(
            F.count("operation").alias("operations"),
            F.count("account").alias("accounts"),
        )
    )
    cells = F.transform(
        "seen", lambda x: reporting_cells(x.day, x.currency_code, GRAINS)
    )
    counts = counts_by_activity.select(
        F.inline(F.array_distinct(F.flatten(cells))), "operations", "accounts"
    )
    daily_totals = payments.groupBy(DAY_AND_CURRENCY).agg(
        total("amount").alias("amount")
    )
    amounts = with_summed_rate(daily_totals, rates).select(
        F.inline(reporting_cells(F.col("day"), F.col("currency_code"), GRAINS)),
        convert_amount("amount", "rate").alias("amount"),
    )
    return (
        counts.unionByName(amounts, allowMissingColumns=True)
        .groupBy("grain", "period_start", F.col("currency_code").alias("currency_from"))
        .agg(
            or_zero(F.sum("amount")).alias("amount_total"),
            F.sum("operations").alias("cnt_transactions"),
            F.sum("accounts").alias("cnt_accounts"),
        )
    )


def convert_to_quoted_currencies(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return daily net totals in their original currency and each currency it is quoted against."""
    payments = settled_with_day_and_currency(transactions).filter(
        all_not_null("amount")
    )
    totals = payments.groupBy(DAY_AND_CURRENCY).agg(total("amount").alias("net_amount"))
    totals_at_par = totals.withColumns(
        {"currency_code_with": F.col("currency_code"), "rate": par_rate()}
    )
    totals_with_rates = totals_at_par.unionByName(
        totals.join(closing_quotes(rates), DAY_AND_CURRENCY)
    )
    return totals_with_rates.select(
        "day",
        F.col("currency_code").alias("currency_from"),
        F.col("currency_code_with").alias("report_currency"),
        "net_amount",
        "rate",
        convert_amount("net_amount", "rate").alias("converted_amount"),
    )
