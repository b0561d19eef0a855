"""Mart audits: exchange rate quality, excluded rows and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null, holds
from daybook.functions.money import convert_amount, or_zero, safe_divide, total
from daybook.functions.payments import (
    between_real_accounts,
    is_mart_eligible,
    day,
    has_status,
    has_type,
)
from daybook.model import CHARGEBACK, USD_CODE, DONE, MART_TYPES
from daybook.operators.joins import lookup_join
from daybook.operators.metrics import mart_rows, metric_groups
from daybook.operators.rates import (
    DAY_AND_CURRENCY,
    closing_quotes,
    dollar_quotes,
    rate_or_par,
    par_rate,
    with_summed_rate,
)
from daybook.operators.settlement import (
    settled_payments,
    settled_with_day_and_currency,
    with_charged_back,
)
from daybook.sources.table import DayReader, get_partition_sizes

# A quote is suspect if it deviates from its implied rate by more than this percentage.
TOLERANCE_PERCENT = 5
# A rate is flagged as a jump if it is above or below its rolling median by more than this factor.
JUMP_FACTOR = 2


def detect_drift(
    published: DataFrame, transactions: DayReader, rates: DataFrame
) -> DataFrame:
    """Recompute the published days and label each group 'same', 'changed', 'missing' or 'surplus'."""
    join_keys = ["date_update", "currency_from"]
    payments = settled_payments(
        transactions.read(get_partition_sizes(published, "date_update")),
        transactions.read(),
    )

    def select_metrics(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.selectExpr(
            *join_keys,
            f"amount_total {prefix}_total",
            f"cnt_transactions {prefix}_count",
        )

    old = select_metrics(published, "old")
    new = select_metrics(mart_rows(metric_groups(payments, rates)), "new")
    is_unchanged = (F.col("old_total") == F.col("new_total")) & (
        F.col("old_count") == F.col("new_count")
    )
    drift_status = (
        F.when(F.isnull("old_count"), "missing")
        .when(F.isnull("new_count"), "surplus")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return old.join(new, join_keys, "full").select(
        *join_keys,
        "old_total",
        "new_total",
        "old_count",
        "new_count",
        drift_status.alias("verdict"),
    )


def compute_late_chargeback_impact(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute end-of-day totals and the portion charged back later, per day and currency."""
    chargebacks = transactions.filter(has_status(CHARGEBACK))
    first_chargebacks = chargebacks.groupBy("operation_id").agg(
        F.min(F.to_date("transaction_dt")).alias("cancelled_on"),
        F.bool_or(F.isnull("transaction_dt")).alias("undated"),
    )
    eligible_rows = transactions.filter(
        is_mart_eligible() & all_not_null("transaction_dt", "currency_code")
    )
    is_charged_back = all_not_null("undated")
    is_late_chargeback = ~F.col("undated") & (F.col("cancelled_on") > F.col("day"))
    per_operation = (
        lookup_join(
            eligible_rows.select("*", day()), first_chargebacks, ["operation_id"]
        )
        .filter(~is_charged_back | is_late_chargeback)
        .groupBy(*DAY_AND_CURRENCY, "operation_id", is_charged_back.alias("withdrawn"))
        .agg(total("amount").alias("amount"))
    )
    totals = per_operation.groupBy(DAY_AND_CURRENCY).agg(
        F.count("*").alias("operations_at_close"),
        F.count_if("withdrawn").alias("operations_withdrawn"),
        F.sum("amount").alias("amount_at_close"),
        F.sum(F.when(F.col("withdrawn"), F.col("amount"))).alias("amount_withdrawn"),
    )
    amount_cols = ("amount_at_close", "amount_withdrawn")
    usd_amounts = {name: convert_amount(or_zero(name), "rate") for name in amount_cols}
    return with_summed_rate(totals, rates).withColumns(usd_amounts).drop("rate")


def build_exclusion_funnel(transactions: DataFrame) -> DataFrame:
    """Aggregate all staged rows by the first mart rule that excludes them, if any."""
    pre_join_outcome = (
        F.when(~holds(has_status(DONE)), "not_done")
        .when(~holds(between_real_accounts()), "test_account")
        .when(~holds(has_type(*MART_TYPES)), "other_type")
    )
    post_join_outcome = (
        F.when(F.col("charged_back"), "charged_back")
        .when(~all_not_null("transaction_dt", "currency_code"), "incomplete")
        .otherwise("counted")
    )
    # Most rows fail a row-level rule, so they can skip the chargeback join.
    excluded = transactions.withColumn("outcome", pre_join_outcome).filter(
        all_not_null("outcome")
    )
    eligible = with_charged_back(transactions.filter(is_mart_eligible()), transactions)
    classified = excluded.unionByName(
        eligible.withColumn("outcome", post_join_outcome).drop("charged_back")
    )
    return classified.groupBy(day(), "currency_code", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("operation_id").alias("operations"),
        total("amount").alias("amount_sum"),
    )


def check_rate_coverage(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Check whether each day and currency with settled rows has exactly one valid USD rate."""
    grouped_payments = settled_with_day_and_currency(transactions).groupBy(
        DAY_AND_CURRENCY
    )
    totals = grouped_payments.agg(
        F.count("*").alias("settled_rows"), or_zero(total("amount")).alias("net_amount")
    )
    grouped_quotes = dollar_quotes(rates).groupBy(DAY_AND_CURRENCY)
    rate_stats = grouped_quotes.agg(
        F.count("*").alias("rate_rows"), F.max("rate").alias("rate")
    )
    coverage = totals.join(rate_stats, DAY_AND_CURRENCY, "left").fillna(
        {"rate_rows": 0}
    )
    coverage_status = (
        F.when(F.col("rate_rows") > 1, "several")
        .when(
            (F.col("rate_rows") == 0) & (F.col("currency_code") == USD_CODE), "dollar"
        )
        .when(F.col("rate_rows") == 0, "missing")
        .when(F.col("rate") > 0, "ok")
        .otherwise("unusable")
    )
    return coverage.withColumn("verdict", coverage_status).drop("rate")


def detect_rate_jumps(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Detect outlier USD rates and compute their impact on converted amounts.

    Each update is evaluated as the mart applies it: 0 as 0, and null as 1. `usual_rate` is the lower
    median of the currency's positive rates within three days either way; a rate of 0 is reported
    even without a median. `usd_at_stake` is the value of the day's settled `net_amount` at the
    outlier rate minus its value at the median rate.
    """
    centered_window = (
        Window.partitionBy("currency_code")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-3, 3)
    )
    positive_rates = F.collect_list(F.when(F.col("rate") > 0, F.col("rate"))).over(
        centered_window
    )
    median_expr = "get(week, int((size(week) - 1) / 2)) AS usual_rate"
    rate = rate_or_par("rate")
    median_rate = F.col("usual_rate")
    jumps = (
        dollar_quotes(rates)
        .withColumn("week", F.sort_array(positive_rates))
        .selectExpr(*DAY_AND_CURRENCY, "rate_dt", "rate", median_expr)
        .filter(
            (rate <= 0)
            | (rate > median_rate * JUMP_FACTOR)
            | (median_rate > rate * JUMP_FACTOR)
        )
    )
    grouped_payments = settled_with_day_and_currency(transactions).groupBy(
        DAY_AND_CURRENCY
    )
    totals = grouped_payments.agg(total("amount").alias("net_amount"))
    return (
        jumps.join(totals, DAY_AND_CURRENCY, "left")
        .withColumn("net_amount", or_zero("net_amount"))
        .withColumn("usd_at_stake", convert_amount("net_amount", rate - median_rate))
    )


def check_cross_rates(rates: DataFrame) -> DataFrame:
    """Compare each currency pair's closing rate with the cross rate implied by its USD rates."""
    quotes = closing_quotes(rates)
    usd_quotes = quotes.filter(F.col("currency_code_with") == USD_CODE)

    def join_usd_rate(pairs: DataFrame, code_col: str, rate_col: str) -> DataFrame:
        usd_rates = usd_quotes.selectExpr(
            "day", f"currency_code AS {code_col}", f"rate AS {rate_col}"
        )
        rate = F.when(F.col(code_col) == USD_CODE, par_rate()).otherwise(
            F.col(rate_col)
        )
        return (
            pairs.join(usd_rates, ["day", code_col], "left")
            .withColumn(rate_col, rate)
            .filter(all_not_null(rate_col))
        )

    enriched = join_usd_rate(quotes, "currency_code", "priced")
    enriched = join_usd_rate(enriched, "currency_code_with", "unit")
    # Cross-multiply instead of dividing, so the decimal comparison is exact at the threshold.
    abs_error = F.abs(F.col("rate") * F.col("unit") - F.col("priced"))
    return enriched.select(
        *quotes.columns,
        safe_divide("priced", "unit").alias("implied_rate"),
        (abs_error * 100 > F.col("priced") * TOLERANCE_PERCENT).alias("suspect"),
    )
