"""Account-level reports on payers and payees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.money import (
    CONVERTED_AMOUNT_TYPE,
    abs_amount,
    safe_divide,
    total,
)
from daybook.functions.payments import day, has_status, is_real_payment
from daybook.functions.periods import period_start
from daybook.functions.times import parse_collected_days, collect_days, date_array
from daybook.model import DONE
from daybook.operators.rates import (
    DAY_AND_CURRENCY,
    latest_daily_rates,
    join_daily_rates,
)
from daybook.operators.settlement import (
    never_charged_back,
    settled_payments,
    settled_with_day_and_currency,
    with_charged_back,
)
from daybook.sources.scratch import materialize_with_metrics

TRAILING_DAYS = (1, 7, 28)


def active_payers(
    transactions: DataFrame, window_sizes: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """Count distinct payers in each trailing window, plus `new_payers`, per day and currency.

    A payer counts from each active day until the window expires or their next active day. A running
    sum of these +/- deltas gives exact counts without exploding rows into every overlapping window.
    """
    daily_activity = (
        settled_with_day_and_currency(transactions)
        .select(*DAY_AND_CURRENCY, "account_number_from")
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar day.
    payer_window = Window.partitionBy("account_number_from", "currency_code").orderBy(
        "day"
    )
    running_window = Window.partitionBy("currency_code").orderBy("day")
    gap_days = F.least(
        F.datediff(F.lead("day").over(payer_window), "day"), F.lit(max(window_sizes))
    )
    payers_by_gap = (
        daily_activity.withColumns(
            {"pause": gap_days, "is_new": F.lag("day").over(payer_window).isNull()}
        )
        .groupBy(*DAY_AND_CURRENCY, "pause")
        .agg(F.count("*").alias("payers"), F.count_if("is_new").alias("new_payers"))
    )
    expiry_offsets = {
        f"payers_{size}d": F.least("pause", F.lit(size)) for size in window_sizes
    }
    offsets = F.array_distinct(F.array(F.lit(0), *expiry_offsets.values()))
    boundaries = payers_by_gap.withColumn("after", F.explode(offsets))
    is_start = F.col("after") == 0
    payers = F.col("payers")
    deltas = boundaries.groupBy(
        F.date_add("day", "after").alias("day"), "currency_code"
    ).agg(
        *(
            F.sum(F.when(is_start, payers).when(F.col("after") == days, -payers)).alias(
                name
            )
            for name, days in expiry_offsets.items()
        ),
        F.sum(F.when(is_start, F.col("new_payers"))).alias("new_payers"),
    )
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in expiry_offsets}
    )
    return running_totals.filter(all_not_null("new_payers"))


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly payer retention, with cohorts defined by the week of first payment.

    Weeks are identified by their Monday. Weeks with no payments from any cohort are omitted.
    """
    payments = settled_payments(
        transactions.filter(all_not_null("transaction_dt")), transactions
    )
    week = period_start(F.col("day"), "week").alias("active_week")
    weekly_activity = payments.select("account_number_from", week).distinct()
    # Each partition has at most one row per calendar week, even for high-volume payers.
    first_week = F.min("active_week").over(Window.partitionBy("account_number_from"))
    cohort_activity = weekly_activity.withColumn("cohort_week", first_week).groupBy(
        "cohort_week", "active_week"
    )
    cohort_activity, metrics = materialize_with_metrics(
        cohort_activity.count(), weeks=collect_days("active_week")
    )
    cohorts = cohort_activity.filter("active_week = cohort_week").selectExpr(
        "cohort_week", "count AS size"
    )
    return (
        cohorts.withColumn(
            "active_week", F.explode(date_array(parse_collected_days(metrics["weeks"])))
        )
        .filter("active_week >= cohort_week")
        .join(cohort_activity, ["cohort_week", "active_week"], "left")
        .selectExpr(
            "cohort_week",
            "active_week",
            "datediff(active_week, cohort_week) div 7 AS weeks_since",
            "size AS cohort_size",
            "zeroifnull(count) AS active_payers",
            "zeroifnull(count) / size AS retention",
        )
    )


def rank_top_payers(
    transactions: DataFrame, rates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top payers by absolute USD volume, with their share of the daily total."""
    payments = settled_with_day_and_currency(transactions).filter(
        all_not_null("amount")
    )
    per_operation = (
        join_daily_rates(payments, latest_daily_rates(rates))
        .groupBy("day", "account_number_from", "operation_id")
        .agg(
            F.sum(abs_amount("amount") * F.col("rate"))
            .cast(CONVERTED_AMOUNT_TYPE)
            .alias("volume")
        )
    )
    per_payer = per_operation.groupBy("day", "account_number_from").agg(
        F.sum("volume").alias("volume_usd"), F.count("*").alias("operations")
    )
    per_day = per_operation.groupBy("day").agg(F.sum("volume").alias("day_volume"))
    # Filtering directly on the rank lets each task shuffle only its local top N rows per day.
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("volume_usd"), "account_number_from"
    )
    ranked_payers = per_payer.withColumn("place", F.row_number().over(rank_window))
    return (
        ranked_payers.filter(F.col("place") <= top_n)
        .join(per_day, "day")
        .select(
            "day",
            F.col("place").cast("bigint"),
            "account_number_from",
            "volume_usd",
            "operations",
            safe_divide("volume_usd", "day_volume").alias("share"),
        )
    )


def compute_daily_positions(transactions: DataFrame) -> DataFrame:
    """Compute each account's net flow and running `position` per day and currency.

    Incoming transactions are attributed to the payee and outgoing transactions to the payer.
    """
    transaction_type = F.col("transaction_type")
    account = F.when(
        transaction_type.endswith("_incoming"), F.col("account_number_to")
    ).when(transaction_type.endswith("_outgoing"), F.col("account_number_from"))
    flows = (
        transactions.filter(
            has_status(DONE) & all_not_null("transaction_dt", "currency_code", "amount")
        )
        .withColumn("account", account)
        .filter(F.col("account") > 0)
        .transform(never_charged_back, transactions)
        .groupBy("account", "currency_code", day())
        .agg(F.count("*").alias("row_count"), total("amount").alias("net_amount"))
    )
    # Each partition has at most one row per calendar day, even for high-volume accounts.
    running_window = Window.partitionBy("account", "currency_code").orderBy("day")
    return flows.withColumn("position", F.sum("net_amount").over(running_window))


def compute_payee_chargeback_rates(transactions: DataFrame) -> DataFrame:
    """Compute the share of done operations that were charged back, per month and payee."""
    payments = transactions.filter(is_real_payment() & all_not_null("transaction_dt"))
    month = F.trunc(F.to_date("transaction_dt"), "month").alias("month")
    counts = (
        with_charged_back(payments, transactions)
        .groupBy(month, "account_number_to")
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.count_distinct("account_number_from").alias("payers"),
            F.expr(
                "count(DISTINCT operation_id) FILTER (WHERE charged_back) AS charged_back"
            ),
        )
    )
    return counts.withColumn(
        "chargeback_rate", safe_divide("charged_back", "operations")
    )
