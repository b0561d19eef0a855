"""Source data quality checks and source-to-staging reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import empty_as_null, all_not_null
from daybook.functions.money import (
    CONVERTED_AMOUNT_TYPE,
    to_exact_amount,
    or_zero,
    total,
)
from daybook.functions.payments import (
    between_real_accounts,
    is_mart_eligible,
    day,
    has_status,
    has_type,
)
from daybook.model import (
    CHARGEBACK,
    DONE,
    KNOWN_TYPES,
    STATUSES,
    TRANSACTIONS,
    TableSpec,
)
from daybook.operators.cleaning import (
    round_to_staging_precision,
    too_long,
    nullify_empty_strings,
)


def _row_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when a row violates the rule."""
    transaction_type = F.col("transaction_type")
    amount = F.col("amount")
    return {
        "null_operation": empty_as_null("operation_id").isNull(),
        "null_value": ~all_not_null(*TRANSACTIONS.columns_outside(("operation_id",))),
        "too_long": too_long(TRANSACTIONS),
        "unknown_status": ~has_status(*STATUSES),
        "unknown_type": ~has_type(*KNOWN_TYPES),
        "test_account": ~between_real_accounts(),
        "wrong_sign": (transaction_type.endswith("incoming") & (amount < 0))
        | (transaction_type.endswith("outgoing") & (amount > 0)),
    }


def count_rule_violations(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Count `bad_rows` out of `day_rows` per day and violated `rule`. A row may violate several."""
    rules = _row_violation_conditions()
    # Pre-aggregate by currency so that only a few rows are joined to the rates.
    per_currency = transactions.groupBy(day(), "currency_code").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in rules.items()),
    )
    known_currencies = rates.select(
        "currency_code", F.lit(True).alias("quoted")
    ).distinct()
    unknown_currency_rows = F.when(
        all_not_null("currency_code") & F.isnull("quoted"), F.col("row_count")
    )
    per_day = (
        per_currency.join(known_currencies, "currency_code", "left")
        .groupBy("day")
        .agg(
            F.sum("row_count").alias("day_rows"),
            F.sum(unknown_currency_rows).alias("unknown_currency"),
            *(F.sum(name).alias(name) for name in rules),
        )
    )
    per_rule = per_day.unpivot(["day", "day_rows"], None, "rule", "bad_rows")
    return per_rule.filter(F.col("bad_rows") > 0).select(
        "day", "rule", "bad_rows", "day_rows"
    )


def reconcile(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Reconcile the source with staging per day and currency.

    Count the distinct rows found on both sides or only one, and sum the difference in done amounts.
    """
    combined = source.withColumn("is_staged", F.lit(False)).unionByName(
        staged.withColumn("is_staged", F.lit(True))
    )
    normalized = round_to_staging_precision(
        nullify_empty_strings(combined, TRANSACTIONS), TRANSACTIONS
    )
    # 1 for a source-only row, -1 for a staging-only row.
    presence_diff = F.bool_or(~F.col("is_staged")).cast("int") - F.bool_or(
        "is_staged"
    ).cast("int")
    distinct_rows = normalized.groupBy(*TRANSACTIONS.columns).agg(
        presence_diff.alias("surplus")
    )
    amount_diff = F.when(has_status(DONE), to_exact_amount("amount") * F.col("surplus"))
    return distinct_rows.groupBy(day(), "currency_code").agg(
        F.count_if(F.col("surplus") == 0).alias("in_both"),
        F.count_if(F.col("surplus") > 0).alias("only_source"),
        F.count_if(F.col("surplus") < 0).alias("only_staging"),
        or_zero(total(amount_diff)).alias("amount_gap"),
    )


def find_orphaned_operations(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Find staged operations no longer in the source, with one row per affected `mart_day`.

    A mart day is a day with `settled_rows` that have a currency; an operation without any gets one
    row with a null day. `staged_rows`, `first_dt` and `last_dt` cover all of the operation's rows.
    """
    time_col = "transaction_dt"
    source_ids = source.select("operation_id").distinct()
    mart_day = F.when(
        is_mart_eligible() & all_not_null("currency_code"), F.to_date(time_col)
    )
    operation_days = staged.groupBy("operation_id", mart_day.alias("mart_day")).agg(
        F.count("*").alias("staged_rows"),
        F.min(time_col).alias("first_dt"),
        F.max(time_col).alias("last_dt"),
        F.count_if(has_status(CHARGEBACK)).alias("chargebacks"),
    )
    # A window partition has at most one row per day, however many staged rows the operation has.
    operation_window = Window.partitionBy("operation_id")
    is_in_mart = (F.sum("chargebacks").over(operation_window) == 0) & all_not_null(
        "mart_day"
    )
    orphans = operation_days.join(source_ids, "operation_id", "left_anti").select(
        "operation_id",
        F.when(is_in_mart, F.col("mart_day")).alias("mart_day"),
        F.when(is_in_mart, F.col("staged_rows")).otherwise(0).alias("settled_rows"),
        F.sum("staged_rows").over(operation_window).alias("staged_rows"),
        F.min("first_dt").over(operation_window).alias("first_dt"),
        F.max("last_dt").over(operation_window).alias("last_dt"),
    )
    should_report = all_not_null("mart_day") | (
        F.count("mart_day").over(operation_window) == 0
    )
    return (
        orphans.withColumn("shown", should_report)
        .filter("shown")
        .drop("shown")
        .distinct()
    )


def compute_control_totals(df: DataFrame, spec: TableSpec, value_col: str) -> DataFrame:
    """Compute the daily row count and exact sum of `value_col`, for reconciling table copies."""
    daily_totals = df.groupBy(F.to_date(spec.time_column).alias("day")).agg(
        F.count("*").alias("row_count"),
        F.sum(F.col(value_col).cast(CONVERTED_AMOUNT_TYPE)).alias("value_sum"),
    )
    return daily_totals.select(F.lit(spec.name).alias("table_name"), "*")


def summarize_partitions(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics for each `day` partition of a transaction table."""
    return transactions.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("operation_id").alias("operations"),
        total("amount").alias("amount_sum"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
