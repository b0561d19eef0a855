"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.money import EXACT_AMOUNT_TYPE, abs_amount
from daybook.functions.payments import is_real_payment
from daybook.functions.periods import reporting_cells
from daybook.model import TableSpec
from daybook.operators.rates import DAY_AND_CURRENCY
from daybook.operators.settlement import settled_with_day_and_currency

# 2^14 HLL registers: at most 16 kB, with a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# KLL sketch size; bounds the rank error of a quantile at about 0.1% of the rows.
_QUANTILE_PRECISION = 3000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Enough top-k counters to keep the count error below 0.05% of all rows.
_MAX_COUNTERS = 6000
# Top-k sketches are pre-aggregated into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

PAYER_SKETCHES = TableSpec(
    name="payer_sketches",
    types={"paid_on": "date", "currency_code": "bigint", "payers": "binary"},
    time_column="paid_on",
    key=("paid_on", "currency_code"),
    sort_by=("currency_code",),
    small_days=True,
)


def _build_distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing first because HLL ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(col_name), _DISTINCT_PRECISION)


def estimate_daily_counts(transactions: DataFrame) -> DataFrame:
    """Estimate the mart's distinct operation and payer counts per day and currency."""

    def estimate_distinct(col_name: str) -> Column:
        return F.least(
            F.hll_sketch_estimate(_build_distinct_sketch(col_name)), F.count("*")
        )

    grouped = settled_with_day_and_currency(transactions).groupBy(DAY_AND_CURRENCY)
    return grouped.agg(
        F.count("*").alias("settled_rows"),
        estimate_distinct("operation_id").alias("approx_operations"),
        estimate_distinct("account_number_from").alias("approx_payers"),
    )


def payer_sketches(payments: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of payers per day and currency from settled payments."""
    valid_payments = payments.filter(all_not_null(*DAY_AND_CURRENCY))
    grouped = valid_payments.groupBy(F.col("day").alias("paid_on"), "currency_code")
    return grouped.agg(_build_distinct_sketch("account_number_from").alias("payers"))


def estimate_payers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct payers per week and month, by currency and overall."""
    rollup_keys = reporting_cells(
        F.col("paid_on"), F.col("currency_code"), ("week", "month")
    )
    daily_sketches = (
        sketches.select("paid_on", "payers", F.inline(rollup_keys))
        .groupBy("grain", "period_start", "currency_code", "paid_on")
        .agg(F.hll_union_agg("payers").alias("payers"))
    )
    return daily_sketches.groupBy("grain", "period_start", "currency_code").agg(
        F.count("*").alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("approx_payers"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate absolute amount quantiles per currency and type; each is an observed value."""
    group_cols = ("currency_code", "transaction_type")
    amount = F.col("amount")
    # Sketch negated absolute values, because abs() of the minimum bigint overflows 64 bits.
    neg_abs_amount = F.when(amount > 0, -amount).otherwise(amount)
    sketches = (
        transactions.filter(is_real_payment() & all_not_null(*group_cols, "amount"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.min(neg_abs_amount).alias("max_size"),
            F.kll_sketch_agg_bigint(neg_abs_amount, _QUANTILE_PRECISION).alias(
                "sketch"
            ),
        )
    )
    negated_stats = {
        "max_size": F.col("max_size"),
        **{
            name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(1 - quantile))
            for name, quantile in _QUANTILES.items()
        },
    }
    abs_stats = (
        abs_amount(stat).cast(EXACT_AMOUNT_TYPE).alias(name)
        for name, stat in negated_stats.items()
    )
    return sketches.select(*group_cols, "row_count", *abs_stats)


def find_heavy_hitter_accounts(transactions: DataFrame) -> DataFrame:
    """Find accounts with at least 0.5% of all rows as payer or payee; exclude any under 0.25%."""
    parties = transactions.selectExpr(
        "account_number_from AS payer", "account_number_to AS payee"
    )
    account_roles = parties.unpivot([], None, "role", "account").filter(
        all_not_null("account")
    )
    partial_sketches = (
        account_roles.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("role", "part")
        .agg(
            F.count("*").alias("role_rows"),
            F.expr(f"approx_top_k_accumulate(account, {_MAX_COUNTERS})").alias(
                "counters"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("role").agg(
        F.sum("role_rows").alias("role_rows"),
        F.expr(f"approx_top_k_combine(counters, {_MAX_COUNTERS})").alias("counters"),
    )
    account_counts = merged_sketches.selectExpr(
        "role",
        "role_rows",
        f"inline(approx_top_k_estimate(counters, {_MAX_COUNTERS})) AS (account, approx_rows)",
    )
    # The threshold is midway between 0.25% and 0.5%, so sketch error cannot violate either bound.
    heavy_hitters = account_counts.filter(
        F.col("approx_rows") >= 0.00375 * F.col("role_rows")
    )
    return heavy_hitters.select("role", "account", "role_rows", "approx_rows")
