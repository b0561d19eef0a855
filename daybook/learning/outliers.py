"""Detect operations that are outliers relative to their payer's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import any_of, all_not_null
from daybook.learning.examples import get_done_operations

# Minimum number of other operations with the same payer and currency needed to score an amount.
MIN_HISTORY = 5
# An amount is large if it is at least this many standard deviations above their mean (log scale).
LARGE_SCORE_THRESHOLD = 3.0
# A currency or country is rare if it accounts for at most this share of the payer's other operations.
RARE_SHARE_THRESHOLD = 0.02
# A value used at least this often is never rare, however small its share for a high-volume payer.
HABIT_OPERATIONS = 4

# Keeps a payer who always sends the same amount from being flagged for a slightly larger one.
_MIN_STDDEV = 0.5
_PAYER = "account_number_from"
_CONTEXT_COLUMNS = (_PAYER, "currency_code", "country")


def unusual_operations(transactions: DataFrame) -> DataFrame:
    """Return completed operations with a large amount, or rare currency or country, for their payer.

    Statistics are leave-one-out, so an outlier cannot mask itself by inflating its own baseline.
    `reasons` lists the triggered flags; review rows with the highest `surprise` first.
    """
    operations = get_done_operations(transactions, *_CONTEXT_COLUMNS).withColumn(
        "setting", F.struct(*_CONTEXT_COLUMNS)
    )
    mean_log_size, size_score = _leave_one_out_size_stats()
    scored = operations.join(_build_payer_profiles(operations), "setting").select(
        "operation_id",
        "done_dt",
        *_CONTEXT_COLUMNS,
        "amount",
        F.round(F.exp(mean_log_size)).alias("usual_size"),
        size_score.alias("size_score"),
        _leave_one_out_share("currency_code").alias("currency_share"),
        _leave_one_out_share("country").alias("country_share"),
    )
    z_score, currency_share, country_share = map(
        F.col, ("size_score", "currency_share", "country_share")
    )
    flags = {
        "large_amount": z_score >= LARGE_SCORE_THRESHOLD,
        "rare_currency": currency_share <= RARE_SHARE_THRESHOLD,
        "rare_country": country_share <= RARE_SHARE_THRESHOLD,
    }
    # Each term is a negative log-likelihood, so they can be summed.
    nll_terms = z_score * z_score / 2, -F.log(currency_share), -F.log(country_share)
    return scored.filter(any_of(flags.values())).withColumns(
        {
            "reasons": F.concat_ws(
                ",", *(F.when(flag, name) for name, flag in flags.items())
            ),
            "surprise": sum(
                F.when(*case).otherwise(0) for case in zip(flags.values(), nll_terms)
            ),
        }
    )


def _build_payer_profiles(operations: DataFrame) -> DataFrame:
    """Compute the payer aggregates needed to score each `setting` key (payer, currency, country)."""
    context_stats = operations.groupBy("setting").agg(
        F.count("*").alias("operations"),
        F.count("log_size").alias("sizes"),
        F.sum("log_size").alias("sum"),
        F.sum(F.col("log_size") * F.col("log_size")).alias("squares"),
    )
    # Window partitions hold one row per currency and country, so high-volume payers cause no skew.
    payer_window, currency_window, country_window = (
        Window.partitionBy(*(f"setting.{name}" for name in partition_cols))
        for partition_cols in ([_PAYER], [_PAYER, "currency_code"], [_PAYER, "country"])
    )
    return context_stats.select(
        "setting",
        F.sum("operations").over(payer_window).alias("operations"),
        F.sum("operations").over(currency_window).alias("same_currency_code"),
        F.sum("operations").over(country_window).alias("same_country"),
        *(
            F.sum(name).over(currency_window).alias(name)
            for name in ("sizes", "sum", "squares")
        ),
    )


def _leave_one_out_size_stats() -> tuple[Column, Column]:
    """Return the mean `log_size` of the other operations and this operation's z-score."""
    log_size = F.col("log_size")
    num_others = F.when(F.col("sizes") > MIN_HISTORY, F.col("sizes") - 1)
    mean = (F.col("sum") - log_size).cast("double") / num_others
    variance = (
        (F.col("squares") - log_size * log_size).cast("double")
        - num_others * mean * mean
    ) / (num_others - 1)
    stddev = F.sqrt(F.greatest(variance * (1 + 1 / num_others), F.lit(_MIN_STDDEV**2)))
    return mean, (log_size - mean) / stddev


def _leave_one_out_share(col_name: str) -> Column:
    """Return the value's smoothed share of the payer's operations, or null if it is frequently used.

    A pseudocount of 0.5 makes a first occurrence rare only when the payer has a long history.
    """
    occurrences = F.col(f"same_{col_name}")
    return F.when(
        all_not_null(col_name) & (occurrences < HABIT_OPERATIONS),
        (occurrences - 0.5) / F.col("operations"),
    )
