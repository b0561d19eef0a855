"""Dataset for the business dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import safe_divide


def build_dashboard_feed(mart: DataFrame) -> DataFrame:
    """Return the mart rows plus daily all-currency totals, with shares, ranks and trends.

    A null `currency_from` marks a daily total. Totals have no account metrics: an account may pay
    in several currencies, so distinct account counts are not additive. Trends use date range
    windows, so missing days do not shift the lookback. Growth is week over week, because weekday
    seasonality would dominate a day-over-day change.
    """
    daily_totals = mart.groupBy("date_update").agg(
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
    )
    # The mart has one row per day and currency, so these window partitions are small.
    day_window = Window.partitionBy("date_update")
    shares = mart.withColumns(
        {
            "transactions_share": safe_divide(
                "cnt_transactions", F.sum("cnt_transactions").over(day_window)
            ),
            "amount_rank": F.rank()
            .over(day_window.orderBy(F.desc("amount_total")))
            .cast("bigint"),
        }
    )
    totals = daily_totals.withColumn(
        "transactions_share", safe_divide("cnt_transactions", "cnt_transactions")
    )
    currency_window = Window.partitionBy("currency_from").orderBy(
        F.unix_date("date_update")
    )
    rolling_7d_window = currency_window.rangeBetween(-6, 0)
    week_ago_window = currency_window.rangeBetween(-7, -7)
    cumulative_window = currency_window.rangeBetween(Window.unboundedPreceding, 0)
    week_ago_count = F.max("cnt_transactions").over(week_ago_window)
    return shares.unionByName(totals, allowMissingColumns=True).withColumns(
        {
            "amount_per_transaction": safe_divide("amount_total", "cnt_transactions"),
            "days_in_7d": F.count("*").over(rolling_7d_window),
            "amount_7d": F.sum("amount_total").over(rolling_7d_window),
            "transactions_7d": F.sum("cnt_transactions").over(rolling_7d_window),
            "amount_change_on_week": F.col("amount_total")
            - F.max("amount_total").over(week_ago_window),
            "transactions_growth_on_week": safe_divide(
                "cnt_transactions", week_ago_count
            )
            - 1,
            "amount_to_date": F.sum("amount_total").over(cumulative_window),
        }
    )
