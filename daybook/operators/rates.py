"""Exchange rate transformations and three strategies for selecting a payment's conversion rate.

Rate data grows with the number of days and currencies, not with payment volume. Rate joins use no
broadcast hint: Spark broadcasts the rates automatically while their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import to_column, all_not_null
from daybook.model import CURRENCIES, USD_CODE
from daybook.operators.joins import lookup_join

DAY_AND_CURRENCY = ["day", "currency_code"]


def rate_or_par(rate: Column | str) -> Column:
    """Default a null rate to 1, which covers USD itself and any currency without a quote."""
    return F.coalesce(to_column(rate), par_rate())


def par_rate() -> Column:
    return F.lit(1).cast(CURRENCIES.types["currency_with_div"])


def to_quotes(rates: DataFrame) -> DataFrame:
    """Select dated rates as `day`, `currency_code`, `currency_code_with`, `rate_dt` and `rate`."""
    return rates.filter(all_not_null(*CURRENCIES.key)).select(
        F.to_date("date_update").alias("day"),
        "currency_code",
        "currency_code_with",
        F.col("date_update").alias("rate_dt"),
        F.col("currency_with_div").alias("rate"),
    )


def dollar_quotes(rates: DataFrame) -> DataFrame:
    return (
        to_quotes(rates)
        .filter(F.col("currency_code_with") == USD_CODE)
        .drop("currency_code_with")
    )


def latest_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the latest rate for each currency pair and day."""
    pair_columns = ("currency_code", "currency_code_with")
    latest_rates = rates.groupBy(F.to_date("date_update"), *pair_columns).agg(
        F.max("date_update").alias("date_update"),
        F.max_by("currency_with_div", "date_update").alias("currency_with_div"),
    )
    return latest_rates.select(CURRENCIES.columns)


def closing_quotes(rates: DataFrame) -> DataFrame:
    """Return each day's last positive rate for every pair of distinct currencies."""
    is_valid = (F.col("currency_with_div") > 0) & (
        F.col("currency_code") != F.col("currency_code_with")
    )
    return to_quotes(latest_daily_rates(rates.filter(is_valid))).drop("rate_dt")


def join_daily_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each row to every USD rate for its day and currency, adding `rate_dt` and `rate`."""
    joined = df.join(dollar_quotes(rates), DAY_AND_CURRENCY, "left")
    return joined.withColumn("rate", rate_or_par("rate"))


def with_summed_rate(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the summed `rate` per day and currency, so converted totals match `join_daily_rates`.

    The sum of amount * rate over all pairs equals sum(amount) * sum(rate). Payments can therefore
    be pre-aggregated, and only the much smaller totals are joined to the rates.
    """
    joined = totals.join(summed_rates(rates), DAY_AND_CURRENCY, "left")
    return joined.withColumn("rate", rate_or_par("rate"))


def summed_rates(rates: DataFrame) -> DataFrame:
    return (
        dollar_quotes(rates)
        .groupBy(DAY_AND_CURRENCY)
        .agg(F.sum(rate_or_par("rate")).alias("rate"))
    )


def with_rate_as_of(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest positive USD `rate` as of `transaction_dt`, along with its `rate_dt`.

    Each rate is exploded to one row per day of its validity interval, so the as-of lookup becomes
    an equi-join on day and currency. Payments are never sorted or grouped by currency.
    """
    valid_quotes = dollar_quotes(rates).filter(
        (F.col("rate") > 0) & (F.col("currency_code") != USD_CODE)
    )
    currency_window = Window.partitionBy("currency_code").orderBy("rate_dt")
    rate_intervals = valid_quotes.withColumn(
        "until", F.lead("rate_dt").over(currency_window)
    )
    effective_days = F.sequence("day", F.coalesce(F.to_date("until"), "day"))
    daily_rates = rate_intervals.withColumn("rate_day", F.explode(effective_days)).drop(
        "day"
    )
    # A currency's latest rate never expires, so later payments join on the day it was quoted.
    last_quote_days = valid_quotes.groupBy("currency_code").agg(
        F.max("day").alias("last_day")
    )
    payments = lookup_join(df, last_quote_days, ["currency_code"]).alias("row")
    transaction_time = F.col("transaction_dt")
    join_condition = (
        (F.col("row.currency_code") == F.col("quote.currency_code"))
        & (F.least("day", "last_day") == F.col("rate_day"))
        & (transaction_time >= F.col("rate_dt"))
        & (F.col("until").isNull() | (transaction_time < F.col("until")))
    )
    rate = F.when(F.col("row.currency_code") == USD_CODE, par_rate()).otherwise(
        F.col("rate")
    )
    return payments.join(daily_rates.alias("quote"), join_condition, "left").select(
        *(f"row.{name}" for name in df.columns), rate.alias("rate"), "rate_dt"
    )
