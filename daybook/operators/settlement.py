"""Filters for settled payments: completed, between real accounts, and never charged back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.payments import is_mart_eligible, day, has_status
from daybook.model import CHARGEBACK, MART_TYPES
from daybook.operators.joins import lookup_join


def charged_back_operations(transactions: DataFrame) -> DataFrame:
    """Return distinct charged-back operation IDs. No broadcast hint, as they grow with the data."""
    return transactions.filter(has_status(CHARGEBACK)).select("operation_id").distinct()


def with_charged_back(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add `charged_back`: whether the row's operation has a chargeback anywhere in `history`."""
    chargebacks = charged_back_operations(history).withColumn(
        "charged_back", F.lit(True)
    )
    joined = lookup_join(rows, chargebacks, ["operation_id"])
    return joined.withColumn("charged_back", all_not_null("charged_back"))


def never_charged_back(rows: DataFrame, history: DataFrame) -> DataFrame:
    return lookup_join(
        rows, charged_back_operations(history), ["operation_id"], "left_anti"
    )


def settled_payments(
    transactions: DataFrame,
    history: DataFrame | None = None,
    transaction_types: Sequence[str] = MART_TYPES,
) -> DataFrame:
    """Return mart-eligible payments that were never charged back, adding a `day` column.

    A chargeback cancels its operation regardless of when it arrives. If `transactions` covers only
    some days, `history` must cover all days.
    """
    history = transactions if history is None else history
    eligible_payments = transactions.filter(is_mart_eligible(transaction_types))
    return never_charged_back(eligible_payments, history).select("*", day())


def settled_with_day_and_currency(transactions: DataFrame) -> DataFrame:
    """Return settled payments with a non-null timestamp and currency."""
    return settled_payments(
        transactions.filter(all_not_null("transaction_dt", "currency_code")),
        transactions,
    )
