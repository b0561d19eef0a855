"""Match related payments by sort order, avoiding pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.money import EXACT_AMOUNT_TYPE, abs_amount
from daybook.functions.payments import day, has_status, has_type, is_real_payment
from daybook.functions.times import seconds
from daybook.model import DONE, TRANSFER_TYPES
from daybook.operators.groups import GroupedRows

_MATCH_KEY = ("account_number_from", "account_number_to", "currency_code")
_SORT_COLUMNS = ("transaction_dt", "operation_id")


def match_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Pair the n-th outgoing leg with the n-th incoming leg in each group of matching transfers.

    Transfers match on day, type family, accounts, currency and absolute amount. Unmatched legs are
    retained, with null for the other leg's id.
    """
    transaction_type = F.col("transaction_type")
    has_required_fields = all_not_null(*_MATCH_KEY, "amount", "transaction_dt")
    legs = transactions.filter(
        has_status(DONE) & has_type(*TRANSFER_TYPES) & has_required_fields
    ).select(
        day(),
        F.substring_index(transaction_type, "_", 1).alias("family"),
        *_MATCH_KEY,
        abs_amount("amount").cast(EXACT_AMOUNT_TYPE).alias("abs_amount"),
        transaction_type.endswith("outgoing").alias("outgoing"),
        *_SORT_COLUMNS,
    )
    match_cols = ("day", "family", *_MATCH_KEY, "abs_amount")
    grouped_legs = GroupedRows.of(
        legs, *_MATCH_KEY, "abs_amount", "day", "family", "outgoing"
    )
    pairs = grouped_legs.in_order(*_SORT_COLUMNS).rows.groupBy(
        *match_cols, F.col("place").alias("pair_no")
    )
    return pairs.agg(
        F.max(F.when(F.col("outgoing"), F.col("operation_id"))).alias("outgoing_id"),
        F.max(F.when(~F.col("outgoing"), F.col("operation_id"))).alias("incoming_id"),
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Find completed payments that duplicate the preceding one under a different operation id."""
    match_cols = (*_MATCH_KEY, "transaction_type", "amount")
    is_valid = (
        is_real_payment()
        & (F.col("amount") != 0)
        & all_not_null(*match_cols, "transaction_dt")
    )
    payments = transactions.filter(is_valid).select(*match_cols, *_SORT_COLUMNS)
    lagged = (
        GroupedRows.of(payments, *match_cols)
        .in_order(*_SORT_COLUMNS)
        .with_previous(
            previous_id=F.col("operation_id"), previous_dt=F.col("transaction_dt")
        )
    )
    is_within_interval = F.col("transaction_dt") - F.col("previous_dt") <= seconds(
        within_seconds
    )
    return lagged.rows.filter(
        is_within_interval & (F.col("previous_id") != F.col("operation_id"))
    ).select(
        "operation_id",
        "transaction_dt",
        "account_number_from",
        "amount",
        "previous_id",
        "previous_dt",
    )
