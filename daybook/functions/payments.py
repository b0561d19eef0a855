"""Row-level business rules for transactions. All string comparisons are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.model import DONE, MART_TYPES, TRANSFER_TYPES


def day() -> Column:
    return F.to_date("transaction_dt").alias("day")


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def has_type(*types: str) -> Column:
    return F.col("transaction_type").isin(*types)


def between_real_accounts() -> Column:
    """True where both account numbers are positive; 0 and below are test accounts."""
    return F.expr("account_number_from > 0 AND account_number_to > 0")


def is_real_payment() -> Column:
    """True for completed transactions between two non-test accounts."""
    return has_status(DONE) & between_real_accounts()


def is_mart_eligible(types: Sequence[str] = MART_TYPES) -> Column:
    """True for rows that qualify for the mart, before excluding charged-back operations."""
    return is_real_payment() & has_type(*types)


def is_transfer() -> Column:
    return is_real_payment() & has_type(*TRANSFER_TYPES)
