"""Exact arithmetic on amounts in minor units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import to_column

# Decimal types for absolute amounts and for currency-converted amounts or sums.
EXACT_AMOUNT_TYPE = "decimal(19,0)"
CONVERTED_AMOUNT_TYPE = "decimal(38,3)"


def to_exact_amount(amount: Column | str) -> Column:
    """Widen a 64-bit amount to decimal so that `sum` and `abs` cannot overflow."""
    return to_column(amount).cast("decimal(28,0)")


def abs_amount(amount: Column | str) -> Column:
    return F.abs(to_exact_amount(amount))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(to_exact_amount(amount))


def or_zero(col: Column | str) -> Column:
    return F.coalesce(to_column(col), F.lit(0))


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    return (to_column(amount) * to_column(rate)).cast(CONVERTED_AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
