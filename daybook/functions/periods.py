"""Reporting periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import null

GRAINS = ("week", "month", "all")


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its week (Monday) or month; null for the `all` grain."""
    return null("date") if grain == "all" else F.trunc(day, grain)


def reporting_cells(day: Column, currency: Column, grains: Sequence[str]) -> Column:
    """Build a row's grouping keys at each grain: its currency, and null for the overall rollup."""
    grouping_keys = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(day, grain).alias("period_start"),
            currency_code.alias("currency_code"),
        )
        for grain in grains
        for currency_code in (currency, null("bigint"))
    ]
    return F.array(*grouping_keys)
