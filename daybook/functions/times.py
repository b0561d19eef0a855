"""Helpers for dates and timezone-naive timestamps.

Stored timestamps have no time zone. Spark's `date_trunc` and `unix_*` functions would apply the
session time zone and shift values in a DST gap, so this module uses interval arithmetic instead.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import to_column

DAY_SECONDS = 24 * 60 * 60

# Sentinel partition for rows with a null or out-of-range timestamp.
UNDATED = date(1900, 1, 1)

# Precedes every stored timestamp, so truncating an offset from it always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = date(1970, 1, 1)


def get_target_day(logical_date: date) -> date:
    """Return the day a run processes, which is the day before its logical date."""
    return logical_date - timedelta(days=1)


def get_target_days(first_logical_date: date, last_logical_date: date) -> list[date]:
    """Return the target days for an inclusive range of logical dates."""
    num_days = (last_logical_date - first_logical_date).days + 1
    if num_days < 1:
        raise ValueError(f"{last_logical_date} lies before {first_logical_date}")
    return [
        get_target_day(first_logical_date) + timedelta(days=offset)
        for offset in range(num_days)
    ]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each day to include the `before` preceding and `after` following days."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def date_array(days: Iterable[date]) -> Column:
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"array({literals})").cast("array<date>")


def on_days(timestamp_col: str, days: Collection[date]) -> Column:
    """True where the timestamp falls on one of the days. Uses a range for predicate pushdown."""
    if not days:
        return F.lit(False)
    first_day, last_day = min(days), max(days)
    in_range = F.expr(
        f"{timestamp_col} >= DATE '{first_day}' AND {timestamp_col} < DATE '{last_day}' + 1"
    )
    if len(set(days)) == (last_day - first_day).days + 1:
        return in_range
    return in_range & is_in_days(F.to_date(timestamp_col), days)


def is_in_days(day_col: Column, days: Iterable[date]) -> Column:
    return day_col.isin([date_literal(day) for day in days])


def at_midnight(timestamp_col: str) -> Column:
    return F.expr(f"{timestamp_col} = CAST(date({timestamp_col}) AS timestamp_ntz)")


def partition_day(timestamp_col: str) -> Column:
    """Return the row's partition date, or `UNDATED` if its timestamp is null or out of range."""
    in_range = f"date({timestamp_col}) >= DATE '{date.min}' AND date({timestamp_col}) <= DATE '{date.max}'"
    return F.expr(f"if({in_range}, date({timestamp_col}), DATE '{UNDATED}')")


def collect_days(day_col: Column | str) -> Column:
    """Collect the distinct days for `parse_collected_days`. The date range bounds the result size.

    Days are cast to strings, as dates in observed metrics go through a calendar that skips some days.
    """
    return F.collect_set(day_col).cast("array<string>")


def parse_collected_days(date_strings: Iterable[str]) -> list[date]:
    return sorted(map(date.fromisoformat, date_strings))


def count_days(day_col: Column) -> Column:
    """Count rows per day without a `groupBy`. Read the result with `parse_day_counts`.

    Counts are exact for up to 10,000 days. Beyond that, returns estimates for the most frequent.
    """
    return F.call_function("approx_top_k", F.unix_date(day_col), F.lit(10_000))


def parse_day_counts(day_counts: Iterable[tuple[int | None, int]]) -> dict[date, int]:
    return {
        _EPOCH + timedelta(days=day): count
        for day, count in day_counts
        if day is not None
    }


def seconds(num_seconds: int | float) -> Column:
    return F.expr(f"INTERVAL '{num_seconds}' SECOND")


def slot_number(timestamp_col: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket that contains the timestamp."""
    elapsed = (to_column(timestamp_col) - F.expr(_ORIGIN)).cast("bigint")
    return F.call_function("div", elapsed, F.lit(slot_seconds))


def slot_start(timestamp_col: Column | str, slot_seconds: int) -> Column:
    elapsed = slot_number(timestamp_col, slot_seconds) * slot_seconds
    return F.expr(_ORIGIN) + elapsed.cast("interval second")


def round_to_second(timestamp_col: str) -> Column:
    """Round half-up to whole seconds (staging precision), which may roll over to the next day."""
    elapsed = f"CAST({timestamp_col} - {_ORIGIN} + INTERVAL '0.5' SECOND AS bigint)"
    return F.expr(f"{_ORIGIN} + CAST({elapsed} AS interval second)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")
