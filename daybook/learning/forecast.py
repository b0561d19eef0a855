"""Daily operation volume forecasts. A day far below its forecast indicates an incomplete load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.payments import day, has_status
from daybook.functions.times import date_array, date_literal
from daybook.model import DONE
from daybook.operators.rates import DAY_AND_CURRENCY
from daybook.sources.scratch import materialize

# Growth is estimated from pairs of the same weekday, up to this many weeks apart.
_GROWTH_WEEKS = 4
# Trend damping: cumulative growth is capped at this many days' worth, regardless of the horizon.
_GROWTH_DAYS = 90
# A weekday with less total weight than this is treated as unseen. The latest day has weight 1.
_MIN_EVIDENCE = 0.01


def daily_volumes(transactions: DataFrame) -> DataFrame:
    """Count distinct completed operations per day and currency, as `actual`."""
    completed = transactions.filter(
        has_status(DONE)
        & all_not_null("operation_id", "currency_code", "transaction_dt")
    )
    operation_count = F.count_distinct("operation_id").alias("actual")
    return completed.groupBy(day(), "currency_code").agg(operation_count)


def forecast_volumes(
    transactions: DataFrame, first_day: date, horizon: int = 7, half_life: float = 21
) -> DataFrame:
    """Return the `forecast` and `actual` volume for each known currency and day in the horizon.

    Uses all days before `first_day`, with weights that halve every `half_life` days. The total
    across currencies is forecast from the weekday level and weekly growth, then allocated by
    currency share, because the daily counts of a low-volume currency are mostly noise.
    """
    volumes = materialize(daily_volumes(transactions))
    history = volumes.withColumn(
        "age", F.datediff(date_literal(first_day), "day")
    ).filter("age > 0")
    totals = dict(sorted(history.groupBy("age").sum("actual").collect()))
    min_age = min(totals, default=0)
    weighted_total = sum(
        total * 0.5 ** ((age - min_age) / half_life) for age, total in totals.items()
    )
    share = F.sum(
        F.col("actual") * F.pow(0.5, (F.col("age") - min_age) / half_life)
    ) / (weighted_total or 1)
    predicted_totals = (
        _forecast_totals(totals, horizon, half_life) if totals else [0.0] * horizon
    )
    forecast_days = date_array(
        first_day + timedelta(days=offset) for offset in range(horizon)
    )
    return (
        history.groupBy("currency_code")
        .agg(share.alias("share"))
        .select("*", F.posexplode(forecast_days).alias("offset", "day"))
        .join(volumes, DAY_AND_CURRENCY, "left")
        .withColumn(
            "forecast", F.col("share") * F.get(F.lit(predicted_totals), "offset")
        )
        .select(
            "currency_code", "day", F.zeroifnull("actual").alias("actual"), "forecast"
        )
    )


def _forecast_totals(
    totals: Mapping[int, int], horizon: int, half_life: float
) -> list[float]:
    """Forecast daily totals from historical totals keyed by age in days.

    Level and growth are weighted medians, so they are robust to a one-off sale or outage. Missing
    days are zero-filled in gaps shorter than a week; longer gaps are ignored as uninformative.
    """
    short_gaps = (
        range(newer, older) for newer, older in pairwise(totals) if older - newer <= 7
    )
    filled_totals = {age: 0 for gap in short_gaps for age in gap} | dict(totals)
    ages = np.array(list(filled_totals))
    volumes = np.array(list(filled_totals.values()))
    weights = 0.5 ** ((ages - ages.min()) / half_life)
    slopes = [
        (np.log(totals[age] / totals[age + lag]) / lag, weight)
        for age, weight in zip(filled_totals, weights)
        for lag in range(7, 7 * _GROWTH_WEEKS + 1, 7)
        if age in totals and age + lag in totals
    ]
    growth_rate = _weighted_median(*np.reshape(slopes, (-1, 2)).T, otherwise=0)

    def damped_trend(age: np.ndarray | int) -> np.ndarray:
        return np.exp(
            growth_rate * _GROWTH_DAYS * np.tanh((ages.min() - age) / _GROWTH_DAYS)
        )

    levels = volumes / damped_trend(ages)
    baseline = _weighted_median(levels, weights, otherwise=0)
    return [
        float(
            _weighted_median(levels, weights * ((ages + step) % 7 == 0), baseline)
            * damped_trend(-step)
        )
        for step in range(horizon)
    ]


def _weighted_median(
    values: np.ndarray, weights: np.ndarray, otherwise: float
) -> float:
    if weights.sum() < _MIN_EVIDENCE:
        return otherwise
    order = np.argsort(values)
    order = order[weights[order] > 0]
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    return np.interp(weights.sum() / 2, midpoints, values[order])
