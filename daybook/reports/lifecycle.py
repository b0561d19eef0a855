"""Reports on operation status transitions.

An *event* is a distinct combination of operation, timestamp and known status. An operation's events
are ordered by timestamp and then by `stage`, the index of the status in the lifecycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null, holds
from daybook.functions.payments import day, has_status
from daybook.functions.times import (
    parse_collected_days,
    collect_days,
    date_array,
    seconds_between,
)
from daybook.model import CHARGEBACK, DONE, IN_PROGRESS, QUEUED, STATUSES
from daybook.operators.groups import GroupedRows, exact_percentiles
from daybook.sources.scratch import materialize, materialize_with_metrics

_EVENT_ORDER = ("transaction_dt", "stage")
_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}


def _status_array() -> Column:
    return F.array(*map(F.lit, STATUSES))


def _stage_to_status(stage_col: str) -> Column:
    return F.get(_status_array(), stage_col)


def _select_event_rows(transactions: DataFrame) -> DataFrame:
    """Select event rows without deduplicating them."""
    stage = (
        (F.array_position(_status_array(), F.col("status")) - 1)
        .cast("int")
        .alias("stage")
    )
    valid_rows = transactions.filter(
        has_status(*STATUSES) & all_not_null("operation_id", "transaction_dt")
    )
    return valid_rows.select("operation_id", "transaction_dt", stage)


def _group_distinct_events(transactions: DataFrame) -> GroupedRows:
    by_operation = GroupedRows.of(_select_event_rows(transactions), "operation_id")
    return by_operation.transform(lambda df: df.distinct())


def _summarize_events(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `first_dt`, `events`, latest `status` and `status_dt`, and `last_<status>` per group."""
    last_timestamps = [
        F.max(F.when(F.col("stage") == stage, F.col("transaction_dt"))).alias(
            f"last_{status}"
        )
        for stage, status in enumerate(STATUSES)
    ]
    summary = events.groupBy(*group_cols).agg(
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("status_dt"),
        F.count("*").alias("events"),
        *last_timestamps,
    )
    latest_statuses = [
        F.when(F.col(f"last_{name}") == F.col("status_dt"), name) for name in STATUSES
    ]
    return summary.withColumn("status", F.coalesce(*reversed(latest_statuses)))


def get_current_status(transactions: DataFrame) -> DataFrame:
    """Return each operation's latest status and timestamp, with a summary of its history."""
    return _summarize_events(
        _select_event_rows(transactions).distinct(), "operation_id"
    ).select(
        "operation_id",
        "status",
        "status_dt",
        "first_dt",
        "events",
        all_not_null(f"last_{DONE}").alias("ever_done"),
        all_not_null(f"last_{CHARGEBACK}").alias("ever_charged_back"),
    )


def build_status_history(transactions: DataFrame) -> DataFrame:
    """Build each operation's SCD Type 2 history: one row per status change, valid until the next."""
    is_status_change = ~F.col("stage").eqNullSafe(F.col("before"))
    version_cols = (
        "operation_id",
        *_EVENT_ORDER,
        "group_rows - place + 1 AS events_left",
    )
    versions = (
        _group_distinct_events(transactions)
        .in_order(*_EVENT_ORDER)
        .with_previous(before=F.col("stage"))
        .transform(
            lambda events: events.filter(is_status_change).selectExpr(*version_cols)
        )
        .in_order(*_EVENT_ORDER)
        .with_next(valid_to=F.col("transaction_dt"), left_after=F.col("events_left"))
    )
    return versions.rows.select(
        "operation_id",
        F.col("place").alias("version"),
        _stage_to_status("stage").alias("status"),
        F.col("transaction_dt").alias("valid_from"),
        "valid_to",
        (F.col("events_left") - F.zeroifnull("left_after")).alias("events"),
    )


def summarize_status_transitions(transactions: DataFrame) -> DataFrame:
    """Compute daily counts and durations for each status transition."""
    events = (
        _group_distinct_events(transactions)
        .in_order(*_EVENT_ORDER)
        .with_previous(before=F.col("stage"), since=F.col("transaction_dt"))
    )
    duration = seconds_between("since", "transaction_dt")
    # Pre-aggregate each operation within its partition to count operations without a large shuffle.
    by_operation = events.transform(
        lambda df: df.groupBy("operation_id", day(), "before", "stage").agg(
            F.count("*").alias("moves"),
            F.sum(duration).alias("all_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )
    transitions = by_operation.rows.groupBy("day", "before", "stage").agg(
        F.sum("moves").alias("moves"),
        F.count("*").alias("operations"),
        F.sum("all_seconds").alias("all_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )
    return transitions.select(
        "day",
        F.coalesce(_stage_to_status("before"), F.lit("start")).alias("from_status"),
        _stage_to_status("stage").alias("to_status"),
        "moves",
        "operations",
        (F.col("all_seconds").cast("double") / F.col("moves")).alias("mean_seconds"),
        F.col("max_seconds").cast("double"),
    )


def compute_settlement_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact settlement latency percentiles per day and transaction type.

    Latency runs from the first queued event to the first done event at or after it.
    """
    key_cols = ("operation_id", "transaction_type")
    event_time = F.col("transaction_dt")
    events = transactions.filter(
        has_status(QUEUED, DONE) & all_not_null(*key_cols, "transaction_dt")
    ).select(*key_cols, event_time, has_status(DONE).alias("is_done"))
    with_start = GroupedRows.of(events, *key_cols).with_totals(
        start=F.min(F.when(~F.col("is_done"), event_time))
    )
    end_time = F.min(
        F.when(F.col("is_done") & (event_time >= F.col("start")), event_time)
    )
    duration = seconds_between("start", end_time).alias("seconds")
    per_operation = with_start.transform(
        lambda df: df.groupBy(*key_cols, "start").agg(duration)
    ).rows
    durations = materialize(
        per_operation.filter(all_not_null("start")).selectExpr(
            "date(start) AS day", "transaction_type", "seconds"
        )
    )
    group_cols = ("day", "transaction_type")
    counts = durations.groupBy(*group_cols).agg(
        F.count("*").alias("started"), F.count("seconds").alias("finished")
    )
    percentiles = exact_percentiles(durations, group_cols, "seconds", _PERCENTILES)
    return counts.join(percentiles, list(group_cols), "left").select(
        *counts.columns, *(F.col(name).cast("double") for name in _PERCENTILES)
    )


def compute_daily_backlog(transactions: DataFrame) -> DataFrame:
    """Count the operations still queued or in progress at the end of each day with events.

    Operations open over the same date range are aggregated before the range is exploded into days,
    so an operation that never completes does not add a row for every later day.
    """
    events = _select_event_rows(transactions)
    # A window partition has at most one row per day, however many events the operation has.
    operation_window = Window.partitionBy("operation_id").orderBy("day")
    daily_snapshots = _summarize_events(events, "operation_id", day()).withColumns(
        {
            "until": F.lead("day").over(operation_window),
            "first_dt": F.min("first_dt").over(operation_window),
        }
    )
    is_open = has_status(QUEUED, IN_PROGRESS)
    intervals = daily_snapshots.groupBy(F.col("day").alias("since"), "until").agg(
        F.count_if(has_status(QUEUED)).alias("queued"),
        F.count_if(has_status(IN_PROGRESS)).alias("in_progress"),
        F.count_if(is_open & (F.to_date("first_dt") == F.col("day"))).alias("new"),
        F.min(F.when(is_open, F.col("first_dt"))).alias("oldest"),
    )
    intervals, metrics = materialize_with_metrics(intervals, days=collect_days("since"))
    interval_days = F.filter(
        date_array(parse_collected_days(metrics["days"])),
        lambda event_day: (event_day >= F.col("since"))
        & ~holds(event_day >= F.col("until")),
    )
    new_count = F.when(F.col("day") == F.col("since"), F.col("new")).otherwise(0)
    return (
        intervals.withColumn("day", F.explode(interval_days))
        .groupBy("day")
        .agg(
            F.sum("queued").alias("queued"),
            F.sum("in_progress").alias("in_progress"),
            F.sum(F.col("queued") + F.col("in_progress") - new_count).alias(
                "carried_over"
            ),
            F.min("oldest").alias("oldest_first_dt"),
        )
    )
