"""Detect accounts that make many authorisations in quick succession."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_not_null
from daybook.functions.payments import has_type
from daybook.functions.times import (
    parse_collected_days,
    collect_days,
    date_array,
    expand_days,
)
from daybook.model import AUTHORISATION, TableSpec
from daybook.operators.sessions import with_session_start
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize, materialize_with_metrics
from daybook.sources.table import DayPartitionedTable
from daybook.streaming.runner import MicroBatch, start

# A longer inactivity gap ends a session. A session with at least this many operations is a burst.
SESSION_GAP_SECONDS = 300
MIN_BURST_OPERATIONS = 5

_ACCOUNT_COLUMN = "account_number_from"

AUTHORISATION_BURSTS = TableSpec(
    name="authorisation_bursts",
    types={
        _ACCOUNT_COLUMN: "bigint",
        "first_dt": "timestamp_ntz",
        "last_dt": "timestamp_ntz",
        "operations": "bigint",
    },
    time_column="first_dt",
    key=(_ACCOUNT_COLUMN, "first_dt"),
    sort_by=("first_dt",),
)
# Sessions of any size that cross midnight and therefore span multiple day partitions.
_OVERNIGHT_SESSIONS = replace(
    AUTHORISATION_BURSTS, name="authorisation_bursts_overnight"
)
_EVENTS = TableSpec(
    name="authorisation_bursts_events",
    types={
        _ACCOUNT_COLUMN: "bigint",
        "operation_id": "string",
        "transaction_dt": "timestamp_ntz",
    },
    time_column="transaction_dt",
    sort_by=(_ACCOUNT_COLUMN,),
)


def detect_bursts(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `AUTHORISATION_BURSTS`. Late rows may extend or merge sessions."""
    is_eligible = (
        has_type(AUTHORISATION)
        & (F.col(_ACCOUNT_COLUMN) > 0)
        & all_not_null(*_EVENTS.columns)
    )
    stream = transactions.filter(is_eligible).select(_EVENTS.columns)
    handler = partial(_process_batch, warehouse)
    return start(
        warehouse,
        AUTHORISATION_BURSTS.name,
        stream,
        _EVENTS.time_column,
        handler,
        every,
    )


def _process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    events = warehouse.derived(_EVENTS)
    overnight_sessions = warehouse.derived(_OVERNIGHT_SESSIONS)
    batch.add_unseen_to(events)
    affected_events, days = _get_affected_session_events(
        batch, events, overnight_sessions
    )
    is_burst = F.col("operations") >= MIN_BURST_OPERATIONS
    is_overnight = F.to_date("first_dt") < F.to_date("last_dt")
    sessions = materialize(
        _aggregate_sessions(affected_events).filter(is_burst | is_overnight)
    )
    affected_keys = affected_events.select(
        _ACCOUNT_COLUMN, F.col("transaction_dt").alias("first_dt")
    )

    def replace_sessions(table: DayPartitionedTable, condition: Column) -> None:
        unaffected_sessions = table.read(days).join(
            affected_keys, affected_keys.columns, "left_anti"
        )
        table.write(
            unaffected_sessions.unionByName(sessions.filter(condition)), replacing=days
        )

    run_concurrently(
        warehouse.spark,
        partial(replace_sessions, warehouse.derived(AUTHORISATION_BURSTS), is_burst),
        partial(replace_sessions, overnight_sessions, is_overnight),
    )


def _get_affected_session_events(
    batch: MicroBatch,
    events: DayPartitionedTable,
    overnight_sessions: DayPartitionedTable,
) -> tuple[DataFrame, set[date]]:
    """Return all events in sessions that the batch may have changed, and the days they cover."""
    nearby_days = expand_days(batch.days, before=1, after=1)
    nearby_events = batch.narrow(events.read(nearby_days), _ACCOUNT_COLUMN)
    if not overnight_sessions.days:
        return nearby_events, nearby_days
    session_days = F.sequence(F.to_date("first_dt"), F.to_date("last_dt"))
    overlapping_sessions, metrics = materialize_with_metrics(
        batch.narrow(overnight_sessions.read(), _ACCOUNT_COLUMN)
        .filter(F.arrays_overlap(session_days, date_array(nearby_days)))
        .withColumn(
            "day", F.explode(F.array_except(session_days, date_array(nearby_days)))
        ),
        days=collect_days("day"),
    )
    extra_days = parse_collected_days(metrics["days"])
    extra_events = events.read_with_day(extra_days).join(
        overlapping_sessions, [_ACCOUNT_COLUMN, "day"]
    )
    extra_events = extra_events.filter(
        F.col("transaction_dt").between(F.col("first_dt"), F.col("last_dt"))
    )
    return nearby_events.unionByName(
        extra_events.select(nearby_events.columns)
    ), nearby_days.union(extra_days)


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    return (
        with_session_start(
            events, _ACCOUNT_COLUMN, "transaction_dt", SESSION_GAP_SECONDS
        )
        .groupBy(_ACCOUNT_COLUMN, F.col("session_start").alias("first_dt"))
        .agg(
            F.max("transaction_dt").alias("last_dt"),
            F.count_distinct("operation_id").alias("operations"),
        )
    )
