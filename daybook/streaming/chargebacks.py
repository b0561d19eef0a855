"""Match chargebacks to the settlements that they reverse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_not_null
from daybook.functions.payments import has_status
from daybook.functions.times import (
    DAY_SECONDS,
    parse_collected_days,
    collect_days,
    partition_day,
    seconds,
    seconds_between,
    slot_number,
    expand_days,
)
from daybook.model import CHARGEBACK, DONE, TableSpec
from daybook.operators.joins import CELL_ROWS, lookup_join, salt_for_grid_join
from daybook.plans.warehouse import Warehouse
from daybook.sources.scratch import materialize_with_metrics
from daybook.streaming.runner import TableChange, MicroBatch, start

# Maximum number of days between a settlement and its chargeback.
DISPUTE_DAYS = 30
_SLOT_SECONDS = 10 * DAY_SECONDS

CHARGEBACK_MATCHES = TableSpec(
    name="chargeback_matches",
    types={
        "operation_id": "string",
        "chargeback_dt": "timestamp_ntz",
        "done_dt": "timestamp_ntz",
        "mart_day": "date",
        "delay_seconds": "double",
    },
    time_column="chargeback_dt",
    sort_by=("chargeback_dt",),
)
# Sorted by a hash `bucket` of the operation ID, so selective lookups skip most of each file.
_EVENTS = TableSpec(
    name="chargeback_matches_events",
    types={
        "operation_id": "string",
        "transaction_dt": "timestamp_ntz",
        "status": "string",
        "bucket": "int",
    },
    time_column="transaction_dt",
    sort_by=("bucket",),
)
_BUCKETS = 4096
_CHARGEBACK_KEY = ["operation_id", "chargeback_dt"]


def match_chargebacks(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `CHARGEBACK_MATCHES`, handling out-of-order events.

    Each chargeback-settlement pair is emitted once, when the second of its two rows arrives.
    """
    events = transactions.withColumn(
        "bucket", F.pmod(F.hash("operation_id"), F.lit(_BUCKETS))
    )
    is_valid_event = has_status(DONE, CHARGEBACK) & all_not_null(*_EVENTS.columns)
    stream = events.filter(is_valid_event).select(_EVENTS.columns)
    process_batch = partial(_process_batch, warehouse)
    return start(
        warehouse,
        CHARGEBACK_MATCHES.name,
        stream,
        _EVENTS.time_column,
        process_batch,
        every,
    )


def _process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    events_table = warehouse.derived(_EVENTS)
    matches_table = warehouse.derived(CHARGEBACK_MATCHES)
    new_events, metrics = materialize_with_metrics(
        batch.unseen_in(events_table), buckets=F.collect_set("bucket")
    )
    candidate_events = events_table.read(
        expand_days(batch.days, before=DISPUTE_DAYS, after=DISPUTE_DAYS)
    )
    if len(metrics["buckets"]) < _BUCKETS // 8:
        candidate_events = candidate_events.filter(
            F.col("bucket").isin(*metrics["buckets"])
        )
    disputed_events, metrics = materialize_with_metrics(
        _get_disputed_operation_events(
            batch.narrow(candidate_events, "operation_id"), new_events
        ),
        crowd=F.max("crowd"),
    )
    pairs, metrics = materialize_with_metrics(
        _new_pairs(disputed_events, spread=(metrics["crowd"] or 0) > CELL_ROWS),
        days=collect_days(
            F.when(~F.col("new_chargeback"), partition_day("chargeback_dt"))
        ),
    )
    # Only previously stored chargebacks can have an unmatched row that needs to be retracted.
    days_to_rewrite = parse_collected_days(metrics["days"])
    matched_keys = pairs.select(_CHARGEBACK_KEY).distinct()
    stored_matches = matches_table.read(days_to_rewrite)
    new_keys = _select_status_timestamps(
        CHARGEBACK, disputed_events.filter("is_new")
    ).select(_CHARGEBACK_KEY)
    pending_keys = (
        stored_matches.filter(F.isnull("done_dt"))
        .select(_CHARGEBACK_KEY)
        .union(new_keys)
    )
    unmatched_keys = pending_keys.join(matched_keys, _CHARGEBACK_KEY, "left_anti")
    output_rows = _with_chargeback_delays(
        pairs.unionByName(unmatched_keys, allowMissingColumns=True)
    )
    batch.apply(
        TableChange(
            matches_table,
            output_rows.unionByName(stored_matches.filter(all_not_null("done_dt"))),
            replacing=days_to_rewrite,
        ),
        TableChange(events_table, new_events, sizes=batch.days),
    )


def _get_disputed_operation_events(
    stored: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return events of operations with a chargeback, with per-operation event counts in `crowd`."""
    events = stored.withColumn("is_new", F.lit(False)).unionByName(
        new_events.withColumn("is_new", F.lit(True))
    )
    operation_stats = events.groupBy("operation_id").agg(
        F.count("*").alias("crowd"), F.bool_or(has_status(CHARGEBACK)).alias("disputed")
    )
    return lookup_join(
        events,
        operation_stats.filter("disputed").drop("disputed"),
        ["operation_id"],
        "inner",
    )


def _select_status_timestamps(status: str, events: DataFrame) -> DataFrame:
    return events.filter(has_status(status)).selectExpr(
        "operation_id",
        "crowd",
        f"transaction_dt AS {status}_dt",
        f"is_new AS new_{status}",
    )


def _new_pairs(events: DataFrame, spread: bool) -> DataFrame:
    """Join chargebacks to settlements in the dispute window, where at least one side is new.

    The join key includes a time slot, so rows of a hot key that are far apart are never compared.
    `spread` forces use of all shuffle partitions, which Spark would not do for such a small input.
    """
    window_start = F.col("chargeback_dt") - seconds(DISPUTE_DAYS * DAY_SECONDS)
    slots = F.sequence(
        *(
            slot_number(bound, _SLOT_SECONDS)
            for bound in (window_start, "chargeback_dt")
        )
    )
    # New chargebacks join to both stored and new settlements; stored chargebacks only to new ones.
    new_done_flags = F.array_distinct(F.array(F.lit(True), ~F.col("new_chargeback")))
    chargebacks = _select_status_timestamps(CHARGEBACK, events).withColumn(
        "slot", F.explode(slots)
    )
    chargebacks = chargebacks.withColumn("new_done", F.explode(new_done_flags))
    settlements = _select_status_timestamps(DONE, events).withColumn(
        "slot", slot_number("done_dt", _SLOT_SECONDS)
    )
    salted_sides = salt_for_grid_join(
        chargebacks, "chargeback_dt", settlements, "done_dt"
    )
    join_keys = ["operation_id", "slot", "new_done", "cell"]
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, *join_keys) if spread else side
        for side in salted_sides
    )
    pairs = left.join(right, join_keys).filter(
        F.col("done_dt").between(window_start, F.col("chargeback_dt"))
    )
    return pairs.select(*_CHARGEBACK_KEY, "done_dt", "new_chargeback")


def _with_chargeback_delays(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *_CHARGEBACK_KEY,
        "done_dt",
        F.to_date("done_dt").alias("mart_day"),
        seconds_between("done_dt", "chargeback_dt")
        .cast("double")
        .alias("delay_seconds"),
    )
