"""Shared helpers for starting streaming queries and processing micro-batches.

Spark may replay the last micro-batch after a restart, so every batch handler must be idempotent:
reprocessing a fully or partially applied batch must give the same result as processing it once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_of
from daybook.operators.joins import BROADCAST_ROWS
from daybook.plans.warehouse import Warehouse
from daybook.session import defaults, run_concurrently
from daybook.sources.scratch import materialize, temporary_tables
from daybook.sources.table import (
    RowCountsByDay,
    DayPartitionedTable,
    get_partition_sizes,
)

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TableChange:
    """Rows to write, with the days to overwrite (`replacing`) and estimated partition `sizes`."""

    table: DayPartitionedTable
    rows: DataFrame
    replacing: Collection[date] = ()
    sizes: RowCountsByDay | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger, with row counts per day partition in `days`."""

    number: int
    rows: DataFrame
    days: RowCountsByDay

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker committed to a table so that a replay does not reapply this batch."""
        return {"micro_batch": self.number}

    def is_in(self, table: DayPartitionedTable) -> bool:
        return self.mark.items() <= table.progress.items()

    def narrow(self, stored: DataFrame, *key: str) -> DataFrame:
        """Prefilter `stored` to a superset of the rows that match the batch on `key` (null-safe).

        This avoids shuffling whole partitions for a small batch. The filter is skipped for the
        first batch, which has nothing to prune, and for batches too large to broadcast.
        """
        if self.number == 0 or sum(self.days.values()) > BROADCAST_ROWS:
            return stored
        key_hashes = F.broadcast(self.rows.select(F.xxhash64(*key).alias("wanted")))
        return stored.join(key_hashes, F.xxhash64(*key) == F.col("wanted"), "left_semi")

    def unseen_in(self, table: DayPartitionedTable) -> DataFrame:
        """Return the distinct batch rows not yet in the table, using null-safe equality."""
        columns = table.spec.columns
        incoming = self.rows.select(columns)
        stored = self.narrow(table.read(self.days), *columns)
        join_condition = all_of(
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in columns
        )
        return (
            incoming.distinct()
            .alias("new")
            .join(stored.alias("old"), join_condition, "left_anti")
        )

    def add_unseen_to(self, table: DayPartitionedTable) -> None:
        table.append(self.unseen_in(table), self.days)

    def apply(self, *changes: TableChange) -> None:
        """Write the changes concurrently, then commit them in order, each at most once.

        A replay must recompute any uncommitted changes identically, so list each table after
        all tables whose changes are derived from it.
        """
        pending = [change for change in changes if not self.is_in(change.table)]
        writes = (
            partial(change.table.draft, change.rows, change.sizes) for change in pending
        )
        for change, draft in zip(
            pending, run_concurrently(changes[0].table.spark, *writes)
        ):
            change.table.commit(draft, change.replacing, self.mark)
        for change in changes:
            change.table.compact()


def merge_totals(
    stored: DataFrame, deltas: DataFrame, *metric_columns: str
) -> DataFrame:
    """Union both inputs and sum `metric_columns`, grouping by all other columns."""
    grouped = stored.unionByName(deltas).groupBy(stored.drop(*metric_columns).columns)
    return grouped.agg(*(F.sum(name).alias(name) for name in metric_columns))


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    time_column: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    compute_once: bool = False,
) -> StreamingQuery:
    """Run `process_batch` on each non-empty micro-batch, resuming from the checkpoint for `name`.

    `every` is a trigger interval such as '5 minutes'; without it, the query stops once caught up.
    Stateful or line-parsing streams must set `compute_once`; others are cheaper to read twice.
    """

    @temporary_tables()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if compute_once:
            batch_df = materialize(batch_df, warehouse.spark)
        if partition_sizes := get_partition_sizes(batch_df, time_column):
            process_batch(MicroBatch(batch_id, batch_df, partition_sizes))

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with defaults(stream.sparkSession, _STATE_SETTINGS):
        return writer.option("checkpointLocation", warehouse.checkpoint(name)).start()
