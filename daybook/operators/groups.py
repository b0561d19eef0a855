"""Skew-aware ranking and aggregation within groups.

A window function processes each group in a single task, so `GroupedRows.of` first detects the few
groups that would overload one. These are distributed across multiple tasks, while the rest use a
regular window. Both paths return the same rows, so an inaccurate size estimate only affects
performance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.sources.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

# Config key for the minimum row count at which a group may be split across tasks.
LARGE_GROUP_SETTING = "spark.daybook.largeGroupRows"
_LARGE_GROUP_ROWS = 20_000
# Expected number of rows sampled from a group at the threshold when estimating group sizes.
_PROBED_ROWS = 100
# Target rows per task. A task buffers its rows in memory once for every sort and aggregation.
_TASK_ROWS = 250_000


@dataclass(frozen=True)
class SkewProfile:
    """A predicate matching rows in large groups, and the task counts needed to process the data.

    `tasks` covers the large groups (0 if there are none) and `small_tasks` covers the rest. By
    default, Spark caps the task count at the number of shuffle partitions and coalesces them by
    byte size, which underestimates duplicate rows because they compress so well.
    """

    is_large: Column
    tasks: int
    small_tasks: int

    @staticmethod
    def of(df: DataFrame, columns: Sequence[str], prepare: Step) -> SkewProfile:
        """Sample the data to find large groups: those above half the average rows per task."""
        conf = df.sparkSession.conf
        group_hash = F.xxhash64(*columns)
        threshold = int(conf.get(LARGE_GROUP_SETTING, str(_LARGE_GROUP_ROWS)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        sample_fraction = min(1.0, _PROBED_ROWS / threshold)
        hashes = prepare(df.sample(sample_fraction, seed=0)).select(
            group_hash.alias("hash")
        )
        sizes = (
            hashes.rollup("hash")
            .count()
            .filter(f"count >= {threshold * sample_fraction}")
        )
        ranked = sizes.orderBy(F.desc("count"), "hash")
        top_sizes = dict(ranked.take(2 * num_partitions + 1))
        total_tasks = max(
            num_partitions, ceil(top_sizes.get(None, 0) / sample_fraction / _TASK_ROWS)
        )
        if total_tasks > num_partitions and len(top_sizes) > 2 * num_partitions:
            top_sizes = dict(ranked.take(2 * total_tasks + 1))
        sample_size = top_sizes.pop(None, 0)
        large_sizes = {
            key: size
            for key, size in top_sizes.items()
            if 2 * size * total_tasks >= sample_size
        }
        large_tasks = ceil(2 * sum(large_sizes.values()) / sample_fraction / threshold)
        small_tasks = ceil(
            (sample_size - sum(large_sizes.values())) / sample_fraction / _TASK_ROWS
        )
        return SkewProfile(
            group_hash.isin(list(large_sizes)),
            min(large_tasks, total_tasks),
            small_tasks,
        )


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by `columns` and split by group size. Null keys compare equal.

    The `small` groups are shuffled once, and later operations on them are partition-local. `large`
    holds the rows of the skewed groups. There are at most twice as many of these groups as there
    are tasks for the whole dataset, which bounds the size of everything broadcast here.
    """

    columns: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None
    skew: SkewProfile

    @staticmethod
    def of(df: DataFrame, *columns: str, prepare: Step = lambda df: df) -> GroupedRows:
        """Group rows by `columns` after applying `prepare`, an optional expensive row-wise step."""
        skew = SkewProfile.of(df, columns, prepare)
        df = prepare(df)
        small, large = df, None
        if skew.tasks:
            small = df.filter(~skew.is_large)
            large = df.filter(skew.is_large)
        if skew.small_tasks <= 1:
            return GroupedRows(columns, small.repartition(*columns), large, skew)
        num_partitions = max(
            skew.small_tasks, df.sparkSession.sparkContext.defaultParallelism
        )
        return GroupedRows(
            columns, small.repartition(num_partitions, *columns), large, skew
        )

    @property
    def rows(self) -> DataFrame:
        return self.small if self.large is None else self.small.unionByName(self.large)

    def transform(self, func: Step) -> GroupedRows:
        """Apply a filter, projection or aggregation that preserves the grouping columns."""
        large = None if self.large is None else func(self.large)
        return GroupedRows(self.columns, func(self.small), large, self.skew)

    def with_totals(self, **aggregates: Column) -> GroupedRows:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.columns)
        large = self.large
        small = self.small.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if large is not None:
            large = materialize(large)
            large = self._join(
                large,
                F.broadcast(large.groupBy(self._group).agg(*alias_columns(aggregates))),
            )
        return replace(self, small=small, large=large)

    def with_values(self, lookup: DataFrame) -> GroupedRows:
        """Join a lookup table, which must have one row per group and no null keys."""
        join_key, large = list(self.columns), self.large
        if large is not None:
            large = large.join(F.broadcast(lookup.filter(self.skew.is_large)), join_key)
        return replace(self, small=self.small.join(lookup, join_key), large=large)

    def in_order(self, *order_by: str) -> RankedRows:
        """Assign row numbers within each group. Tied rows must be interchangeable."""
        window = Window.partitionBy(*self.columns).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        small = self.small.withColumns(
            {
                "place": F.row_number().over(window).cast("bigint"),
                "group_rows": F.count("*").over(full_window),
            }
        )
        large = (
            None if self.large is None else self._number_spread(self.large, order_by)
        )
        return RankedRows(self.columns, small, large, self.skew, window)

    def _number_spread(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign row numbers using a distributed sort and cumulative per-partition offsets."""
        # Break ties on the input partition ID so that even a run of duplicates can be split.
        sorted_df = (
            df.withColumn("_piece", F.spark_partition_id())
            .repartitionByRange(self.skew.tasks, *self.columns, *order_by, "_piece")
            .sortWithinPartitions(*self.columns, *order_by)
        )
        indexed = materialize(
            sorted_df.withColumns(
                {
                    "_piece": F.spark_partition_id(),
                    "_id": F.monotonically_increasing_id(),
                }
            )
        )
        # One row per partition and large group, so this stays small regardless of input size.
        partition_stats = indexed.groupBy(self._group, "_piece").agg(
            F.max("_id").alias("last_id"), F.count("*").alias("size")
        )
        group_window = Window.partitionBy("_group")
        offsets = partition_stats.select(
            "_group",
            "_piece",
            (
                F.sum("size").over(group_window.orderBy("_piece")) - F.col("last_id")
            ).alias("_offset"),
            F.sum("size").over(group_window).alias("group_rows"),
        )
        numbered = self._join(indexed, F.broadcast(offsets), "_piece")
        numbered = numbered.withColumn("_offset", F.col("_id") + F.col("_offset"))
        return numbered.withColumnRenamed("_offset", "place").drop("_piece", "_id")

    @property
    def _group(self) -> Column:
        return F.struct(*self.columns).alias("_group")

    def _join(self, left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            left.select("*", self._group)
            .join(right, ["_group", *extra_keys], "left")
            .drop("_group")
        )


@dataclass(frozen=True)
class RankedRows(GroupedRows):
    """Grouped rows with a 1-based row number (`place`) and the group size (`group_rows`)."""

    window: WindowSpec

    def with_previous(self, **values: Column) -> RankedRows:
        """Add values from the previous row (lag); null for a group's first row."""
        return self._with_neighbour(-1, values)

    def with_next(self, **values: Column) -> RankedRows:
        """Add values from the next row (lead); null for a group's last row."""
        return self._with_neighbour(1, values)

    def with_first(self, **values: Column) -> RankedRows:
        """Add values from the group's first row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        first_values = {
            name: F.first(value).over(running_window) for name, value in values.items()
        }
        large = self.large
        if large is not None:
            first_rows = large.filter(F.col("place") == 1).select(
                self._group, *alias_columns(values)
            )
            large = self._join(large, F.broadcast(first_rows))
        return replace(self, small=self.small.withColumns(first_values), large=large)

    def _with_neighbour(self, offset: int, values: Mapping[str, Column]) -> RankedRows:
        shifted_values = {
            name: F.lead(value, offset).over(self.window)
            for name, value in values.items()
        }
        large = self.large
        if large is not None:
            row_number = (F.col("place") - offset).alias("place")
            large = self._join(
                large,
                large.select(self._group, row_number, *alias_columns(values)),
                "place",
            )
        return replace(self, small=self.small.withColumns(shifted_values), large=large)


def exact_percentiles(
    df: DataFrame,
    group_cols: tuple[str, ...],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the non-null value count (`n`) and exact nearest-rank percentiles for each group.

    Percentile q is the value at rank ceil(q * n / 100). Unlike Spark's built-in exact percentile,
    this does not collect all of a large group's values in a single task.
    """
    values = df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    ranked = GroupedRows.of(values, *group_cols).in_order(value_col).rows
    percentile_exprs = {
        name: F.max(
            F.when(
                F.expr(f"place = (group_rows * {percentile} + 99) div 100"),
                F.col(value_col),
            )
        )
        for name, percentile in percentiles.items()
    }
    return ranked.groupBy(*group_cols).agg(
        F.count("*").alias("n"), *alias_columns(percentile_exprs)
    )
