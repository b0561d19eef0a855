"""Tables partitioned by day."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any, Protocol

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from daybook.functions.times import date_array, on_days, partition_day
from daybook.model import TableSpec
from daybook.sources.days import DayIndex

# Row count for each day partition.
RowCountsByDay = Mapping[date, int]

_SMALL_PARTITION_TASKS = 8
_MIN_ROWS_PER_SPLIT = 15_000
# Writes that span at most this many days skip the shuffle.
FEW_DAYS_THRESHOLD = 4
# Compact a partition into one folder once appends spread it over more than this many.
_MAX_FOLDERS_PER_DAY = 32


class DayReader(Protocol):
    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for the given days, or all rows if `days` is None."""


class SourceTable(DayReader, Protocol):
    def rows_per_day(self) -> DataFrame:
        """Return the `row_count` for each `day`, excluding rows with a null timestamp."""


class Source(Protocol):
    """The upstream payment system: a live database or an export of it."""

    def source(self, spec: TableSpec) -> SourceTable: ...


def get_partition_sizes(df: DataFrame, time_column: str) -> RowCountsByDay:
    """Return row counts per partition, sorted by day. Only one row per day is collected."""
    return dict(sorted(df.groupBy(partition_day(time_column)).count().collect()))


def day_rows(
    spark: SparkSession, days: Iterable[date], column_name: str = "day"
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.explode(date_array(days)).alias(column_name)
    )


def create_empty_df(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class UnpartitionedTable:
    """Wraps a DataFrame so that it can be read by day, by filtering on its time column."""

    rows: DataFrame
    spec: TableSpec

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return (
            self.rows
            if days is None
            else self.rows.filter(on_days(self.spec.time_column, days))
        )

    def rows_per_day(self) -> DataFrame:
        days = self.rows.select(F.to_date(self.spec.time_column).alias("day")).dropna()
        return days.groupBy("day").agg(F.count("*").alias("row_count"))


class DayPartitionFolders(DayIndex):
    """Base class for day-partitioned tables with a declared schema, in any file format."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path)
        self.spec = spec

    @property
    def days(self) -> list[date]:
        """The days on which the table has rows."""
        return self.written_days

    def _load(
        self,
        reader: DataFrameReader,
        types: Mapping[str, str],
        days: Collection[date] | None,
    ) -> DataFrame:
        """Read partition folders with the given columns, followed by `day`."""
        types, folders = {**types, "day": "date"}, self.folders(days)
        if not folders:
            return create_empty_df(self.spark, types)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in {**types, "write": "string"}.items()
        )
        return (
            reader.schema(schema).load(folders, basePath=self.data_path).drop("write")
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns by name, then add the `day` partition column."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.types.items()
        ]
        return df.selectExpr(*casts).withColumn(
            "day", partition_day(self.spec.time_column)
        )

    def _draft(self, writer: DataFrameWriter) -> str:
        draft = self.new_draft()
        writer.partitionBy("day").save(f"{self.data_path}/{draft}")
        return draft


class DayPartitionedTable(DayPartitionFolders):
    """A Parquet table partitioned by the day of its time column and sorted within each file."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or the whole table. Other partitions are pruned before listing."""
        return self.read_with_day(days).drop("day")

    def read_with_day(self, days: Collection[date] | None = None) -> DataFrame:
        return self._load(self.spark.read.format("parquet"), self.spec.types, days)

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[date] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing` and append `df`."""
        self.commit(self.draft(df), replacing, progress)

    def draft(self, df: DataFrame, row_counts: RowCountsByDay | None = None) -> str:
        """Write `df` to a draft folder and return its name. Readers see it only after `commit`.

        Rows are shuffled by day first, or every task would write a small file for every day.
        Approximate `row_counts` allow skipping that shuffle when there are only a few days, and
        salting skewed days otherwise.
        """
        df = self._with_day(df)
        if self.spec.small_days:
            df = df.repartition(_SMALL_PARTITION_TASKS, "day")
        elif row_counts is None or len(row_counts) > FEW_DAYS_THRESHOLD:
            # Unlike repartition, rebalance splits a large day across tasks based on its byte size.
            salted_df = df.withColumn("piece", self._piece(row_counts or {}))
            df = salted_df.hint("rebalance", "day", "piece").drop("piece")
        sorted_df = df.sortWithinPartitions("day", *self.spec.sort_by)
        return self._draft(sorted_df.write.format("parquet"))

    def _piece(self, row_counts: RowCountsByDay) -> Column:
        """Build a salt that splits large days into chunks of half the average rows per core.

        Salting by input partition ID also spreads long runs of duplicate rows.
        """
        cores = self.spark.sparkContext.defaultParallelism
        split_size = max(sum(row_counts.values()) // (2 * cores), _MIN_ROWS_PER_SPLIT)
        splits_by_day = {
            day: count // split_size
            for day, count in row_counts.items()
            if count >= 2 * split_size
        }
        if not splits_by_day:
            return F.lit(0)
        map_entries = ", ".join(
            f"DATE '{day}', {count}" for day, count in splits_by_day.items()
        )
        return F.expr(f"pmod(spark_partition_id(), map({map_entries})[day])")

    def replace_all(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        self.write(df, self.days, progress)

    def append(
        self,
        df: DataFrame,
        row_counts: RowCountsByDay | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        self.commit(self.draft(df, row_counts), replacing=(), progress=progress)
        self.compact()

    def compact(self, most_folders: int = _MAX_FOLDERS_PER_DAY) -> None:
        """Compact partitions that appends have fragmented over more than `most_folders` folders."""
        fragmented_days = [
            day for day in self.written_days if len(self.folders([day])) > most_folders
        ]
        if fragmented_days:
            self.write(self.read(fragmented_days), fragmented_days)
