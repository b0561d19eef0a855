"""Import source data into staging: daily loads, range backfills and catch-up loads."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import or_zero
from daybook.functions.times import (
    parse_collected_days,
    collect_days,
    get_target_day,
    get_target_days,
)
from daybook.model import PAGE_ROWS, SOURCE_TABLES, TableSpec, get_source_table
from daybook.plans.batch import Batch
from daybook.plans.extract import land_days
from daybook.plans.load import load_extracts
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize_with_metrics, temporary_tables
from daybook.sources.table import DayPartitionedTable, UnpartitionedTable, Source

ALL_TABLES = tuple(SOURCE_TABLES)


def import_day(
    source: Source,
    warehouse: Warehouse,
    logical_date: date,
    table_names: Sequence[str] = ALL_TABLES,
    file_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Extract the target day to landing files and load them, processing tables concurrently.

    An unknown table name raises `UnknownTableError` before anything is written. Returns extracted,
    merged, replaced and staged row counts per table. Staging counts are evaluated lazily.
    """
    day = get_target_day(logical_date)

    @temporary_tables()
    def extract_and_load(spec: TableSpec) -> DataFrame:
        before = warehouse.staging(spec)
        landing = land_days(source, warehouse, spec, [day], file_rows)
        batch = load_extracts(warehouse, spec, landing, {day: landing.extracts[day]})
        return _counts(batch, before, after=warehouse.staging(spec))

    specs = [get_source_table(name) for name in table_names]
    counts = run_concurrently(
        warehouse.spark, *(partial(extract_and_load, spec) for spec in specs)
    )
    return reduce(DataFrame.unionByName, counts)


def _counts(
    batch: Batch, before: DayPartitionedTable, after: DayPartitionedTable
) -> DataFrame:
    count_deltas = (
        before.read(batch.days).selectExpr("1 AS lost", "0 AS staged"),
        after.read(batch.days).selectExpr("-1 AS lost", "0 AS staged"),
        after.read().selectExpr("0 AS lost", "1 AS staged"),
    )
    return reduce(DataFrame.unionByName, count_deltas).agg(
        F.lit(batch.spec.name).alias("table_name"),
        F.lit(batch.rows_read).cast("bigint").alias("rows_extracted"),
        F.lit(batch.rows_clean).cast("bigint").alias("rows_merged"),
        (or_zero(F.sum("lost")) + batch.rows_clean).alias("rows_replaced"),
        or_zero(F.sum("staged")).alias("rows_staged"),
    )


def import_range(
    source: Source,
    warehouse: Warehouse,
    first_logical_date: date,
    last_logical_date: date,
    table_names: Sequence[str] = ALL_TABLES,
) -> None:
    """Backfill the target days for a range of logical dates, in one batch and pass per table."""
    days = get_target_days(first_logical_date, last_logical_date)
    specs = [get_source_table(name) for name in table_names]
    tasks = (partial(_import_days, source, warehouse, spec, days) for spec in specs)
    run_concurrently(warehouse.spark, *tasks)


def catch_up(source: Source, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Import the days whose staging row count is less than half the source row count.

    Returns one row per imported day with `source_rows`, `staged_before` and `staged_after`.
    """
    spec = get_source_table(table_name)

    def count_staged_rows(
        count_column: str, days: Collection[date] | None = None
    ) -> DataFrame:
        return (
            UnpartitionedTable(warehouse.staging(spec).read(days), spec)
            .rows_per_day()
            .toDF("day", count_column)
        )

    source_counts = source.source(spec).rows_per_day().toDF("day", "source_rows")
    joined_counts = source_counts.join(
        count_staged_rows("staged_before"), "day", "left"
    ).fillna(0)
    incomplete_days, metrics = materialize_with_metrics(
        joined_counts.filter(2 * F.col("staged_before") < F.col("source_rows")),
        days=collect_days("day"),
    )
    if days := parse_collected_days(metrics["days"]):
        _import_days(source, warehouse, spec, days)
    return incomplete_days.join(
        count_staged_rows("staged_after", days), "day", "left"
    ).fillna(0)


@temporary_tables()
def _import_days(
    source: Source, warehouse: Warehouse, spec: TableSpec, days: Collection[date]
) -> None:
    Batch.from_source(source.source(spec).read(days), spec).load(warehouse, days)
