"""Strict loading: any key constraint violation rejects the entire day."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.times import (
    parse_collected_days,
    collect_days,
    is_in_days,
    expand_days,
)
from daybook.model import get_source_table
from daybook.plans.batch import Batch
from daybook.plans.warehouse import Warehouse
from daybook.sources.scratch import (
    lasting_tables,
    materialize_with_metrics,
    temporary_tables,
)
from daybook.sources.table import Source


@temporary_tables()
def load_all_or_nothing(
    source: Source, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Load each source day as one batch, unless its clean rows contain a null or duplicate key.

    Rows that exceed a length limit are rejected without failing their day. Rows that cause a day to
    fail also go to the reject table. Returns each day's row counts and whether it was `committed`.
    """
    spec = get_source_table(table_name)
    timestamped_rows = source.source(spec).read().filter(all_not_null(spec.time_column))
    batch = Batch.from_source(timestamped_rows, spec, day_by_day=True)
    with lasting_tables():
        validation_summary, metrics = materialize_with_metrics(
            _summarize_key_checks(batch.checked),
            read=collect_days("day"),
            committed=collect_days(F.when(F.col("committed"), F.col("day"))),
        )
    extract_days = parse_collected_days(metrics["read"])
    valid_days = parse_collected_days(metrics["committed"])
    should_write = all_not_null("reason") | is_in_days(F.col("extract_day"), valid_days)
    # Timestamp rounding can push a day's last rows into the next day's partition.
    partition_days = sorted(expand_days(valid_days, after=1).intersection(batch.days))
    day_counts = {day: batch.day_counts.get(day, 0) for day in valid_days}
    filtered_batch = replace(
        batch,
        checked=batch.checked.filter(should_write),
        days=partition_days,
        day_counts=day_counts,
    )
    filtered_batch.load(warehouse, extract_days)
    return validation_summary


def _summarize_key_checks(validated: DataFrame) -> DataFrame:
    is_too_long = F.col("reason").eqNullSafe("length")
    daily_counts = validated.groupBy(F.col("extract_day").alias("day")).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.when(is_too_long, F.col("copies")).otherwise(0)).alias("rows_rejected"),
        F.count_if(~is_too_long).alias("rows_clean"),
        F.count_if(F.col("reason") == "null_key").alias("null_key_rows"),
        F.count_if(F.col("reason") == "repeated_key").alias("repeated_key_rows"),
    )
    return daily_counts.withColumn(
        "committed", F.expr("null_key_rows + repeated_key_rows = 0")
    )
