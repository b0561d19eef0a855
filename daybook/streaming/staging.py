"""Stream lines from landing files into staging tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.columns import all_not_null
from daybook.functions.times import parse_collected_days, collect_days, partition_day
from daybook.model import TableSpec, get_source_table
from daybook.operators import cleaning
from daybook.operators.parsing import screen_lines
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize_with_metrics
from daybook.streaming.runner import MicroBatch, start


def start_load_stream(
    warehouse: Warehouse, table_name: str, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming load that produces the same result as a single batch load.

    Differing rows that share a key are all rejected, even across batches, and any staged row with
    that key is removed. They are stored in a `contested_*` table so later rows are rejected too.
    """
    spec = get_source_table(table_name)
    name = f"load_{spec.name}"
    validated_rows = screen_lines(lines, spec)
    process_batch = partial(_process_batch, warehouse, spec)
    return start(
        warehouse,
        name,
        validated_rows,
        spec.time_column,
        process_batch,
        every,
        compute_once=True,
    )


def _process_batch(warehouse: Warehouse, spec: TableSpec, batch: MicroBatch) -> None:
    staging = warehouse.staging(spec)
    rejects = warehouse.rejects().of(spec)
    conflicts = warehouse.derived(replace(spec, name=f"contested_{spec.name}", key=()))

    should_retract = F.col("staged") & all_not_null("reason")
    checked_rows, metrics = materialize_with_metrics(
        _check_key_conflicts(
            staging.read(batch.days), conflicts.read(batch.days), batch, spec
        ),
        days=collect_days(F.when(should_retract, partition_day(spec.time_column))),
    )
    # Rewrite only the partitions with retracted rows; append to all others.
    days_to_rewrite = parse_collected_days(metrics["days"])
    retained_rows = staging.read(days_to_rewrite).join(
        checked_rows.filter(should_retract), list(spec.key), "left_anti"
    )
    accepted_rows = (
        cleaning.filter_accepted(checked_rows).filter("NOT staged").select(spec.columns)
    )
    unrecorded_rows = checked_rows.withColumn(
        "copies", F.expr("copies - contested")
    ).filter("copies > 0")
    staging_draft, conflicts_draft, rejects_draft = run_concurrently(
        warehouse.spark,
        partial(staging.draft, accepted_rows.unionByName(retained_rows), batch.days),
        partial(
            conflicts.draft,
            checked_rows.filter("reason = 'repeated_key' AND contested = 0"),
        ),
        partial(rejects.draft, cleaning.to_reject_records(unrecorded_rows, spec)),
    )
    # Commit in this order so a replay after any commit still has the inputs for the remaining ones.
    if not batch.is_in(rejects):
        rejects.commit(rejects_draft, replacing=(), progress=batch.mark)
    conflicts.commit(conflicts_draft, replacing=())
    staging.commit(staging_draft, replacing=days_to_rewrite)
    for table in (rejects, conflicts, staging):
        table.compact()


def _check_key_conflicts(
    staged_rows: DataFrame, conflict_rows: DataFrame, batch: MicroBatch, spec: TableSpec
) -> DataFrame:
    """Check key uniqueness across batch and stored rows, tracking which table holds each row."""
    stored_rows = staged_rows.withColumn("held", F.lit("staged")).unionByName(
        conflict_rows.withColumn("held", F.lit("contested"))
    )
    candidate_rows = cleaning.screen_source(batch.narrow(stored_rows, *spec.key), spec)
    return cleaning.check_key(
        batch.rows.unionByName(candidate_rows, allowMissingColumns=True),
        spec,
        staged=F.bool_or(F.col("held").eqNullSafe("staged")),
        contested=F.count_if(F.col("held") == "contested"),
    )
