"""End-to-end pipelines from the source to the mart."""

from __future__ import annotations

from datetime import date
from functools import partial

from daybook.model import PAGE_ROWS, SOURCE_TABLES, TableSpec
from daybook.plans.batch import Batch
from daybook.plans.imports import import_day
from daybook.plans.indexes import update_indexes
from daybook.plans.load import LOADED_EXTRACTS_KEY
from daybook.plans.publish import publish, publish_day
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.scratch import temporary_tables
from daybook.sources.table import Source


def run_day(
    source: Source, warehouse: Warehouse, logical_date: date, file_rows: int = PAGE_ROWS
) -> None:
    """Import the target day for both source tables into staging, then publish it to the mart."""
    import_day(source, warehouse, logical_date, file_rows=file_rows)
    publish_day(warehouse, logical_date)


def rebuild(source: Source, warehouse: Warehouse) -> None:
    """Run a full refresh of staging, the rejects and the mart from the entire source history.

    Resets load progress, so no landing file is marked as loaded afterwards.
    """

    @temporary_tables()
    def rebuild_staging_table(spec: TableSpec) -> None:
        batch = Batch.from_source(source.source(spec).read(), spec)
        staging = warehouse.staging(spec)
        draft, _ = run_concurrently(
            warehouse.spark,
            partial(staging.draft, batch.clean, batch.sizes),
            partial(warehouse.rejects().of(spec).replace_all, batch.rejects),
        )
        staging.commit(
            draft, replacing=staging.days, progress={LOADED_EXTRACTS_KEY: {}}
        )

    run_concurrently(
        warehouse.spark,
        *(partial(rebuild_staging_table, spec) for spec in SOURCE_TABLES.values()),
    )
    # Update the indexes first, because publishing reads the chargeback index.
    update_indexes(warehouse)
    publish(warehouse)
