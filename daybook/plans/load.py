"""Load landing files into staging."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.times import (
    parse_collected_days,
    date_literal,
    get_target_day,
    get_target_days,
)
from daybook.model import TableSpec, get_source_table
from daybook.operators.parsing import parse_lines
from daybook.plans.batch import Batch
from daybook.plans.warehouse import Warehouse
from daybook.sources.landing import Landing
from daybook.sources.scratch import temporary_tables
from daybook.sources.table import UnpartitionedTable, day_rows

log = logging.getLogger(__name__)

# Number of pending days loaded per staging commit. An interruption loses at most this much work.
DAYS_PER_COMMIT = 7
# Staging progress key that tracks each day's loaded extract and its merged row count.
LOADED_EXTRACTS_KEY = "loaded_extracts"


class LoadStoppedError(RuntimeError):
    """Raised when a load is stopped on request. A rerun resumes with the uncommitted batches."""


class NotExtractedError(LookupError):
    """Raised before any write when a day has no completed extract, not even an empty one."""


@temporary_tables()
def load_day(
    warehouse: Warehouse,
    table_name: str,
    logical_date: date,
    landing: Landing | None = None,
) -> int:
    """Validate, deduplicate and upsert the target day's landing files; return the merged row count.

    Reads from the warehouse's landing zone unless `landing` is provided.
    """
    spec = get_source_table(table_name)
    day = get_target_day(logical_date)
    landing = landing or warehouse.landing(spec)
    if (extract := landing.extracts.get(day)) is None:
        raise NotExtractedError(f"{table_name} of {day} has not been extracted")
    return load_extracts(warehouse, spec, landing, {day: extract}).rows_clean


def load_extracts(
    warehouse: Warehouse,
    spec: TableSpec,
    landing: Landing,
    extracts: Mapping[date, str],
    before_commit: Callable[[], None] = lambda: None,
) -> Batch:
    """Load extracts in day order, marking them as loaded in the same commit as their rows."""
    batch = Batch.from_lines(
        landing.lines(extracts), spec, day_by_day=len(extracts) > 1
    )
    progress_entries = {
        day.isoformat(): {"extract": extract, "rows": batch.rows_clean_of(day)}
        for day, extract in extracts.items()
    }
    batch.load(
        warehouse,
        extracts,
        {LOADED_EXTRACTS_KEY: _get_loaded_extracts(warehouse, spec) | progress_entries},
        before_commit,
    )
    return batch


def load_waiting(
    warehouse: Warehouse,
    table_name: str,
    landing: Landing | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
    stop_requested: Callable[[list[date]], bool] = lambda days: False,
    wanted: Callable[[date], bool] = lambda day: True,
) -> list[date]:
    """Incrementally load each day that matches `wanted` and has unloaded files, oldest first.

    A day becomes pending again when it receives another page or a new extract, and is then reloaded
    in full. An interruption never loses or duplicates data. `stop_requested` is called with the
    current batch's days just before each commit. Returns the days loaded by this call.
    """

    def raise_if_stop_requested(days: list[date]) -> None:
        if stop_requested(days):
            raise LoadStoppedError(f"stopped while loading {table_name} from {days[0]}")

    spec = get_source_table(table_name)
    landing, loaded_extracts = landing or warehouse.landing(spec), _get_loaded_extracts(
        warehouse, spec
    )
    pending_extracts = {
        day: extract
        for day, extract in landing.extracts.items()
        if wanted(day)
        and loaded_extracts.get(day.isoformat(), {}).get("extract") != extract
    }
    for extracts in map(dict, batched(pending_extracts.items(), days_per_commit)):
        with temporary_tables():
            check_for_stop = partial(raise_if_stop_requested, list(extracts))
            load_extracts(
                warehouse, spec, landing, extracts, before_commit=check_for_stop
            )
        log.info("finished %s from %s to %s", table_name, min(extracts), max(extracts))
    return list(pending_extracts)


def load_range(
    warehouse: Warehouse,
    table_name: str,
    first_logical_date: date,
    last_logical_date: date,
    landing: Landing | None = None,
) -> DataFrame:
    """Load the target days in a single pass, skipping those that have not been extracted.

    Returns one row per `day` with its `outcome` ('loaded' or 'refused'), the `rows_merged` from its
    latest extract, and `staged_after`, its staging row count after all loads.
    """
    spec = get_source_table(table_name)
    days = get_target_days(first_logical_date, last_logical_date)
    load_waiting(
        warehouse, table_name, landing, len(days), wanted=set(days).__contains__
    )
    loaded_extracts = _get_loaded_extracts(warehouse, spec)
    merged_counts = F.lit(
        [loaded_extracts.get(day.isoformat(), {}).get("rows") for day in days]
    )
    rows_merged = F.get(
        merged_counts.cast("array<bigint>"), F.datediff("day", date_literal(days[0]))
    )
    staged_counts = UnpartitionedTable(
        warehouse.staging(spec).read(days), spec
    ).rows_per_day()
    return (
        day_rows(warehouse.spark, days)
        .join(staged_counts, "day", "left")
        .select(
            "day",
            F.when(rows_merged.isNull(), "refused")
            .otherwise("loaded")
            .alias("outcome"),
            rows_merged.alias("rows_merged"),
            F.zeroifnull("row_count").alias("staged_after"),
        )
    )


def get_loaded_days(warehouse: Warehouse, table_name: str) -> list[date]:
    """Return the days that have an extract loaded into staging."""
    return parse_collected_days(
        _get_loaded_extracts(warehouse, get_source_table(table_name))
    )


def _get_loaded_extracts(warehouse: Warehouse, spec: TableSpec) -> dict[str, dict]:
    return warehouse.staging(spec).progress.get(LOADED_EXTRACTS_KEY, {})


def record_bad_lines(
    warehouse: Warehouse, table_name: str, landing: Landing | None = None
) -> None:
    """Write all unparseable landing file lines to the reject table, without loading staging.

    Key violations recorded by earlier loads are preserved.
    """
    spec = get_source_table(table_name)
    landing = landing or warehouse.landing(spec)
    rejects = warehouse.rejects().of(spec)
    bad_lines = parse_lines(landing.lines(), spec).filter(all_not_null("reason"))
    parse_rejects = bad_lines.withColumns(
        {"table_name": F.lit(spec.name), "copies": F.lit(1)}
    )
    reject_days = (
        set(rejects.days).intersection(landing.extracts) if rejects.days else set()
    )
    retained_rejects = rejects.read(reject_days).filter(F.isnull("file_name"))
    rejects.write(
        retained_rejects.unionByName(parse_rejects.select(retained_rejects.columns)),
        reject_days,
    )
