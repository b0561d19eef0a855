"""Validate a batch, upsert its clean rows into staging, and record its rejects."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.functions.times import (
    parse_day_counts,
    parse_collected_days,
    at_midnight,
    collect_days,
    count_days,
    partition_day,
)
from daybook.model import TRANSACTIONS, TableSpec
from daybook.operators import cleaning
from daybook.operators.groups import Step
from daybook.operators.merging import upsert, upsert_in_turn
from daybook.operators.parsing import screen_lines
from daybook.plans.indexes import update_indexes
from daybook.plans.warehouse import Warehouse
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize_with_metrics
from daybook.sources.table import RowCountsByDay, DayPartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Deduplicated input rows, validated against staging's type, length and key constraints.

    `days` lists the partition days of the clean rows. These can differ from the extract days,
    because rows can arrive late and rounding can push timestamps into the next day. With
    `day_by_day`, each extract day is treated as a separate batch, and later batches take
    precedence. `day_counts` only affects the output file layout.

    `checked` holds the validated rows, partitioned by `part` so each step reads only what it needs:
    'rejected' for invalid rows, 'overlap' for clean rows that may overwrite each other across
    extract days, and 'rest' for all other clean rows.
    """

    spec: TableSpec
    checked: DataFrame
    rows_read: int
    rows_clean: int
    days: list[date]
    day_by_day: bool
    day_counts: RowCountsByDay

    @classmethod
    def from_lines(
        cls, lines: DataFrame, spec: TableSpec, day_by_day: bool = False
    ) -> Batch:
        return cls.check(lines, partial(screen_lines, spec=spec), spec, day_by_day)

    @classmethod
    def from_source(
        cls, df: DataFrame, spec: TableSpec, day_by_day: bool = False
    ) -> Batch:
        # Source rows never arrive late, so days overlap only where timestamps round to midnight.
        validate = partial(cleaning.screen_source, spec=spec)
        overlap = at_midnight(spec.time_column)
        return cls.check(df, validate, spec, day_by_day, overlap)

    @classmethod
    def check(
        cls,
        df: DataFrame,
        validate: Step,
        spec: TableSpec,
        day_by_day: bool = False,
        overlap: Column | bool = True,
    ) -> Batch:
        """Validate and deduplicate `df`, and materialize the result as a batch.

        `overlap` matches timestamps that can occur in multiple extract days (by default, all).
        """
        is_clean = F.isnull("reason")
        clean_day = F.when(is_clean, partition_day(spec.time_column))
        partition_label = F.when(~is_clean, "rejected").when(
            F.lit(day_by_day) & overlap, "overlap"
        )
        validated = cleaning.check_key(df, spec, validate, day_by_day)
        validated, metrics = materialize_with_metrics(
            validated.withColumn("part", partition_label.otherwise("rest")),
            split_by=["part"],
            read=F.zeroifnull(F.sum("copies")),
            clean=F.count_if(is_clean),
            days=collect_days(clean_day),
            day_counts=count_days(clean_day),
        )
        days = parse_collected_days(metrics["days"])
        day_counts = parse_day_counts(metrics["day_counts"])
        return cls(
            spec,
            validated,
            metrics["read"],
            metrics["clean"],
            days,
            day_by_day,
            day_counts,
        )

    def rows_clean_of(self, extract_day: date) -> int:
        """Return the clean row count for one of the batch's extract days."""
        if not self.day_by_day:
            return self.rows_clean
        return sum(row_count for day, row_count in self._counts if day == extract_day)

    @property
    def sizes(self) -> RowCountsByDay:
        """Approximate row counts per day partition, collected during validation."""
        return {day: self.day_counts.get(day, 0) for day in self.days}

    @cached_property
    def _counts(self) -> list[Row]:
        """Clean row counts per extract day."""
        return self.clean.groupBy("extract_day").count().collect()

    @property
    def clean(self) -> DataFrame:
        return cleaning.filter_accepted(self.checked.filter("part != 'rejected'"))

    @property
    def rejects(self) -> DataFrame:
        return cleaning.to_reject_records(
            self.checked.filter("part = 'rejected'"), self.spec
        )

    def merged_into(self, staging: DayPartitionedTable) -> DataFrame:
        """Return the contents of the batch's day partitions after the upsert.

        Both source tables' keys include the timestamp, so no other partitions are affected.
        """
        sequential_upsert = partial(
            upsert_in_turn, turn="extract_day", overlap=F.col("part") == "overlap"
        )
        merge = sequential_upsert if self.day_by_day else upsert
        return merge(staging.read(self.days), self.clean, self.spec)

    def load(
        self,
        warehouse: Warehouse,
        extract_days: Collection[date] | None,
        progress: Mapping[str, Any] | None = None,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite the rejects for `extract_days` (all days if None) and upsert the clean rows.

        Rejects are written first. Staging is then committed atomically with `progress` metadata.
        """
        staging = warehouse.staging(self.spec)
        rejects = warehouse.rejects().of(self.spec)
        reject_days = rejects.days if extract_days is None else extract_days
        draft, _ = run_concurrently(
            warehouse.spark,
            lambda: staging.draft(self.merged_into(staging), self.sizes),
            lambda: rejects.write(self.rejects, reject_days),
        )
        before_commit()
        staging.commit(draft, replacing=self.days, progress=progress)
        log.info(
            "%s: %d rows read, %d clean",
            self.spec.name,
            self.rows_read,
            self.rows_clean,
        )
        if self.spec == TRANSACTIONS:
            update_indexes(warehouse)
