"""A read-only folder with a Parquet export of each layer of the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import UNDATED, is_in_days, on_days, partition_day
from daybook.model import (
    CURRENCIES,
    GLOBAL_METRICS,
    LANDED_LINES,
    TRANSACTIONS,
    TableSpec,
)
from daybook.sources.files import FILE_STREAM_OPTIONS
from daybook.sources.landing import compute_daily_digests
from daybook.sources.table import (
    DayPartitionedTable,
    UnpartitionedTable,
    get_partition_sizes,
)


@dataclass(frozen=True)
class Snapshot:
    """Reads the `src_<table>`, `csv_<table>`, `stg_<table>` and `mart_published` exports.

    Each export is a file or folder named `<name>.parquet` and is read with its declared schema.
    """

    spark: SparkSession
    folder: str

    def source(self, spec: TableSpec) -> UnpartitionedTable:
        return UnpartitionedTable(self._read(f"src_{spec.name}", spec), spec)

    def landing(self, spec: TableSpec) -> ExportedLanding:
        return ExportedLanding(self._read(f"csv_{spec.name}", LANDED_LINES))

    def staging(self, spec: TableSpec) -> UnpartitionedTable:
        return UnpartitionedTable(self._read(f"stg_{spec.name}", spec), spec)

    @property
    def source_transactions(self) -> DataFrame:
        return self.source(TRANSACTIONS).read()

    @property
    def source_rates(self) -> DataFrame:
        return self.source(CURRENCIES).read()

    @property
    def staged_transactions(self) -> DataFrame:
        return self.staging(TRANSACTIONS).read()

    @property
    def staged_rates(self) -> DataFrame:
        return self.staging(CURRENCIES).read()

    @property
    def published_mart(self) -> DataFrame:
        return self._read("mart_published", GLOBAL_METRICS)

    def source_stream(self, spec: TableSpec) -> DataFrame:
        return self._stream(f"src_{spec.name}", spec)

    def staging_stream(self, spec: TableSpec) -> DataFrame:
        return self._stream(f"stg_{spec.name}", spec)

    def landing_stream(self, spec: TableSpec) -> DataFrame:
        return self._stream(f"csv_{spec.name}", LANDED_LINES)

    def _read(self, name: str, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stream(self, name: str, spec: TableSpec) -> DataFrame:
        reader = self.spark.readStream.schema(spec.schema)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.options(**FILE_STREAM_OPTIONS).parquet(pattern)


@dataclass(frozen=True)
class ExportedLanding:
    """Landing files that were exported as one row per line."""

    rows: DataFrame

    @cached_property
    def extracts(self) -> dict[date, str]:
        return compute_daily_digests(self.rows)

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        return UnpartitionedTable(self.rows, LANDED_LINES).read(days)


class WorkingCopy(DayPartitionedTable):
    """A writable overlay on a read-only export, without an upfront copy.

    Each day is read from the export until a job replaces it, so only changed days are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, export: DataFrame
    ):
        super().__init__(spark, path, spec)
        self._export = export

    @property
    def days(self) -> list[date]:
        export_days = (
            set(get_partition_sizes(self._export, self.spec.time_column))
            - self._replaced
        )
        return sorted(export_days.union(self.written_days))

    def read_with_day(self, days: Collection[date] | None = None) -> DataFrame:
        overlay_df = super().read_with_day(days)
        time_column = self.spec.time_column
        if days is None:
            export_filter = ~is_in_days(partition_day(time_column), self._replaced)
        elif not (export_days := set(days) - self._replaced):
            return overlay_df
        elif UNDATED in export_days:
            export_filter = is_in_days(partition_day(time_column), export_days)
        else:
            export_filter = on_days(time_column, export_days)
        return overlay_df.unionByName(
            self._with_day(self._export.filter(export_filter))
        )

    def commit(
        self,
        draft: str,
        replacing: Iterable[date],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        replacing = set(replacing)
        replaced_days = sorted(day.isoformat() for day in self._replaced | replacing)
        super().commit(
            draft, replacing, {**(progress or {}), "replaced_days": replaced_days}
        )

    @property
    def _replaced(self) -> set[date]:
        return set(map(date.fromisoformat, self.progress.get("replaced_days", ())))
