"""Warehouse tables and their storage locations."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.model import GLOBAL_METRICS, OMISSIONS, REJECTS, SOURCE_TABLES, TableSpec
from daybook.sources.days import DayIndex
from daybook.sources.files import Folder
from daybook.sources.landing import LandingZone
from daybook.sources.snapshot import Snapshot, WorkingCopy
from daybook.sources.table import DayPartitionedTable


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the latest version of each table. Unwritten tables read as empty.

    Staging and the marts are stored under `root` unless `staging_place` or `marts_place` is set.
    If `origin` is set, staging and the mart start as working copies of that export.
    """

    spark: SparkSession
    root: str
    origin: Snapshot | None = None
    staging_place: str | None = None
    marts_place: str | None = None
    mart_name: str = GLOBAL_METRICS.name

    def landing(self, spec: TableSpec) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing/{spec.name}", spec)

    def staging(self, spec: TableSpec) -> DayPartitionedTable:
        path = f"{self._staging}/{spec.name}"
        if self.origin is None:
            return DayPartitionedTable(self.spark, path, spec)
        return WorkingCopy(self.spark, path, spec, self.origin.staging(spec).read())

    def rejects(self) -> RejectTable:
        return RejectTable(self.spark, f"{self._staging}/{REJECTS.name}")

    def mart(self) -> DayPartitionedTable:
        path = f"{self._marts}/{self.mart_name}"
        if self.origin is None:
            return DayPartitionedTable(self.spark, path, GLOBAL_METRICS)
        return WorkingCopy(self.spark, path, GLOBAL_METRICS, self.origin.published_mart)

    def omissions(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self._marts}/{OMISSIONS.name}", OMISSIONS
        )

    def derived(self, spec: TableSpec) -> DayPartitionedTable:
        """Open a derived table maintained by a batch job or stream."""
        return DayPartitionedTable(self.spark, f"{self.root}/derived/{spec.name}", spec)

    def create_views(self) -> None:
        """Register the current staging, reject, mart and omissions tables as temporary views."""
        staging_tables = {
            name: self.staging(spec) for name, spec in SOURCE_TABLES.items()
        }
        mart_tables = {self.mart_name: self.mart(), OMISSIONS.name: self.omissions()}
        for name, table in {
            **staging_tables,
            REJECTS.name: self.rejects(),
            **mart_tables,
        }.items():
            table.read().createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List obsolete paths in all tables. A retention job may delete them while no job runs."""
        parent_paths = {
            f"{self.root}/landing",
            f"{self.root}/derived",
            self._staging,
            self._marts,
        }
        folders = (
            Folder(self.spark, parent)
            for parent in [*sorted(parent_paths), self.rejects().path]
        )
        table_paths = (
            f"{folder.path}/{name}" for folder in folders for name in folder.names()
        )
        return [
            obsolete_path
            for path in table_paths
            for obsolete_path in DayIndex(self.spark, path).superseded()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    @property
    def _staging(self) -> str:
        return self.staging_place or f"{self.root}/staging"

    @property
    def _marts(self) -> str:
        return self.marts_place or f"{self.root}/marts"


@dataclass(frozen=True)
class RejectTable:
    """The reject table shared by all loads, partitioned by source table and extract day.

    Each load commits only its own source table's partition, so loads can run concurrently.
    """

    spark: SparkSession
    path: str

    def of(self, spec: TableSpec) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.path}/{spec.name}", REJECTS)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        partitions = (self.of(spec).read(days) for spec in SOURCE_TABLES.values())
        return reduce(DataFrame.unionByName, partitions)
