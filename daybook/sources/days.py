"""Atomic replacement of a table's day partitions.

Overwriting partitions in place deletes each old partition before moving the new one in. A failure
in between loses the partition, and one with no new rows is never cleared. Instead, Spark writes
every change to a new folder, and a small manifest lists the folders that make up each day::

    <table>/_data/write=<id>/day=<yyyy-mm-dd>/part-*
    <table>/_versions/<number>.json

Both folders are hidden, so reading the table path directly fails instead of double-counting
replaced days. Nothing is overwritten or deleted; `superseded` lists what retention jobs may remove.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from daybook.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the table after it was opened. Safe to rerun."""


class DayIndex:
    """Maps each day to its folders, as of when this instance was opened or last committed.

    `progress` holds metadata, such as which batches have been written. It is committed atomically
    with the data, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.data_path = f"{self.path}/_data"
        self._versions = Folder(spark, f"{self.path}/_versions")
        latest_file = self._versions.last_name("[0-9]*.json")
        manifest = (
            json.loads(self._versions.read_text(latest_file)) if latest_file else {}
        )
        self._version: int = manifest.get("version", 0)
        self._writes: dict[str, list[str]] = manifest.get("days", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})

    @property
    def written_days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._writes))

    @property
    def stamps(self) -> dict[str, str]:
        """A version token per ISO date that changes whenever that day's data changes."""
        return {day: writes[-1] for day, writes in self._writes.items()}

    def folders(self, days: Collection[date] | None = None) -> list[str]:
        """Return the partition folders for the given days, or for the whole table."""
        iso_dates = self._writes if days is None else {day.isoformat() for day in days}
        return [
            f"{self.data_path}/{write}/day={iso_date}"
            for iso_date in sorted(iso_dates)
            for write in self._writes.get(iso_date, ())
        ]

    def new_draft(self) -> str:
        """Generate a draft folder name. The folder is invisible to readers until committed."""
        return f"write={uuid4().hex}"

    def commit(
        self,
        draft: str,
        replacing: Iterable[date],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing` and add those of a fully written draft."""
        dropped_days = {day.isoformat() for day in replacing}
        writes = {
            day: folders
            for day, folders in self._writes.items()
            if day not in dropped_days
        }
        for name in Folder(self.spark, f"{self.data_path}/{draft}").names():
            day = name.removeprefix("day=")
            writes[day] = [*writes.get(day, ()), draft]
        version = self._version + 1
        progress = {**self.progress, **(progress or {})}
        manifest = {"version": version, "days": writes, "progress": progress}
        try:
            self._versions.add_text(
                _format_version_filename(version), json.dumps(manifest, sort_keys=True)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job"
            ) from exc
        self._version, self._writes, self.progress = version, writes, progress

    def superseded(self) -> list[str]:
        """List old manifests and partition folders that were replaced or never committed."""
        all_folders = {
            f"{self.data_path}/{write}/{day}"
            for write in Folder(self.spark, self.data_path).names()
            for day in Folder(self.spark, f"{self.data_path}/{write}").names()
        }
        old_manifests = (
            name
            for name in self._versions.names()
            if name < _format_version_filename(self._version)
        )
        unused_folders = sorted(all_folders - set(self.folders()))
        return [
            *unused_folders,
            *(f"{self._versions.path}/{name}" for name in old_manifests),
        ]


def _format_version_filename(version: int) -> str:
    return f"{version:012d}.json"
