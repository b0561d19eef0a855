"""Plain Parquet exports for tools that read directly from a path."""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.model import TableSpec
from daybook.sources.files import Folder

_EXPORT_MARKER = "_daybook-export"


@dataclass(frozen=True)
class ExportTable:
    """A Parquet table at `<place>/<table name>`, partitioned by its date column.

    Each new version is written to `<place>/_drafts` and renamed into place once complete. Readers
    never see a partial version, but the table is briefly absent during the swap. Old versions are
    kept in `<place>/_superseded`.
    """

    spark: SparkSession
    place: str
    spec: TableSpec

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.spec.name):
            raise ValueError(f"{self.spec.name!r} is not a table name")

    def read(self) -> DataFrame:
        """Read the table directly from its path, as an external reader would."""
        return self.spark.read.parquet(f"{self.place}/{self.spec.name}").select(
            self.spec.columns
        )

    def publish(self, df: DataFrame) -> None:
        """Replace the whole table with `df`. Fail if the existing folder has no export marker."""
        root = Folder(self.spark, self.place)
        name = self.spec.name
        date_column = self.spec.time_column
        if root.has(name) and not root.has(f"{name}/{_EXPORT_MARKER}"):
            raise FileExistsError(
                f"{self.place}/{name} holds something other than an export"
            )
        version = f"{name}-{uuid4().hex}"
        draft = Folder(self.spark, f"{self.place}/_drafts/{version}")
        df = df.select(self.spec.columns)
        sorted_df = df.hint("rebalance", date_column).sortWithinPartitions(
            date_column, *self.spec.sort_by
        )
        sorted_df.write.partitionBy(date_column).parquet(draft.path)
        if not draft.names():
            # Write an empty file so that readers can still infer the schema.
            df.limit(0).write.parquet(draft.path, mode="append")
        draft.add_text(_EXPORT_MARKER, "")
        if root.has(name):
            root.move(name, f"_superseded/{version}")
        root.move(f"_drafts/{version}", name)
