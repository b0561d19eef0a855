"""The landing zone: daily extracts of a source table, stored as CSV files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from daybook.functions.records import split_records
from daybook.model import LANDED_LINES, PAGE_ROWS, TableSpec
from daybook.sources.files import FILE_STREAM_OPTIONS
from daybook.sources.table import DayPartitionFolders, create_empty_df

# RFC 4180 with a header. Spark's defaults would trim whitespace, escape quotes with backslashes and
# truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Landing(Protocol):
    """Landed files for one table, grouped by extract day."""

    @property
    def extracts(self) -> dict[date, str]:
        """A version token per extract day, including empty days, that changes with its files."""

    def lines(self, days: Collection[date] | None = None) -> DataFrame: ...


def compute_daily_digests(df: DataFrame) -> dict[date, str]:
    """Return a digest of the rows for each `extract_day`, sorted by day."""
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("*"))))
    return dict(sorted(df.groupBy("extract_day").agg(digest).dropna().collect()))


class LandingZone(DayPartitionFolders):
    """Immutable landed files, from which a load can be replayed or resumed at any time."""

    @property
    def extracts(self) -> dict[date, str]:
        entries = sorted(self.progress.get("extracts", {}).items())
        return {date.fromisoformat(day): write for day, write in entries}

    def land(
        self, df: DataFrame, days: Collection[date], rows_per_file: int = PAGE_ROWS
    ) -> None:
        """Replace the given days' files with `df`. Each task writes its own, without a shuffle."""
        writer = self._with_day(df).write.format("csv").options(**CSV_OPTIONS)
        draft = self._draft(writer.option("maxRecordsPerFile", rows_per_file))
        extracts = self.progress.get("extracts", {}) | {
            day.isoformat(): draft for day in days
        }
        self.commit(draft, replacing=days, progress={"extracts": extracts})

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read landed files with the declared schema, failing fast on malformed records."""
        reader = self.spark.read.format("csv").options(**CSV_OPTIONS)
        strict_reader = reader.options(multiLine="true", mode="FAILFAST")
        return self._load(strict_reader, self.spec.types, days).drop("day")

    def files(self, days: Collection[date] | None = None) -> list[str]:
        return sorted(self.read(days).inputFiles())

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the landed records as raw text, with their file names and line numbers."""
        if not self.folders(days):
            return create_empty_df(self.spark, LANDED_LINES.types)
        reader = self.spark.read.format("text").option("wholetext", "true")
        files = self._load(reader, {"value": "string"}, days)
        select_exprs = (
            "_metadata.file_path AS path",
            "day AS extract_day",
            "value AS content",
        )
        return _split_files_into_lines(files.selectExpr(*select_exprs), self.spec)


@dataclass(frozen=True)
class DropFolder:
    """Files delivered atomically by an external program as `stg_<table>_<day>_<page>.csv`.

    A task loads an entire file into memory, so reads fail if a file exceeds `max_file_bytes`. A day
    with no rows is delivered as a header-only file.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    max_file_bytes: int = 2**28

    @property
    def extracts(self) -> dict[date, str]:
        """Daily digests of file paths, sizes and modification times. No files are opened."""
        return compute_daily_digests(self._files(self.spark.read, "*").drop("content"))

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        day_glob = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
        return self._lines(self._files(self.spark.read, day_glob))

    def stream(self) -> DataFrame:
        """Stream the lines of all files as they arrive."""
        return self._lines(
            self._files(self.spark.readStream.options(**FILE_STREAM_OPTIONS), "*")
        )

    def _files(
        self, reader: DataFrameReader | DataStreamReader, day_glob: str
    ) -> DataFrame:
        prefix = f"stg_{self.spec.name}"
        files = reader.load(
            self.path,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter=f"{prefix}_{day_glob}_*.csv",
        )
        day = F.regexp_extract("path", rf"/{prefix}_(\d{{4}}-\d\d-\d\d)_[^/]*$", 1)
        return files.withColumn("extract_day", day.try_cast("date"))

    def _lines(self, files: DataFrame) -> DataFrame:
        within_limit = F.col("length") <= self.max_file_bytes
        error_message = F.concat(
            "path", F.lit(f" has over {self.max_file_bytes} bytes; split it")
        )
        contents = files.filter(within_limit).select(
            "path", "extract_day", F.col("content").cast("string")
        )
        # This branch fails based on the file's size metadata, before any content is read.
        oversized = files.filter(~within_limit).select(
            "path", "extract_day", F.raise_error(error_message)
        )
        return _split_files_into_lines(contents.union(oversized), self.spec)


def _split_files_into_lines(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Split files (`path`, `extract_day`, `content`) into lines. Each file is one extract page."""
    records = F.posexplode(split_records("content", len(spec.types))).alias(
        "index", "line"
    )
    return files.select("path", "extract_day", records).selectExpr(
        "path AS file_name", "bigint(index + 1) AS line_no", "extract_day", "line"
    )
