"""A content-addressed archive of WARC records.

Crawls often fetch identical content, so payloads are deduplicated and keyed by SHA-256. Each
record's header is stored verbatim in a separate table. Joining the two restores the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.corpus import shuffle_cleanup
from daybook.operators.joins import lookup_join
from daybook.sources.files import Folder

_TABLES = {
    "payloads": "address binary, payload binary",
    "heads": "head binary, address binary",
}


def content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """Two Parquet tables under `path`. Single writer only. A new path reads as an empty archive."""

    spark: SparkSession
    path: str

    def add_records(self, records: DataFrame) -> None:
        """Append records (`head`, `payload`), keeping duplicates. Nulls become empty bytes."""
        head, payload = (
            F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "payload")
        )
        heads = records.select(head, content_address(payload).alias("address"))
        self.add(heads, records.select(payload))

    def add(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Append headers (`head`, `address`) and any payloads (`payload`) not already stored.

        Payloads are deduplicated by content and their addresses computed from it. They are written
        first, so an interrupted job never leaves a record without its payload.
        """
        deduped = payloads.select("payload").distinct()
        hashed = deduped.select(
            content_address(F.col("payload")).alias("address"), "payload"
        )
        self._append("payloads", hashed.join(self.payloads(), "address", "left_anti"))
        self._append("heads", heads.select("head", "address"))

    def records(self) -> DataFrame:
        """Every record (`head`, `payload`). Reading fails on a payload that is lost or altered."""
        joined = lookup_join(self.heads(), self.payloads(), ["address"])
        message = F.concat(
            F.lit("the archive has lost or altered payload "), F.hex("address")
        )
        payload = F.when(
            content_address(F.col("payload")) == F.col("address"), F.col("payload")
        )
        return joined.select(
            "head", payload.otherwise(F.raise_error(message)).alias("payload")
        )

    def heads(self) -> DataFrame:
        return self._read("heads")

    def payloads(self) -> DataFrame:
        return self._read("payloads")

    def _read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(_TABLES[table])
        if Folder(self.spark, f"{self.path}/{table}").last_name("*.parquet"):
            return reader.parquet(f"{self.path}/{table}")
        return reader.parquet().limit(0)

    def _append(self, table: str, df: DataFrame) -> None:
        with shuffle_cleanup(df):
            df.write.parquet(f"{self.path}/{table}", mode="append", compression="zstd")
