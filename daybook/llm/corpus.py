"""Helpers for keying documents, joining results back, and materialising intermediate results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.session import defaults
from daybook.sources.scratch import materialize

# Composite document key. Both columns are non-null, and `doc_key` preserves the order of ids.
DOC_KEY_COLUMNS = ("doc_key", "text_key")
MAX_DOC_ID = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, the format the Python tasks expect."""
    return text_or_empty().cast("binary").alias("text")


def key_columns() -> list[Column]:
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def nest_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in the struct `row`, and add the document key and `columns`.

    Nesting prevents name collisions with an operator's intermediate columns.
    """
    return docs.select(F.struct("*").alias("row"), *key_columns(), *columns)


def unnest_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the nested columns. Each output replaces the column of that name or is appended."""
    names = rows.schema["row"].dataType.names
    restored = [
        outputs.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return rows.select(*restored, *alias_columns(outputs))


def materialise_step(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its shuffle files."""
    with shuffle_cleanup(rows), defaults(rows.sparkSession, _COMPRESSION_CONF):
        return materialize(rows)


def shuffle_cleanup(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which each write deletes its shuffle files as soon as it succeeds."""
    return defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF)
