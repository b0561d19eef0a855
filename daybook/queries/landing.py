"""Queries that parse and validate landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.model import CURRENCIES, TRANSACTIONS
from daybook.operators.parsing import batch_rows, fields_by_header
from daybook.reports.landing import (
    check_completeness,
    find_duplicate_lines,
    find_page_gaps,
    pages,
)
from daybook.sources.snapshot import Snapshot


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a page number and in-page row number to each source transaction with a timestamp."""
    return pages(Snapshot(spark, data_dir).source_transactions, TRANSACTIONS)


def parse_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid transaction lines into typed rows with a load ID."""
    return batch_rows(
        Snapshot(spark, data_dir).landing(TRANSACTIONS).lines(), TRANSACTIONS
    )


def parse_landed_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid exchange rate lines into typed rows with a load ID."""
    return batch_rows(Snapshot(spark, data_dir).landing(CURRENCIES).lines(), CURRENCIES)


def read_landing_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transaction fields as strings, resolving columns by name from each file's header."""
    return fields_by_header(
        Snapshot(spark, data_dir).landing(TRANSACTIONS).lines(), TRANSACTIONS
    )


def landed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction lines dropped by deduplication, each referencing the retained line."""
    return find_duplicate_lines(
        Snapshot(spark, data_dir).landing(TRANSACTIONS).lines(), TRANSACTIONS
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus landed transactions relative to the source, per extract day."""
    snapshot = Snapshot(spark, data_dir)
    return check_completeness(
        snapshot.landing(TRANSACTIONS), snapshot.source(TRANSACTIONS), TRANSACTIONS
    )


def landing_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing transaction pages and files without a header or page number."""
    return find_page_gaps(
        Snapshot(spark, data_dir).landing(TRANSACTIONS).lines(), TRANSACTIONS
    )
