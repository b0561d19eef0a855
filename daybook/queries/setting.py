"""Scratch warehouses and default logical dates for the jobs that the queries run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from daybook.plans.warehouse import Warehouse
from daybook.sources.scratch import generate_output_path
from daybook.sources.snapshot import Snapshot

LOGICAL_DATE = date(2022, 10, 16)
FIRST_LOGICAL_DATE = date(2022, 10, 1)
LAST_LOGICAL_DATE = date(2022, 11, 1)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, generate_output_path(spark, "warehouse"))


def create_working_copy(snapshot: Snapshot) -> Warehouse:
    """Create an isolated warehouse with staging and the mart initialized from the snapshot."""
    return Warehouse(
        snapshot.spark,
        generate_output_path(snapshot.spark, "warehouse"),
        origin=snapshot,
    )
