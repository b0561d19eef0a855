"""Helpers for running Python on executors, which need numpy and Arrow but not daybook installed."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.llm.grams import Batches
from daybook.sources.files import ManagedFolder
from daybook.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], added_schema: str
) -> DataFrame:
    """Apply a batch function that drops `text` and appends the columns in `added_schema` (DDL)."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    return map_batches(df, func, schema)


def make_arrow_udf(func: Callable, return_type: str):
    """Create a UDF from a function that takes and returns Arrow arrays."""
    _ship_library(SparkSession.active().sparkContext)
    return F.arrow_udf(func, return_type)


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip the package source and distribute it to the executors, once per application."""
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = ManagedFolder(spark, get_shared_folder(spark))
    folder.add_bytes("daybook-tasks.zip", buffer.getvalue())
    folder.remove_at_exit()
    context.addPyFile(f"{folder.path}/daybook-tasks.zip")
