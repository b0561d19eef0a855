"""Working space in the cluster's shared folder, `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.functions.columns import alias_columns
from daybook.session import defaults
from daybook.sources.files import ManagedFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Concurrent writers let a task write a few partitions without buffering and sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
    )


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="daybook-")


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder for output that outlives the job."""
    return f"{get_shared_folder(spark)}/daybook-{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back, using `spark` if given.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size
    statistics for broadcast decisions. The files are deleted when the enclosing `temporary_tables`
    block exits, or at application exit if there is none.

    `split_by` lists low-cardinality columns to partition by, enabling partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark))
    tracked_folders = _temp_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    if split_by:
        with defaults(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
            rows.write.partitionBy(*split_by).parquet(folder.path)
    else:
        rows.write.parquet(folder.path)
    if tracked_folders is None:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame,
    spark: SparkSession | None = None,
    /,
    split_by: Sequence[str] = (),
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute small aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, *alias_columns(metrics)), spark, split_by
        ),
        observation.get,
    )


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside the block."""
    tracked_folders: list[ManagedFolder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def lasting_tables() -> Iterator[None]:
    """Exempt results from `temporary_tables` cleanup so that the caller can still read them."""
    token = _temp_folders.set(None)
    try:
        yield
    finally:
        _temp_folders.reset(token)
