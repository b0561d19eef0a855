"""Tests for day-partitioned tables, landing files, scratch storage and the source database."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from daybook.model import CURRENCIES, TRANSACTIONS, TableSpec
from daybook.sources import scratch
from daybook.sources.days import ConcurrentWriteError
from daybook.sources.landing import DropFolder
from daybook.sources.snapshot import WorkingCopy
from daybook.sources.table import get_partition_sizes
from tests.builders import (
    DAY,
    LOGICAL_DATE,
    parse_timestamp,
    export,
    make_df,
    landed,
    payment,
    rate,
)
from tests.comparison import assert_same_rows
from tests.faults import settings

LAST_YEAR_PAYMENT = payment("last year", "2021-10-15 12:00")


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_empty_overwrite_clears_only_target_partition(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    table.write(
        make_df(spark, [payment("old"), LAST_YEAR_PAYMENT, payment("undated", None)])
    )
    table.write(make_df(spark, []), replacing=[DAY])
    assert_same_rows(
        warehouse.staging(TRANSACTIONS).read(),
        [LAST_YEAR_PAYMENT, payment("undated", None)],
    )


def test_commit_is_atomic_with_snapshot_isolation(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    table.write(make_df(spark, [payment("old")]))
    draft = table.draft(make_df(spark, [payment("new")]))
    pre_commit_table = warehouse.staging(TRANSACTIONS)
    table.commit(draft, replacing=[DAY])
    assert_same_rows(pre_commit_table.read(), [payment("old")])
    assert_same_rows(warehouse.staging(TRANSACTIONS).read(), [payment("new")])
    first_version = f"{table.path}/_versions/000000000001.json"
    assert table.superseded() == [*pre_commit_table.folders(), first_version]


def test_direct_parquet_read_fails_instead_of_returning_superseded_data(
    spark, warehouse
):
    table = warehouse.staging(TRANSACTIONS)
    for _ in range(2):
        table.write(make_df(spark, [payment("a")]), replacing=[DAY])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_second_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.staging(TRANSACTIONS)
    second_writer = warehouse.staging(TRANSACTIONS)
    first_writer.write(make_df(spark, [payment("first")]), replacing=[DAY])
    with pytest.raises(ConcurrentWriteError):
        second_writer.write(make_df(spark, [payment("second")]), replacing=[DAY])
    assert_same_rows(warehouse.staging(TRANSACTIONS).read(), [payment("first")])


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    rows = [payment("a"), payment("b"), LAST_YEAR_PAYMENT]
    for row in rows:
        table.append(make_df(spark, [row]))
    unchanged_dirs = table.folders([date(2021, 10, 15)])
    table.compact(most_folders=1)
    assert (
        table.folders() == [*unchanged_dirs, *table.folders([DAY])]
        and len(table.folders()) == 2
    )
    assert_same_rows(table.read(), rows)


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    spec = TableSpec("visits", {"seen": "date"}, time_column="seen")
    date_expr = f"date_add(DATE '{DAY}', int(if(id % 100 = 0, id % 7 + 1, 0))) AS seen"
    df = spark.range(0, 200_000, 1, 16).selectExpr(date_expr)
    table = warehouse.derived(spec)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(df, get_partition_sizes(df, "seen"))
    assert len(table.read([DAY]).inputFiles()) > 1
    assert len(table.read([LOGICAL_DATE]).inputFiles()) == 1
    assert table.read().count() == 200_000


def test_working_copy_reads_from_snapshot_until_partition_is_overwritten(
    spark, tmp_path
):
    snapshot_df = make_df(
        spark, [payment("old"), LAST_YEAR_PAYMENT, payment("undated", None)]
    )
    working_copy = WorkingCopy(spark, str(tmp_path), TRANSACTIONS, snapshot_df)
    working_copy.write(make_df(spark, [payment("new")]), replacing=[DAY])
    reopened = WorkingCopy(spark, str(tmp_path), TRANSACTIONS, snapshot_df)
    assert_same_rows(
        reopened.read(), [payment("new"), LAST_YEAR_PAYMENT, payment("undated", None)]
    )
    reopened.replace_all(make_df(spark, []))
    assert reopened.read().isEmpty() and reopened.days == []


def test_landing_files_are_discovered_by_table_and_day(spark, tmp_path):
    expected = landed([payment("two\nlines"), "", payment("b")])
    other_files = [
        landed([LAST_YEAR_PAYMENT], day=date(2021, 10, 15)),
        landed([rate("1")], CURRENCIES),
    ]
    for lines in (expected, *other_files):
        (tmp_path / lines[0][0]).write_bytes(
            "".join(f"{line[3]}\r\n" for line in lines).encode()
        )
    folder = DropFolder(spark, str(tmp_path), TRANSACTIONS)
    assert list(folder.extracts) == [date(2021, 10, 15), DAY]
    actual = [(local(uri).name, *rest) for uri, *rest in folder.lines([DAY]).collect()]
    assert_same_rows(actual, expected)
    assert folder.lines([LOGICAL_DATE]).isEmpty()
    with pytest.raises(Exception, match="has over 10 bytes"):
        DropFolder(spark, str(tmp_path), TRANSACTIONS, max_file_bytes=10).lines(
            [DAY]
        ).collect()


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.temporary_tables():
        temp_file = local(scratch.materialize(spark.range(1)).inputFiles()[0])
        with scratch.lasting_tables():
            retained_df = scratch.materialize(spark.range(3))
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not temp_file.exists() and retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
