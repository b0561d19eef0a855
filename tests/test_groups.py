"""Tests that skewed groups split across tasks produce the same rows as a plain window."""

from __future__ import annotations

from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.operators.groups import LARGE_GROUP_SETTING, GroupedRows, exact_percentiles
from daybook.queries.catalog import QUERIES
from tests.builders import make_df, payment
from tests.comparison import REFERENCE_SQL, assert_matches_sql, assert_same_rows
from tests.faults import settings

AMOUNTS_BY_KEY = {
    "hot": Random(0).choices(range(40), k=300),
    None: [7] * 200,
    **{f"small {i}": list(range(i % 4 + 1)) for i in range(40)},
}
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    LARGE_GROUP_SETTING: "20000",
}


@pytest.fixture(autouse=True)
def every_hot_group_is_spread(spark):
    with settings(spark, {LARGE_GROUP_SETTING: "2"}):
        yield


@pytest.fixture
def rows(spark):
    payments = [
        payment(key, amount=amount)
        for key in AMOUNTS_BY_KEY
        for amount in AMOUNTS_BY_KEY[key]
    ]
    return make_df(spark, Random(0).sample(payments, len(payments))).select(
        "operation_id", "amount"
    )


def test_row_number_lag_lead_and_first_follow_sort_order(rows):
    groups = GroupedRows.of(rows, "operation_id")
    amount = F.col("amount")
    assert_same_rows(
        groups.large.select("operation_id").distinct(), [("hot",), (None,)]
    )
    ordered = groups.in_order("amount")
    actual = (
        ordered.with_previous(before=amount)
        .with_next(after=amount)
        .with_first(first=amount)
    )
    expected = []
    for key, amounts in AMOUNTS_BY_KEY.items():
        padded = [None, *sorted(amounts), None]
        expected += [
            (
                key,
                value,
                row_num,
                len(amounts),
                padded[row_num - 1],
                padded[row_num + 1],
                padded[1],
            )
            for row_num, value in enumerate(sorted(amounts), start=1)
        ]
    assert_same_rows(actual.rows, expected)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id div 4000 AS key", "id div 4000 AS value"
    )
    numbered_df = GroupedRows.of(duplicates_df, "key").in_order("value").rows
    assert len(numbered_df.inputFiles()) >= 4
    assert_same_rows(numbered_df.select("place"), zip(range(1, 4001)))


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("row_count", [1_000_000, 4_000_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, row_count):
    small_groups_df = spark.range(0, row_count, 1, 8).selectExpr("id div 3 AS key")
    with settings(spark, FEW_PARTITIONS_CONF):
        partition_sizes = count_rows_per_partition(
            GroupedRows.of(small_groups_df, "key").rows
        )
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 300_000


def test_all_large_groups_are_split_even_with_few_shuffle_partitions(spark):
    large_groups_df = spark.range(0, 1_800_000, 1, 8).selectExpr("id % 6 AS key")
    with settings(spark, FEW_PARTITIONS_CONF):
        groups = GroupedRows.of(large_groups_df, "key")
    assert groups.small.isEmpty() and groups.large.count() == 1_800_000
    assert groups.skew.tasks >= 6


def test_adds_group_total_to_every_row(rows):
    actual_df = (
        GroupedRows.of(rows, "operation_id").with_totals(total=F.sum("amount")).rows
    )
    expected = [
        (key, amount, sum(AMOUNTS_BY_KEY[key]))
        for key in AMOUNTS_BY_KEY
        for amount in AMOUNTS_BY_KEY[key]
    ]
    assert_same_rows(actual_df, expected)


def test_exact_percentiles_use_nearest_rank(rows):
    actual_df = exact_percentiles(
        rows, ("operation_id",), "amount", {"p50": 50, "p99": 99}
    )
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[ceil(len(values) * q / 100) - 1] for q in (50, 99)),
        )
        for key, values in AMOUNTS_BY_KEY.items()
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "extract_pages",
        "import_day",
        "key_violations_transactions",
        "landed_duplicate_lines",
        "load_currencies_day",
        "load_restart_after_stop",
        "load_transactions_day",
        "merge_transactions_changes",
        "operation_status_history",
        "repeated_payments",
        "settlement_time_percentiles",
        "status_transitions",
        "transfer_leg_matching",
    ],
)
def test_queries_match_reference_sql_when_groups_are_split(spark, awkward, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert_matches_sql(QUERIES[name](spark, awkward), awkward, REFERENCE_SQL[name])
