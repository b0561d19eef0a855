"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from daybook.model import TRANSACTIONS
from daybook.operators.cleaning import check_key, screen_source
from daybook.operators.groups import SkewProfile
from daybook.operators.joins import lookup_join, salt_for_grid_join
from daybook.operators.parsing import screen_lines
from daybook.queries.catalog import QUERIES
from daybook.reports.lifecycle import summarize_status_transitions
from daybook.sources.snapshot import Snapshot
from tests.builders import DAY, make_df, payment
from tests.comparison import assert_same_rows
from tests.faults import settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_day_filter_is_pushed_down_as_range_predicate(spark, awkward, plan):
    plan_text = plan(Snapshot(spark, awkward).source(TRANSACTIONS).read([DAY]))
    assert "GreaterThanOrEqual(transaction_dt,2022-10-15T00:00)" in plan_text
    assert "LessThan(transaction_dt,2022-10-16T00:00)" in plan_text


def test_reading_one_day_prunes_other_partitions(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    table.write(make_df(spark, [payment("a"), payment("b", "2021-10-15")]))
    (path,) = table.read([DAY]).inputFiles()
    assert f"day={DAY}" in path


def test_chargeback_scan_uses_column_pruning_and_predicate_pushdown(
    spark, awkward, plan
):
    plan_text = plan(QUERIES["global_metrics_latest_rate"](spark, awkward))
    assert "LeftAnti" in plan_text and "EqualTo(status,chargeback)" in plan_text
    assert "ReadSchema: struct<operation_id:string,status:string>" in plan_text
    assert "country" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "global_metrics_latest_rate",
        "settled_usd_as_of",
        "chargeback_rate_by_payee",
        "read_landing_by_header",
        "rolling_active_payers",
        "open_operations_by_day",
        "unusual_operations",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_join_or_python_udf(
    spark, awkward, plan, name
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python", plan(QUERIES[name](spark, awkward))
        )


@pytest.mark.parametrize(
    "name",
    [
        "dedup_transactions",
        "merge_transactions_changes",
        "landed_duplicate_lines",
        "operation_status_history",
    ],
)
def test_full_rows_are_shuffled_once(spark, awkward, plan, name):
    assert count_shuffles(plan(QUERIES[name](spark, awkward))) == 1


@pytest.mark.parametrize("day_by_day", [False, True])
def test_batch_validation_uses_one_shuffle(spark, awkward, plan, day_by_day):
    snapshot = Snapshot(spark, awkward)
    inputs = {
        screen_source: snapshot.source_transactions,
        screen_lines: snapshot.landing(TRANSACTIONS).lines(),
    }
    for validator, df in inputs.items():
        checked_df = check_key(
            df, TRANSACTIONS, partial(validator, spec=TRANSACTIONS), day_by_day
        )
        assert count_shuffles(plan(checked_df)) == 1


def test_status_transitions_do_not_reshuffle_non_skewed_keys(spark, plan):
    events_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "if(id < 100000, 'hot', string(id div 2)) AS operation_id",
        "if(id % 2 = 0, 'queued', 'done') AS status",
        f"TIMESTAMP_NTZ '{DAY}' + id * INTERVAL '0.125' SECOND AS transaction_dt",
    )
    transitions_df = summarize_status_transitions(events_df)
    # Only the hot-key branch of the union may be shuffled by operation and transition.
    assert (
        len(re.findall(r"Exchange \(\d+\)", plan(transitions_df).partition("Union")[0]))
        == 1
    )
    assert_same_rows(
        transitions_df,
        [
            (DAY, "start", "queued", 250_001, 250_001, None, None),
            (DAY, "queued", "done", 300_000, 250_001, 0.125, 0.125),
            (DAY, "done", "queued", 49_999, 1, 0.125, 0.125),
        ],
    )


def test_top_payers_uses_partial_window_group_limit(spark, awkward, plan):
    assert "row_number(), 10, Partial" in plan(
        QUERIES["top_payers_per_day"](spark, awkward)
    )


def test_lookup_join_between_aggregations_splits_skewed_partition(spark, plan):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(100).groupBy(F.expr("id % 10 AS key")).count()
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        agg_df = (
            lookup_join(df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("x"), F.max("count"))
        )
        assert len(agg_df.collect()) == 40_001
        assert "skew=true" in plan(agg_df)


def test_salting_distributes_hot_key_and_joins_each_pair_once(spark):
    df = spark.range(1000).selectExpr("id", "1000 AS crowd")
    left_df, right_df = salt_for_grid_join(df, "id", df, "id")
    cell_counts = left_df.join(right_df, "cell").groupBy("cell").count().collect()
    assert (
        len(cell_counts) >= 8
        and sum(pair_count for _, pair_count in cell_counts) == 1000**2
    )


@pytest.mark.parametrize(
    "name", ["key_violations_transactions", "operation_current_status"]
)
def test_pure_aggregations_scan_once_and_partially_aggregate_before_shuffles(
    spark, awkward, plan, name
):
    with patch.object(
        SkewProfile, "of", side_effect=AssertionError("no probe is needed")
    ):
        plan_text = plan(QUERIES[name](spark, awkward))
    assert len(re.findall(r"^\(\d+\) Scan", plan_text, re.MULTILINE)) == 1
    assert (
        len(re.findall(r"Exchange \(\d+\)\n[ +-]+HashAggregate", plan_text))
        == count_shuffles(plan_text)
        == 2
    )


def test_load_ids_are_assigned_without_shuffle_or_sort(spark, awkward, plan):
    plan_text = plan(QUERIES["parse_landed_transactions"](spark, awkward))
    assert count_shuffles(plan_text) == 0 and "Sort" not in plan_text
