"""Tests that a batch is validated once and downstream steps scan only the rows they need."""

from __future__ import annotations

from datetime import date

import pytest

from daybook.model import TRANSACTIONS
from daybook.plans.batch import Batch
from daybook.plans.strict import load_all_or_nothing
from daybook.sources.scratch import temporary_tables
from daybook.sources.snapshot import Snapshot
from tests.builders import DAY, export, make_df, payment
from tests.comparison import assert_same_rows

PREVIOUS_DAY = date(2022, 10, 14)
VALID_PAYMENTS = [payment(str(number)) for number in range(40)]


def counted(df, node_prefix, metric):
    """Execute the query and sum a metric over plan nodes whose name starts with `node_prefix`."""

    def sum_metric(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df):
    return counted(df, "Scan parquet", "numOutputRows")


def test_rejects_and_clean_rows_are_scanned_separately(spark):
    rows = [
        *VALID_PAYMENTS,
        payment(None),
        payment(None),
        payment("a"),
        payment("a", amount=1),
    ]
    batch = Batch.from_source(make_df(spark, rows), TRANSACTIONS)
    assert count_scanned_rows(batch.rejects) == 3
    assert count_scanned_rows(batch.clean) == len(VALID_PAYMENTS)


def test_daily_row_counts_do_not_rescan_batch(spark):
    days = [date.min, date(1582, 10, 10), date(1970, 1, 1), PREVIOUS_DAY, date.max]
    rows = [*VALID_PAYMENTS, *VALID_PAYMENTS, *(payment("a", str(day)) for day in days)]
    rows += [
        payment("carried", f"{PREVIOUS_DAY} 23:59:59.5"),
        payment(None),
        payment("undated", None),
    ]
    with temporary_tables():
        batch = Batch.from_source(make_df(spark, rows), TRANSACTIONS)
    # The batch's temporary files have been deleted, so a rescan would fail.
    assert batch.sizes == dict.fromkeys(days, 1) | {DAY: len(VALID_PAYMENTS) + 1}


@pytest.mark.parametrize("rows", [[], [payment(None), payment("undated", None)]])
def test_batch_without_clean_rows_has_no_daily_counts(spark, rows):
    batch = Batch.from_source(make_df(spark, rows), TRANSACTIONS)
    assert (batch.rows_read, batch.rows_clean, batch.sizes) == (len(rows), 0, {})
    assert batch.clean.isEmpty() and batch.rejects.count() == len(rows)


def test_daily_merge_scans_once_and_shuffles_only_midnight_rows(spark, warehouse):
    midnight_rows = [
        payment("a", f"{PREVIOUS_DAY} 23:59:59.5", amount=1),
        payment("a", "00:00:00.4"),
    ]
    batch = Batch.from_source(
        make_df(spark, VALID_PAYMENTS + midnight_rows), TRANSACTIONS, day_by_day=True
    )
    staging = warehouse.staging(TRANSACTIONS)
    assert_same_rows(
        batch.merged_into(staging), [*VALID_PAYMENTS, payment("a", "00:00")]
    )
    assert counted(batch.merged_into(staging), "Exchange", "shuffleRecordsWritten") == 2
    assert count_scanned_rows(batch.merged_into(staging)) == len(VALID_PAYMENTS) + 2


def test_strict_load_handles_nulls_duplicates_and_midnight_rollover(
    spark, warehouse, tmp_path
):
    before_midnight = f"{PREVIOUS_DAY} 23:59:59.5"
    next_day = date(2022, 10, 16)
    rows = [
        payment("same key", before_midnight, payer=9),
        payment("same key", "00:00"),
        payment("same accounts", before_midnight, status="queued"),
        payment("same accounts", "00:00:00.499999"),
        payment("null account", before_midnight, payer=None, status="queued"),
        payment("null account", "00:00", payer=None),
        *[payment("twice", country="")] * 2,
        *[payment("x" * 61, "00:00")] * 2,
        payment("undated", None),
        payment("rival is refused", "23:59:59.5"),
        payment("rival is refused", f"{next_day} 00:00", amount=1),
        *[payment("", f"{next_day} 00:00")] * 2,
    ]
    source = Snapshot(spark, export(tmp_path, src_transactions=rows))
    warehouse.staging(TRANSACTIONS).write(
        make_df(spark, [payment("twice"), payment("kept")])
    )
    assert_same_rows(
        load_all_or_nothing(source, warehouse, "transactions"),
        [
            (PREVIOUS_DAY, 3, 0, 3, 0, 0, True),
            (DAY, 8, 2, 5, 0, 0, True),
            (next_day, 3, 0, 2, 1, 0, False),
        ],
    )
    assert_same_rows(
        warehouse.staging(TRANSACTIONS).read(),
        [
            payment("kept"),
            payment("same key", "00:00"),
            payment("same accounts", "00:00"),
            payment("null account", "00:00", payer=None, status="queued"),
            payment("null account", "00:00", payer=None),
            payment("twice", country=None),
            payment("rival is refused", f"{next_day} 00:00"),
        ],
    )
    assert_same_rows(
        warehouse.rejects().read().select("extract_day", "reason", "copies"),
        [(DAY, "length", 2), (next_day, "null_key", 2)],
    )
