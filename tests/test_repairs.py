"""Check that repair jobs are idempotent and recover from a failure at any stage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from daybook.model import CURRENCIES, GLOBAL_METRICS, TRANSACTIONS
from daybook.plans import load, repairs
from daybook.sources.snapshot import Snapshot
from tests.builders import DAY, export, make_df, landed, payment, rate, record
from tests.comparison import assert_same_rows
from tests.faults import stopped_at


def test_reload_by_header_handles_reordered_columns_and_clears_stale_rejects(
    spark, warehouse, tmp_path
):
    # The non-numeric amount and the truncated line are intentionally malformed.
    rows = [
        payment("a"),
        payment("a"),
        payment("b", amount="n/a"),
        payment(None),
        payment(None),
    ]
    csv_lines = [
        record([*reversed(row), "added"]) for row in (TRANSACTIONS.columns, *rows)
    ]
    lines = [
        ("reversed", line_no, DAY, text)
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    lines += landed([payment("not reloaded"), "torn"])
    landing = Snapshot(spark, export(tmp_path, csv_transactions=lines)).landing(
        TRANSACTIONS
    )

    def read_rejects():
        return warehouse.rejects().read().select("line_no", "reason")

    load.record_bad_lines(warehouse, "transactions", landing)
    with stopped_at("staging/transactions"):
        repairs.reload_by_header(warehouse, "transactions", landing)
    assert read_rejects().filter("reason = 'shape'").count() == 6
    for _ in range(2):
        assert repairs.reload_by_header(warehouse, "transactions", landing) == 1
        assert_same_rows(warehouse.staging(TRANSACTIONS).read(), [payment("a")])
        assert_same_rows(
            read_rejects(),
            [(3, "shape"), (4, "type"), (5, "null_key"), (6, "null_key")],
        )


@pytest.mark.parametrize(
    "table", ["restatements", "global_metrics", "staging/currencies"]
)
def test_restate_rates_republishes_only_days_with_changed_totals(
    spark, warehouse, tmp_path, table
):
    unchanged_day = date(2022, 10, 1)
    published = [
        (day, 400, Decimal(1), 1, 1, Decimal(1)) for day in (unchanged_day, DAY)
    ]
    payments = [
        payment("a"),
        payment("b", currency=410),
        payment("c", str(unchanged_day), amount=0),
    ]
    warehouse.staging(TRANSACTIONS).write(make_df(spark, payments))
    warehouse.staging(CURRENCIES).write(make_df(spark, [rate("2")], CURRENCIES))
    warehouse.mart().write(make_df(spark, published, GLOBAL_METRICS))
    revised_rates = [rate("3"), rate("5", str(unchanged_day))]
    source = Snapshot(
        spark, export(tmp_path, src_currencies=[*revised_rates, rate("7", code=None)])
    )

    with stopped_at(table, after_commit=True):
        repairs.restate_rates(source, warehouse)
    repairs.restate_rates(source, warehouse)

    assert_same_rows(
        warehouse.derived(repairs.RESTATEMENTS).read(), [(DAY, 400, 200, 300, 100)]
    )
    totals_df = warehouse.mart().read().select("date_update", "amount_total")
    assert_same_rows(totals_df, [(unchanged_day, 1), (DAY, 300), (DAY, 100)])
    assert_same_rows(warehouse.staging(CURRENCIES).read(), revised_rates)
    assert warehouse.rejects().read().count() == 1
