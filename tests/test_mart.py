"""Tests for the mart's business rules (with hand-computed results) and its publishing jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from daybook.model import (
    CURRENCIES,
    GLOBAL_METRICS,
    KNOWN_TYPES,
    STATUSES,
    TRANSACTIONS,
)
from daybook.operators.constraints import ConstraintError, enforce_constraints
from daybook.operators.metrics import mart_rows, metric_groups
from daybook.operators.settlement import settled_payments
from daybook.plans import flows, imports, publish
from daybook.plans.indexes import update_indexes
from daybook.sources.files import Folder
from daybook.sources.snapshot import Snapshot
from daybook.sources.table import DayPartitionedTable
from tests.builders import DAY, LOGICAL_DATE, export, make_df, payment, rate
from tests.comparison import assert_same_rows
from tests.faults import stopped_at

EARLIER = date(2022, 10, 10)
LAST_YEAR = date(2021, 10, 15)


def make_metric_row(total, day=DAY, currency=400, operations=1, payers=1, average="1"):
    return day, currency, Decimal(total), operations, payers, Decimal(average)


def build_metric_groups(spark, payments, rates=()):
    return metric_groups(
        settled_payments(make_df(spark, payments)), make_df(spark, rates, CURRENCIES)
    )


def seed_warehouse(warehouse, payments=(), rates=(), published=()):
    spark = warehouse.spark
    warehouse.staging(TRANSACTIONS).write(make_df(spark, payments))
    warehouse.staging(CURRENCIES).write(make_df(spark, rates, CURRENCIES))
    warehouse.mart().write(make_df(spark, published, GLOBAL_METRICS))


def test_counts_only_done_payments_of_eligible_types_between_non_test_accounts(spark):
    rows = [
        *(payment(kind, kind=kind) for kind in (*KNOWN_TYPES, "SBP_INCOMING")),
        *(payment(status, status=status) for status in (*STATUSES, "Done")),
        *(payment("test payer", payer=account) for account in (0, -1, None)),
        *(payment("test payee", payee=account) for account in (0, -1, None)),
    ]
    expected = make_metric_row(700, operations=7, average="7")
    assert_same_rows(mart_rows(build_metric_groups(spark, rows)), [expected])


def test_chargeback_cancels_operation_regardless_of_date(spark):
    times = {"earlier": "2021-01-01", "later": "2023-01-01", "undated": None}
    rows = [payment(op_id) for op_id in (*times, "kept")]
    rows += [
        payment(op_id, time, status="chargeback", payer=-1)
        for op_id, time in times.items()
    ]
    assert_same_rows(
        mart_rows(build_metric_groups(spark, rows)), [make_metric_row(100)]
    )


def test_all_daily_rates_apply_and_missing_rate_defaults_to_one(spark):
    rows = [payment(str(code), currency=code) for code in (400, 410, 420, 430)]
    rates = [
        rate("2"),
        rate("3", "18:00"),
        rate(None, code=410),
        rate("5", code=430, against=400),
    ]
    expected = [
        make_metric_row(500),
        *(make_metric_row(100, currency=code) for code in (410, 420, 430)),
    ]
    assert_same_rows(
        mart_rows(build_metric_groups(spark, rows, [*rates, rate("9", "2022-10-14")])),
        expected,
    )


def test_rounds_half_away_from_zero(spark):
    rows = [payment(str(i), payer=i % 200 + 1, amount=-1) for i in range(201)]
    expected = make_metric_row("-1.01", operations=201, payers=200, average="1.01")
    assert_same_rows(
        mart_rows(build_metric_groups(spark, rows, [rate("0.005")])), [expected]
    )


def test_latest_rate_option_ignores_earlier_rates(warehouse):
    seed_warehouse(warehouse, [payment("a")], [rate("2"), rate("3", "18:00")])
    publish.publish_day(warehouse, LOGICAL_DATE, latest_rate=True)
    assert_same_rows(warehouse.mart().read(), [make_metric_row(300)])


def test_invalid_groups_are_recorded_once_in_omissions(warehouse):
    invalid_by_reason = {
        "null_day": payment("a", None),
        "null_currency": payment("b", currency=None),
        "null_total": payment("c", currency=410, amount=None),
        "overflow": payment("d", currency=420, amount=10**16),
    }
    seed_warehouse(
        warehouse, [payment("fits", amount=10**16 - 1), *invalid_by_reason.values()]
    )
    for _ in range(2):
        publish.publish(warehouse)
    assert_same_rows(warehouse.mart().read(), [make_metric_row(10**16 - 1)])
    assert_same_rows(
        warehouse.omissions().read().select("reason"), zip(invalid_by_reason)
    )


def test_publish_range_clears_empty_days_and_preserves_days_outside_range(warehouse):
    stale_rows = [
        make_metric_row(1, currency=990),
        make_metric_row(1, EARLIER),
        make_metric_row(1, LAST_YEAR),
    ]
    seed_warehouse(warehouse, [payment("a")], published=stale_rows)
    with stopped_at("global_metrics"):
        publish.publish_range(warehouse, EARLIER, LOGICAL_DATE)
    assert_same_rows(warehouse.mart().read(), stale_rows)
    for _ in range(2):
        publish.publish_range(warehouse, EARLIER, LOGICAL_DATE)
        assert_same_rows(
            warehouse.mart().read(),
            [make_metric_row(100), make_metric_row(1, LAST_YEAR)],
        )


def test_refresh_overwrites_only_partitions_affected_by_chargeback(warehouse):
    rows = [
        payment("back", f"{EARLIER} 08:00"),
        payment("back", status="chargeback"),
        payment("other", f"{LAST_YEAR} 08:00"),
    ]
    seed_warehouse(
        warehouse,
        rows,
        published=[make_metric_row(1, EARLIER), make_metric_row(1, LAST_YEAR)],
    )
    assert publish.refresh_affected_days(warehouse, LOGICAL_DATE) == [EARLIER, DAY]
    assert_same_rows(warehouse.mart().read(), [make_metric_row(1, LAST_YEAR)])


def test_rows_violating_mart_constraints_are_not_published(spark, warehouse):
    groups_df = build_metric_groups(spark, [payment("a")])
    with pytest.raises(ConstraintError):
        publish.replace_days(warehouse, groups_df.union(groups_df), [DAY])
    assert warehouse.mart().days == []
    with pytest.raises(ConstraintError):
        enforce_constraints(
            make_df(spark, [make_metric_row(1, operations=None)], GLOBAL_METRICS),
            GLOBAL_METRICS,
        )


def test_daily_flow_recovers_from_failure_at_any_stage(spark, warehouse, tmp_path):
    rows = [payment("a"), payment("a"), payment(None)]
    source = Snapshot(
        spark, export(tmp_path, src_transactions=rows, src_currencies=[rate("2")])
    )
    published = [make_metric_row(1), make_metric_row(1, EARLIER)]
    seed_warehouse(warehouse, published=published)
    for stage in ("landing/transactions", "staging/transactions", "global_metrics"):
        with stopped_at(stage):
            flows.run_day(source, warehouse, LOGICAL_DATE)
        assert_same_rows(warehouse.mart().read(), published)
    flows.run_day(source, warehouse, LOGICAL_DATE)
    assert_same_rows(
        warehouse.mart().read(), [make_metric_row(200), make_metric_row(1, EARLIER)]
    )
    assert_same_rows(warehouse.staging(TRANSACTIONS).read(), [payment("a")])
    assert warehouse.rejects().read().count() == 1


def test_rebuild_removes_all_data_from_previous_build(
    spark, warehouse, awkward, tmp_path
):
    flows.rebuild(Snapshot(spark, awkward), warehouse)
    flows.rebuild(
        Snapshot(spark, export(tmp_path, src_transactions=[payment("a")])), warehouse
    )
    assert_same_rows(warehouse.mart().read(), [make_metric_row(100)])
    assert_same_rows(warehouse.staging(TRANSACTIONS).read(), [payment("a")])
    for table in (
        warehouse.staging(CURRENCIES),
        warehouse.rejects(),
        warehouse.omissions(),
    ):
        assert table.read().isEmpty()


def test_rebuild_applies_only_newly_staged_chargebacks(spark, warehouse, tmp_path):
    seed_warehouse(
        warehouse, [payment("kept", f"{LAST_YEAR} 08:00", status="chargeback")]
    )
    update_indexes(warehouse)
    rows = [
        *(
            payment(op_id)
            for op_id in ("kept", "kept", "cancelled", "undated", "disputed", None)
        ),
        *[payment("cancelled", f"{EARLIER} 08:00", status="chargeback")] * 2,
        payment("undated", None, status="chargeback"),
        *(payment("disputed", status="chargeback", amount=amount) for amount in (1, 2)),
        payment(None, status="chargeback"),
    ]
    flows.rebuild(Snapshot(spark, export(tmp_path, src_transactions=rows)), warehouse)
    assert_same_rows(
        warehouse.mart().read(), [make_metric_row(300, operations=3, average="3")]
    )


def test_full_publish_reads_chargebacks_from_index(spark, warehouse):
    rows = [payment(op_id) for op_id in ("kept", "cancelled", None)]
    rows += [payment(op_id, None, status="chargeback") for op_id in ("cancelled", None)]
    warehouse.staging(TRANSACTIONS).write(make_df(spark, rows))
    payments_df = publish.read_settled_payments(warehouse, None)
    assert_same_rows(payments_df.select("operation_id"), [("kept",), (None,)])
    assert any("chargeback_index" in path for path in payments_df.inputFiles())


def test_update_indexes_skips_table_reads_when_up_to_date(warehouse):
    with patch.object(DayPartitionedTable, "read") as mock_read:
        update_indexes(warehouse)
    mock_read.assert_not_called()


def test_daily_publish_prunes_unrelated_staging_partitions(spark, warehouse, tmp_path):
    rows = [
        *(payment(op_id) for op_id in ("kept", "cancelled")),
        payment("cancelled", f"{LAST_YEAR} 08:00", status="chargeback"),
        payment("back", f"{EARLIER} 08:00"),
        payment("back", status="chargeback"),
    ]
    source = Snapshot(spark, export(tmp_path, src_transactions=rows))
    imports.import_range(source, warehouse, LAST_YEAR, LOGICAL_DATE)

    def corrupt_partition(day):
        for file in Path(*warehouse.staging(TRANSACTIONS).folders([day])).glob(
            "*.parquet"
        ):
            file.write_text("spoiled on purpose")

    corrupt_partition(LAST_YEAR)
    assert publish.refresh_affected_days(warehouse, LOGICAL_DATE) == [EARLIER, DAY]
    corrupt_partition(EARLIER)
    publish.publish_day(warehouse, LOGICAL_DATE)
    assert_same_rows(warehouse.mart().read(), [make_metric_row(100)])


def test_index_reflects_direct_writes_to_staging(spark, warehouse):
    seed_warehouse(
        warehouse, [payment("a"), payment("a", f"{EARLIER} 08:00", status="chargeback")]
    )
    publish.publish_day(warehouse, LOGICAL_DATE)
    assert warehouse.mart().read().isEmpty()
    warehouse.staging(TRANSACTIONS).write(make_df(spark, []), replacing=[EARLIER])
    publish.publish_day(warehouse, LOGICAL_DATE)
    assert_same_rows(warehouse.mart().read(), [make_metric_row(100)])


def test_external_reader_sees_consistent_export_after_failure_and_reruns(
    spark, warehouse, tmp_path
):
    warehouse = replace(
        warehouse, staging_place=str(tmp_path / "stg"), mart_name="daily"
    )
    export_dir = str(tmp_path / "exports")

    def read_export():
        return duckdb.sql(
            f"SELECT date_update, amount_total FROM '{export_dir}/daily/*/*.parquet'"
        )

    seed_warehouse(warehouse, [payment("a")])
    publish.get_mart_export_table(warehouse, export_dir).publish(
        make_df(spark, [make_metric_row(1, EARLIER)], GLOBAL_METRICS)
    )
    with patch.object(Folder, "move", side_effect=OSError), pytest.raises(OSError):
        publish.export_mart(warehouse, export_dir)
    assert read_export().fetchall() == [(EARLIER, 1)]
    for _ in range(2):
        publish.export_mart(warehouse, export_dir)
        assert read_export().fetchall() == [(DAY, 100)]


def test_export_does_not_overwrite_unrelated_directory(warehouse, tmp_path):
    (tmp_path / GLOBAL_METRICS.name).mkdir()
    with pytest.raises(FileExistsError, match="other than an export"):
        publish.export_mart(warehouse, str(tmp_path))
