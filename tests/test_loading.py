"""Tests for staging loads: upserts, rejected rows, idempotency and failure recovery."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from daybook.model import CURRENCIES, TRANSACTIONS, UnknownTableError
from daybook.plans import imports, load
from daybook.plans.strict import load_all_or_nothing
from daybook.plans.warehouse import Warehouse
from daybook.sources.landing import DropFolder
from daybook.sources.snapshot import Snapshot
from tests.builders import (
    DAY,
    LOGICAL_DATE,
    export,
    make_df,
    landed,
    payment,
    rate,
    record,
)
from tests.comparison import assert_same_rows
from tests.faults import stopped_at

OTHER_DAY = date(2022, 10, 1)
STAGED_ROWS = [
    payment("same key", payer=9),
    payment("same accounts", status="queued"),
    payment("null account", payer=None, status="queued"),
    payment("disputed", amount=1),
    payment("other day", f"{OTHER_DAY} 08:00"),
]
# The truncated line and the line with a type mismatch are intentionally malformed.
BATCH_ROWS = [
    payment("same key"),
    payment("same accounts"),
    payment("null account", payer=None),
    payment("repeat", "11:59:59.6"),
    payment("repeat", "12:00:00.4"),
    payment("midnight", "23:59:59.5"),
    payment("disputed", amount=2),
    payment("disputed", amount=3),
    payment(None),
    payment(None),
    payment("x" * 61),
    payment("mistyped", amount="n/a"),
    "torn,1,2",
]
EXPECTED_LOADED_ROWS = [
    *STAGED_ROWS[2:],
    *BATCH_ROWS[:3],
    payment("repeat"),
    payment("midnight", "2022-10-16 00:00"),
]
EXPECTED_REJECTS = [
    ("repeated_key", record(BATCH_ROWS[6]), 1),
    ("repeated_key", record(BATCH_ROWS[7]), 1),
    ("null_key", record(BATCH_ROWS[8]), 2),
    ("length", record(BATCH_ROWS[10]), 1),
    ("type", record(BATCH_ROWS[11]), 1),
    ("shape", BATCH_ROWS[12], 1),
]


def staged(warehouse):
    return warehouse.staging(TRANSACTIONS).read()


def rejected(warehouse):
    return warehouse.rejects().read().select("reason", "line", "copies")


@pytest.fixture
def landing(spark, warehouse, tmp_path):
    warehouse.staging(TRANSACTIONS).write(make_df(spark, STAGED_ROWS))
    return Snapshot(
        spark, export(tmp_path, csv_transactions=landed(BATCH_ROWS))
    ).landing(TRANSACTIONS)


def test_load_upserts_quarantines_rejects_and_is_idempotent(warehouse, landing):
    untouched_partitions = warehouse.staging(TRANSACTIONS).folders([OTHER_DAY])
    for _ in range(2):
        assert load.load_day(warehouse, "transactions", LOGICAL_DATE, landing) == 5
        assert_same_rows(staged(warehouse), EXPECTED_LOADED_ROWS)
        assert_same_rows(rejected(warehouse), EXPECTED_REJECTS)
    assert warehouse.staging(TRANSACTIONS).folders([OTHER_DAY]) == untouched_partitions
    load.record_bad_lines(warehouse, "transactions", landing)
    assert_same_rows(rejected(warehouse), EXPECTED_REJECTS)


@pytest.mark.parametrize("table", ["rejects/transactions", "staging/transactions"])
def test_failed_load_leaves_staging_unchanged(warehouse, landing, table):
    with stopped_at(table):
        load.load_day(warehouse, "transactions", LOGICAL_DATE, landing)
    assert_same_rows(staged(warehouse), STAGED_ROWS)


def test_load_is_idempotent_for_min_max_and_gregorian_cutover_dates(
    spark, warehouse, tmp_path
):
    rows = [
        payment("a", ts) for ts in ("0001-01-01", "1582-10-10", "9999-12-31 23:59:59")
    ]
    landing = Snapshot(spark, export(tmp_path, csv_transactions=landed(rows))).landing(
        TRANSACTIONS
    )
    for _ in range(2):
        load.load_day(warehouse, "transactions", LOGICAL_DATE, landing)
    assert_same_rows(staged(warehouse), rows)


def test_unknown_table_raises_before_any_write(spark, warehouse, awkward):
    with pytest.raises(UnknownTableError, match="invoices"):
        imports.import_day(
            Snapshot(spark, awkward),
            warehouse,
            LOGICAL_DATE,
            ["currencies", "invoices"],
        )
    assert (
        warehouse.landing(CURRENCIES).days == warehouse.staging(CURRENCIES).days == []
    )


def test_resumed_backlog_load_matches_sequential_daily_loads(
    spark, warehouse, tmp_path
):
    days = [DAY + timedelta(days=offset) for offset in range(3)]
    batches = [
        [payment("chain", status="queued"), payment("kept"), payment(None)],
        [payment("chain"), payment("kept", amount=1), payment("kept", amount=2)],
        [payment("chain", payer=7), payment(None)],
    ]
    lines = [line for day, rows in zip(days, batches) for line in landed(rows, day=day)]
    landing = Snapshot(spark, export(tmp_path, csv_transactions=lines)).landing(
        TRANSACTIONS
    )
    with pytest.raises(load.LoadStoppedError):
        load.load_waiting(
            warehouse, "transactions", landing, 1, lambda batch: days[1] in batch
        )
    assert load.get_loaded_days(warehouse, "transactions") == days[:1]
    assert load.load_waiting(warehouse, "transactions", landing) == days[1:]
    assert load.load_waiting(warehouse, "transactions", landing) == []
    assert_same_rows(staged(warehouse), [payment("chain", payer=7), payment("kept")])
    assert_same_rows(
        warehouse.rejects().read().select("extract_day", "reason"),
        [
            (days[0], "null_key"),
            *[(days[1], "repeated_key")] * 2,
            (days[2], "null_key"),
        ],
    )


def test_retried_import_creates_no_duplicates(spark, warehouse, tmp_path):
    rows = [payment("a"), payment("a"), payment(None)]
    rates = [rate("1"), rate("2", code=None)]
    source = Snapshot(
        spark, export(tmp_path, src_transactions=rows, src_currencies=rates)
    )
    with stopped_at("staging/transactions"):
        imports.import_day(source, warehouse, LOGICAL_DATE)
    assert_same_rows(
        imports.import_day(source, warehouse, LOGICAL_DATE),
        [("transactions", 3, 1, 0, 1), ("currencies", 2, 1, 1, 1)],
    )
    assert_same_rows(
        warehouse.rejects().read().select("table_name", "reason"),
        [("transactions", "null_key"), ("currencies", "null_key")],
    )


def test_backfill_matches_file_based_daily_import(spark, warehouse, awkward, tmp_path):
    source = Snapshot(spark, awkward)
    daily_warehouse = Warehouse(spark, str(tmp_path / "daily"))
    imports.import_day(source, daily_warehouse, LOGICAL_DATE)
    with stopped_at("staging/currencies"):
        imports.import_range(source, warehouse, LOGICAL_DATE, LOGICAL_DATE)
    imports.import_range(source, warehouse, LOGICAL_DATE, LOGICAL_DATE)
    for spec in (TRANSACTIONS, CURRENCIES):
        assert_same_rows(
            warehouse.staging(spec).read(), daily_warehouse.staging(spec).read()
        )


def test_catch_up_imports_only_days_less_than_half_staged(spark, warehouse, tmp_path):
    half_staged_rows = [
        payment(operation_id, f"{OTHER_DAY} 08:00") for operation_id in "ab"
    ]
    lagging_rows = [payment(operation_id) for operation_id in "cde"]
    source = Snapshot(
        spark, export(tmp_path, src_transactions=half_staged_rows + lagging_rows)
    )
    warehouse.staging(TRANSACTIONS).write(
        make_df(spark, [half_staged_rows[0], lagging_rows[0]])
    )
    assert_same_rows(
        imports.catch_up(source, warehouse, "transactions"), [(DAY, 3, 1, 3)]
    )
    assert_same_rows(staged(warehouse), [half_staged_rows[0], *lagging_rows])
    assert imports.catch_up(source, warehouse, "transactions").isEmpty()


def test_all_or_nothing_load_stages_no_rows_from_rejected_day(
    spark, warehouse, tmp_path
):
    valid_rows = [
        payment("a", "2022-10-13 08:00"),
        payment("b", "2022-10-14 00:00", amount=2),
    ]
    rollover_row = payment("b", "2022-10-13 23:59:59.9", amount=1)
    long_id_row = payment("x" * 61, "2022-10-13 08:00")
    rejected_day_rows = [
        payment("c"),
        payment("c", amount=5),
        payment("d", "23:59:59.9"),
    ]
    rows = [*valid_rows, rollover_row, long_id_row, *rejected_day_rows]
    source = Snapshot(spark, export(tmp_path, src_transactions=rows))
    for _ in range(2):
        load_status_df = load_all_or_nothing(source, warehouse, "transactions")
        assert [
            row.day for row in load_status_df.filter("NOT committed").collect()
        ] == [DAY]
        assert_same_rows(staged(warehouse), valid_rows)
        reasons_df = rejected(warehouse).select("reason")
        assert_same_rows(
            reasons_df, [("length",), ("repeated_key",), ("repeated_key",)]
        )


@pytest.fixture
def drop(spark, tmp_path):
    """Provide a function that writes a page of rows to a file and returns its drop folder."""

    def write_page(page, *rows):
        lines = landed(rows, page=page)
        (tmp_path / lines[0][0]).write_text("".join(f"{line[3]}\n" for line in lines))
        return DropFolder(spark, str(tmp_path), TRANSACTIONS)

    return write_page


def test_loads_valid_rows_between_truncated_lines(warehouse, drop):
    valid_rows = [payment(str(i)) for i in range(50)]
    multiline_row = payment("last", country="two\nlines")
    # Two lines are intentionally truncated so that their unmatched quotes could pair up.
    drop_folder = drop(
        0, 'a,1,2,400,"velm', *valid_rows, 'ora",done,sbp_incoming,1,', multiline_row
    )
    assert load.load_day(warehouse, "transactions", LOGICAL_DATE, drop_folder) == 51
    assert_same_rows(staged(warehouse), [*valid_rows, multiline_row])
    assert rejected(warehouse).count() == 2


def test_late_arriving_page_for_completed_day_is_loaded_once(warehouse, drop):
    assert load.load_waiting(
        warehouse, "transactions", drop(0, payment("a"), "torn")
    ) == [DAY]
    drop_folder = drop(1, payment("late"))
    assert load.load_waiting(warehouse, "transactions", drop_folder) == [DAY]
    assert load.load_waiting(warehouse, "transactions", drop_folder) == []
    assert_same_rows(staged(warehouse), [payment("a"), payment("late")])
    assert rejected(warehouse).count() == 1
