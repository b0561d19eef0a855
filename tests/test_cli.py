"""End-to-end CLI tests, from argument parsing to the output tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from daybook import cli
from daybook.model import TRANSACTIONS
from daybook.streaming.rates import CURRENT_RATES
from daybook.streaming.traffic import HOURLY_VOLUME
from tests.builders import (
    DAY,
    LOGICAL_DATE,
    parse_timestamp,
    export,
    landed,
    payment,
    rate,
)
from tests.comparison import assert_same_rows

ROWS = [
    payment("a"),
    payment("b", "2022-10-14 08:00"),
    payment("c", "2022-10-01"),
    payment(None),
]


@pytest.fixture
def source(tmp_path):
    tables = {
        "src_transactions": ROWS,
        "src_currencies": [rate("2")],
        "stg_transactions": ROWS[:1],
    }
    return export(tmp_path / "export", **tables)


@pytest.fixture
def daybook(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command, *args):
        warehouse_args = [] if command == "query" else ["--warehouse", warehouse.root]
        cli.main([command, *warehouse_args, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def get_mart_totals(warehouse):
    return {
        row.date_update.day: row.amount_total
        for row in warehouse.mart().read().collect()
    }


def test_daily_pipeline_runs_step_by_step(daybook, source, warehouse):
    date_args = ("--date", LOGICAL_DATE)
    assert ".csv" in daybook(
        "extract-day", "--export", source, "--table", "transactions", *date_args
    )
    daybook("load-day", "--table", "transactions", *date_args)
    daybook("publish-day", *date_args)
    assert get_mart_totals(warehouse) == {15: 100}
    daybook("extract-day", "--export", source, "--table", "currencies", *date_args)
    daybook("load-waiting", "--table", "currencies")
    assert daybook("refresh", *date_args).split() == [str(DAY)]
    assert "200.00" in daybook("sql", "SELECT amount_total FROM global_metrics")
    assert "null_key" in daybook("rejects")
    superseded_paths = daybook("superseded").split()
    assert f"{warehouse.mart().path}/_versions/000000000001.json" in superseded_paths
    (old_data_path,) = (path for path in superseded_paths if "/_versions/" not in path)
    assert "global_metrics" in old_data_path
    assert old_data_path not in warehouse.mart().folders()


def test_run_day_backfill_catch_up_and_rebuild(daybook, source, warehouse):
    daybook("run-day", "--export", source, "--date", LOGICAL_DATE)
    daybook("backfill", "--export", source, "--first", "2022-10-10", "--last", DAY)
    assert get_mart_totals(warehouse) == {14: 100, 15: 200}
    assert "2022-10-01" in daybook(
        "catch-up", "--export", source, "--table", "transactions"
    )
    daybook("rebuild", "--export", source)
    assert get_mart_totals(warehouse) == {1: 100, 14: 100, 15: 200}


def test_streams_terminate_after_processing_backlog(
    daybook, source, warehouse, tmp_path
):
    lines = landed(ROWS)
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / lines[0][0]).write_text("\n".join(line[3] for line in lines))
    daybook("load-stream", "--table", "transactions", "--files", tmp_path / "drop")
    assert_same_rows(warehouse.staging(TRANSACTIONS).read(), ROWS[:3])
    daybook("monitor", "--export", source)
    assert_same_rows(
        warehouse.derived(CURRENT_RATES).read(),
        [(400, 420, parse_timestamp("00:00"), 2, 1)],
    )
    assert warehouse.derived(HOURLY_VOLUME).read().count() == 3
    daybook("publish-stream", "--export", source)
    assert get_mart_totals(warehouse) == {15: 100}


def test_query_writes_full_result(spark, daybook, source, tmp_path):
    daybook(
        "query", "dedup_currencies", "--export", source, "--output", tmp_path / "result"
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(output_df, [(parse_timestamp("00:00"), 400, 420, Decimal(2), 1)])


def test_query_runs_for_given_logical_date(daybook, source):
    stdout = daybook(
        "query", "extract_transactions_day", "--export", source, "--date", DAY
    )
    assert "2022-10-14 08:00" in stdout and "2022-10-15" not in stdout
    with pytest.raises(SystemExit, match="takes no logical_date"):
        daybook("query", "dedup_currencies", "--export", source, "--date", DAY)


def test_supports_custom_table_locations(spark, daybook, source, tmp_path):
    location_args = (
        "--staging",
        tmp_path / "stg",
        "--marts",
        tmp_path / "cdm",
        "--mart-name",
        "daily",
    )
    table_args = "--table", "transactions"
    daybook(
        "extract-day",
        "--export",
        source,
        *table_args,
        "--date",
        LOGICAL_DATE,
        *location_args,
    )
    stdout = daybook(
        "load-range",
        *table_args,
        "--first",
        DAY,
        "--last",
        LOGICAL_DATE,
        *location_args,
    )
    assert "refused" in stdout and "loaded" in stdout
    daybook("reload-by-header", *table_args, *location_args)
    daybook(
        "restate", "--export", source, "--output", tmp_path / "moves", *location_args
    )
    daybook("export-mart", "--to", tmp_path / "plain", *location_args)
    assert (tmp_path / "stg" / "transactions").exists() and (
        tmp_path / "cdm" / "daily"
    ).exists()
    assert spark.read.parquet(str(tmp_path / "moves")).first().difference == 100
    assert (
        spark.read.parquet(str(tmp_path / "plain" / "daily")).first().amount_total
        == 200
    )


def test_rejects_unknown_table(daybook):
    with pytest.raises(SystemExit):
        daybook("load-day", "--table", "invoices", "--date", LOGICAL_DATE)
