"""Edge-case tests for the reports, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from daybook.model import CURRENCIES, GLOBAL_METRICS, LANDED_LINES, TRANSACTIONS
from daybook.operators.merging import preview_transactions_merge
from daybook.operators.parsing import fields_by_header
from daybook.reports import (
    accounts,
    landing,
    lifecycle,
    mart,
    matching,
    source,
    turnover,
)
from daybook.reports.dashboard import build_dashboard_feed
from tests.builders import DAY, parse_timestamp, make_df, landed, payment, rate
from tests.comparison import assert_same_rows


def later(days: int) -> date:
    return DAY + timedelta(days=days)


def test_detects_duplicate_charges_within_two_minutes_across_midnight(spark):
    rows = [
        payment("first", "2022-10-14 23:59"),
        payment("second", "00:01"),
        payment("third", "00:01"),
        payment("too late", "00:03:01"),
        payment("too late", "00:03:02"),
        payment("other sign", "00:01", amount=-100),
    ]
    result_df = matching.find_duplicate_charges(make_df(spark, rows)).select(
        "operation_id", "previous_id"
    )
    assert_same_rows(result_df, [("second", "first"), ("third", "second")])


def test_transfer_legs_are_matched_in_timestamp_order(spark):
    outgoing = {"kind": "sbp_outgoing", "amount": -100}
    rows = [
        payment("out late", "11:00", **outgoing),
        payment("out early", "10:00", **outgoing),
        payment("in", "11:00"),
        payment("other family", "10:00", kind="transfer_incoming"),
    ]
    assert_same_rows(
        matching.match_transfer_legs(make_df(spark, rows)).select(
            "pair_no", "outgoing_id", "incoming_id"
        ),
        [(1, "out early", "in"), (2, "out late", None), (1, None, "other family")],
    )


def test_as_of_conversion_fills_rates_forward_only(spark):
    rates = [rate("2", "2022-10-01"), rate("0", "2022-10-10"), rate("3", "12:00")]
    expected = {
        payment("before all", "2022-09-30"): None,
        payment("in the gap", "11:59:59"): 2,
        payment("on the dot", "12:00"): 3,
        payment("years on", "2025-01-01"): 3,
        payment("undated", None): None,
        payment("dollar", None, currency=420): 1,
    }
    result_df = turnover.convert_payments_as_of(
        make_df(spark, expected), make_df(spark, rates, CURRENCIES)
    )
    expected_rows = [(row.operation_id, value) for row, value in expected.items()]
    assert_same_rows(result_df.select("operation_id", "rate"), expected_rows)


def test_active_payers_respects_rolling_window_boundaries(spark):
    activity = [(0, 1), (6, 2), (7, 2), (27, 3), (28, 3), (28, 2)]
    rows = [
        payment(f"{day} {payer}", str(later(day)), payer=payer)
        for day, payer in activity
    ]
    assert_same_rows(
        accounts.active_payers(make_df(spark, rows)).drop("currency_code"),
        [
            (later(0), 1, 1, 1, 1),
            (later(6), 1, 2, 2, 1),
            (later(7), 1, 1, 2, 0),
            (later(27), 1, 1, 3, 1),
            (later(28), 2, 2, 2, 0),
        ],
    )


def test_tied_timestamps_produce_zero_length_status_interval(spark):
    events = [
        ("10:00", "queued"),
        ("10:05", "queued"),
        ("11:00", "done"),
        ("11:00", "in_progress"),
    ]
    df = make_df(
        spark, [payment("a", time, status=status) for time, status in events] * 2
    )
    assert_same_rows(
        lifecycle.build_status_history(df),
        [
            ("a", 1, "queued", parse_timestamp("10:00"), parse_timestamp("11:00"), 2),
            (
                "a",
                2,
                "in_progress",
                parse_timestamp("11:00"),
                parse_timestamp("11:00"),
                1,
            ),
            ("a", 3, "done", parse_timestamp("11:00"), None, 1),
        ],
    )


def test_unfinished_operation_stays_in_backlog(spark):
    rows = [
        payment("stuck", status="queued"),
        payment("slow", "13:00", status="in_progress"),
        payment("slow", str(later(9))),
    ]
    assert_same_rows(
        lifecycle.compute_daily_backlog(make_df(spark, rows)),
        [
            (DAY, 1, 1, 0, parse_timestamp("12:00")),
            (later(9), 1, 0, 1, parse_timestamp("12:00")),
        ],
    )


def test_merge_preview_classifies_all_four_actions(spark):
    staged = [payment(op_id) for op_id in ("same", "changed", "two")] + [
        payment("null", payer=None)
    ]
    expected = {
        payment("same", "11:59:59.5"): "unchanged",
        payment("changed", amount=5): "update",
        payment("two"): "ambiguous",
        payment("two", status="queued"): "ambiguous",
        payment("null", payer=None): "insert",
    }
    result_df = preview_transactions_merge(
        make_df(spark, expected), make_df(spark, staged)
    )
    expected_rows = [(row.operation_id, action) for row, action in expected.items()]
    assert_same_rows(result_df.select("operation_id", "action"), expected_rows)


def test_cross_rate_is_flagged_only_above_five_percent_deviation(spark):
    usd_rates = [rate("1", code=code) for code in (400, 410)]
    quotes = [rate("1.05", code=400, against=410), rate("0.949", code=410, against=400)]
    result_df = mart.check_cross_rates(
        make_df(spark, usd_rates + quotes, CURRENCIES)
    ).filter("suspect")
    assert_same_rows(
        result_df.select("currency_code", "currency_code_with"), [(410, 400)]
    )


def test_rate_jumps_report_misplaced_decimal_point_and_usd_impact(spark):
    rates = [rate("12" if day == 0 else "1.2", str(later(day))) for day in range(-2, 3)]
    result_df = mart.detect_rate_jumps(
        make_df(spark, [payment("a")]), make_df(spark, rates, CURRENCIES)
    )
    assert_same_rows(
        result_df, [(DAY, 400, parse_timestamp("00:00"), 12, Decimal("1.2"), 100, 1080)]
    )


def test_rate_jumps_include_zero_null_and_superseded_rates(spark):
    rates = [rate("3", f"{later(day)} 18:00") for day in range(-2, 3)]
    rates += [rate("30", "06:00"), rate("0", "07:00"), rate(None, "08:00")]
    result_df = mart.detect_rate_jumps(
        make_df(spark, [payment("a")]), make_df(spark, rates, CURRENCIES)
    )
    assert_same_rows(
        result_df.select("rate", "usd_at_stake"), [(30, 2700), (0, -300), (None, -200)]
    )


def test_duplicates_can_span_page_boundary(spark):
    rows = [
        payment("b"),
        payment("a"),
        payment("a"),
        payment(None),
        payment("undated", None),
    ]
    result_df = landing.pages(make_df(spark, rows), TRANSACTIONS, page_rows=2)
    assert_same_rows(
        result_df.select("page_no", "row_in_page", "operation_id"),
        [(0, 1, None), (0, 2, "a"), (1, 1, "a"), (1, 2, "b")],
    )


def test_reports_missing_pages_and_files_without_header(spark):
    lines = (
        landed([payment("a")], page=1)
        + landed([payment("b"), payment("c")], page=4)[1:]
    )
    header, record = lines[0][3], lines[1][3]
    lines += [("part-0-x.c001.csv", 1, DAY, header), ("notes.csv", 1, DAY, record)]
    result_df = landing.find_page_gaps(
        make_df(spark, lines, LANDED_LINES), TRANSACTIONS
    )
    expected = [
        ("missing_pages", f"stg_transactions_{DAY}_*.csv", 0, 0),
        ("missing_pages", f"stg_transactions_{DAY}_*.csv", 2, 3),
        ("missing_pages", "part-0-x.c*.csv", 0, 0),
        ("no_header", f"stg_transactions_{DAY}_4.csv", 4, 4),
        ("no_header", "notes.csv", None, None),
        ("no_page_number", "notes.csv", None, None),
    ]
    assert_same_rows(result_df.drop("extract_day"), expected)


def test_orphaned_operation_is_reported_once_per_affected_day(spark):
    orphaned = [
        payment("gone", time) for time in ("08:00", "09:00", "2022-10-16", None)
    ]
    charged_back = [payment("back"), payment("back", None, status="chargeback")]
    source_df = make_df(spark, [payment("kept", amount=1), payment(None)])
    result_df = source.find_orphaned_operations(
        source_df, make_df(spark, [payment("kept"), *orphaned, *charged_back])
    )
    expected = [("gone", DAY, 2, 4), ("gone", later(1), 1, 4), ("back", None, 0, 2)]
    assert_same_rows(result_df.drop("first_dt", "last_dt"), expected)


def test_cohort_retention_is_zero_when_only_other_cohorts_are_active(spark):
    activity = [(1, 0), (1, 0), (1, 3), (2, 0), (3, 1)]
    rows = [payment("a", str(later(7 * week)), payer=payer) for payer, week in activity]
    result_df = accounts.compute_cohort_retention(make_df(spark, rows)).filter(
        "cohort_week = '2022-10-10'"
    )
    assert_same_rows(
        result_df.select("weeks_since", "retention"), [(0, 1.0), (1, 0.0), (3, 0.5)]
    )


def test_duplicate_header_name_resolves_to_last_occurrence(spark):
    csv_lines = ["amount,extra,operation_id,amount", '1,x,"a,b", 2 ', "too,short"]
    lines = [
        ("file", line_no, DAY, text) for line_no, text in enumerate(csv_lines, start=1)
    ]
    result_df = fields_by_header(make_df(spark, lines, LANDED_LINES), TRANSACTIONS)
    assert_same_rows(
        result_df.select("operation_id", "amount", "status"), [("a,b", " 2 ", None)]
    )


def test_dashboard_lookback_uses_calendar_days(spark):
    volumes = {later(-8): 5, later(-7): 10, later(0): 15}
    rows = [
        (day, 400, Decimal(count), count, 1, Decimal(count))
        for day, count in volumes.items()
    ]
    feed_df = build_dashboard_feed(make_df(spark, rows, GLOBAL_METRICS)).filter(
        "currency_from IS NULL"
    )
    assert_same_rows(
        feed_df.select("date_update", "transactions_7d", "transactions_growth_on_week"),
        [(later(-8), 5, None), (later(-7), 15, None), (DAY, 15, 0.5)],
    )
