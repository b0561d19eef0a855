"""Check that streams produce the same tables regardless of arrival order or failure point."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from daybook.queries import streams
from daybook.queries.catalog import QUERIES
from daybook.sources.scratch import materialize
from daybook.streaming import chargebacks, mart, runner, traffic
from tests.awkward import generate_edge_case_tables
from tests.builders import DAY, parse_timestamp, export, landed, payment, record
from tests.comparison import REFERENCE_SQL, assert_matches_sql, assert_same_rows
from tests.faults import stopped_at

# The table that each stream commits first in a micro-batch.
FIRST_TABLE_BY_STREAM = {
    "stream_load_transactions": "rejects/transactions",
    "stream_global_metrics": "global_metrics_totals",
    "stream_latest_rates": "current_rates",
    "stream_dedup_transactions": "distinct_transactions",
    "stream_hourly_volume": "hourly_volume",
    "stream_chargeback_matches": "chargeback_matches",
    "stream_overdue_operations": "overdue_operations_watch_list",
    "stream_authorisation_bursts": "authorisation_bursts_events",
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that appends rows to an export and resumes a stream in the same warehouse."""
    monkeypatch.setattr(streams, "empty_warehouse", lambda spark: warehouse)
    return lambda name, **tables: QUERIES[name](spark, export(tmp_path, **tables))


@pytest.mark.parametrize("name", FIRST_TABLE_BY_STREAM)
def test_stream_matches_sql_after_out_of_order_input_and_restart(
    deliver, tmp_path, monkeypatch, name
):
    rng = Random(1)
    tables = {
        table: rng.sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }
    batches = [{table: rows[i::3] for table, rows in tables.items()} for i in range(3)]
    deliver(name, **batches[0])
    with stopped_at(FIRST_TABLE_BY_STREAM[name], after_commit=True):
        deliver(name, **batches[1])
    assert_matches_sql(deliver(name), tmp_path, REFERENCE_SQL[name])
    # Treat the last micro-batch as too large to broadcast as a filter on stored rows.
    monkeypatch.setattr(runner, "BROADCAST_ROWS", 0)
    result_df = deliver(name, **batches[2])
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, tmp_path, REFERENCE_SQL[name])


def test_key_conflict_removes_staged_row_and_rejects_later_rows_with_same_key(
    deliver, warehouse
):
    def load_page(page, *rows):
        return deliver(
            "stream_load_transactions", csv_transactions=landed(rows, page=page)
        )

    first = payment("a")
    conflicting = payment("a", amount=5)
    other = payment("b")
    assert_same_rows(load_page(0, first, other), [first, other])
    with stopped_at("staging/transactions"):
        load_page(1, conflicting, other)
    assert_same_rows(load_page(2, first), [other])
    rejects_df = warehouse.rejects().read().select("reason", "line")
    assert_same_rows(
        rejects_df,
        [("repeated_key", record(row)) for row in (first, conflicting, first)],
    )


def test_chargeback_cancels_payment_regardless_of_arrival_order(deliver, warehouse):
    def run_batch(*rows):
        mart_df = deliver("stream_global_metrics", stg_transactions=rows)
        return sorted(row.date_update.day for row in mart_df.collect())

    early, late = (
        payment(op_id, "2022-11-20", status="chargeback") for op_id in ("early", "late")
    )
    assert run_batch(payment("late", "2022-10-01"), payment("kept"), early) == [1, 15]
    unchanged_dirs = warehouse.mart().folders([DAY])
    assert run_batch(payment("early", "2022-10-02"), late) == [15]
    assert warehouse.mart().folders([DAY]) == unchanged_dirs


def test_late_settlement_replaces_unmatched_chargeback_row(deliver):
    def run_batch(*rows):
        return deliver("stream_chargeback_matches", src_transactions=rows).select(
            "done_dt"
        )

    assert_same_rows(run_batch(payment("a", status="chargeback")), [(None,)])
    window_start = "2022-09-15 12:00"
    before_window = "2022-09-15 11:59:59.999"
    assert_same_rows(
        run_batch(payment("a", window_start), payment("a", before_window)),
        [(parse_timestamp(window_start),)],
    )


def test_overdue_state_updates_on_event_time_advance_and_late_rows(deliver):
    def run_batch(*rows):
        overdue_df = deliver("stream_overdue_operations", src_transactions=rows)
        return {row.operation_id: row.state for row in overdue_df.collect()}

    queued = [payment(op_id, "23:30", status="queued") for op_id in "ab"]
    assert run_batch(*queued, payment("clock", "2022-10-16 00:30")) == {}
    assert run_batch(payment("tick", "2022-10-20 08:00")) == {"a": "open", "b": "open"}
    late_rows = payment("b", "2022-10-01", status="queued"), payment("b", "2022-10-02")
    assert run_batch(payment("a", "2022-10-16 00:30"), *late_rows) == {"b": "late"}


def test_late_row_merges_two_multi_day_sessions(deliver):
    def run_batch(rows):
        return deliver("stream_authorisation_bursts", src_transactions=rows)

    times = [
        parse_timestamp("12:00") + step * timedelta(seconds=300)
        for step in range(-1000, 1001)
    ]
    rows = [
        payment(str(step % 7), time, kind="authorisation")
        for step, time in enumerate(times)
    ]
    split_sessions = [(1, times[0], times[999], 7), (1, times[1001], times[-1], 7)]
    assert_same_rows(run_batch(rows[:1000] + rows[1001:]), split_sessions)
    assert_same_rows(run_batch([rows[1000]]), [(1, times[0], times[-1], 7)])


@pytest.mark.parametrize(
    ("name", "module"),
    [("stream_global_metrics", mart), ("stream_hourly_volume", traffic)],
)
def test_micro_batch_aggregates_only_new_rows(
    deliver, tmp_path, monkeypatch, name, module
):
    def run_batch(*rows):
        return deliver(name, src_transactions=rows, stg_transactions=rows)

    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize(df)

    row_counts = []
    monkeypatch.setattr(module, "materialize", materialize_spy)
    run_batch(*(payment(str(i), payer=i % 9 + 1) for i in range(100)))
    assert_matches_sql(run_batch(payment("new")), tmp_path, REFERENCE_SQL[name])
    assert row_counts == [100, 1]


@pytest.mark.parametrize("table", ["global_metrics_payers", "global_metrics_ledger"])
def test_payer_is_counted_until_last_payment_is_cancelled_across_restarts(
    deliver, table
):
    def run_batch(*rows):
        totals_df = deliver("stream_global_metrics", stg_transactions=rows)
        return totals_df.select(
            "cnt_transactions", "cnt_accounts_make_transactions"
        ).first()

    assert run_batch(payment("a"), payment("b"), payment("c", payer=5)) == (3, 2)
    with stopped_at(table, after_commit=True):
        run_batch(payment("a", status="chargeback"))
    assert run_batch() == (2, 2)
    assert run_batch(payment("b", status="chargeback")) == (1, 1)


def test_hot_key_pairs_are_generated_in_parallel_and_only_once(deliver, monkeypatch):
    def new_pairs_spy(*args, **kwargs):
        pairs_df = materialize(original_new_pairs(*args, **kwargs))
        batch_stats.append((pairs_df.count(), len(pairs_df.inputFiles())))
        return pairs_df

    def make_hot_key_row(second, status):
        return payment(
            "hot", parse_timestamp("12:00") + timedelta(seconds=second), status=status
        )

    batch_stats = []
    original_new_pairs = chargebacks._new_pairs
    monkeypatch.setattr(chargebacks, "_new_pairs", new_pairs_spy)
    rows = [
        make_hot_key_row(second, "done" if second < 400 else "chargeback")
        for second in range(800)
    ]
    deliver("stream_chargeback_matches", src_transactions=rows)
    matches_df = deliver(
        "stream_chargeback_matches",
        src_transactions=[make_hot_key_row(800, "chargeback")],
    )
    assert [pair_count for pair_count, _ in batch_stats] == [
        400 * 400,
        400,
    ] and batch_stats[0][1] >= 4
    assert matches_df.count() == 401 * 400
