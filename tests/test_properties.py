"""Property-based tests that check invariants on generated rows with frequent key collisions."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.model import TRANSACTIONS
from daybook.operators.cleaning import deduplicate
from daybook.operators.merging import upsert, upsert_in_turn
from daybook.operators.sessions import with_session_start
from daybook.plans import publish
from daybook.queries import mart
from daybook.queries.setting import create_working_copy
from daybook.sources.snapshot import Snapshot
from tests.awkward import generate_edge_case_tables
from tests.builders import DAY, parse_timestamp, export, make_df, payment
from tests.comparison import REFERENCE_SQL, assert_matches_sql, assert_same_rows

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

batches = st.lists(
    st.builds(
        payment,
        st.sampled_from("ab"),
        st.sampled_from(["10:00", "11:00"]),
        status=st.sampled_from(["queued", "done"]),
        payer=st.sampled_from([1, 2, None]),
        amount=st.integers(0, 99),
    ),
    min_size=3,
    unique_by=lambda row: (row.operation_id, row.time, row.status),
)


def reference_upsert(stored, batch):
    def matches(new, old):
        same_accounts = new.payer is not None and (new.payer, new.payee) == (
            old.payer,
            old.payee,
        )
        same_id_and_time = (new.operation_id, new.time) == (old.operation_id, old.time)
        return same_id_and_time and (new.status == old.status or same_accounts)

    return [
        old for old in stored if not any(matches(new, old) for new in batch)
    ] + batch


@hypothesis_settings
@given(stored=batches, batch=batches)
def test_upsert_is_idempotent(spark, stored, batch):
    first_upsert_df = upsert(
        make_df(spark, stored), make_df(spark, batch), TRANSACTIONS
    )
    second_upsert_df = upsert(first_upsert_df, make_df(spark, batch), TRANSACTIONS)
    assert_same_rows(second_upsert_df, reference_upsert(stored, batch))


@hypothesis_settings
@given(stored=batches, waiting=st.lists(batches, min_size=3, max_size=4))
def test_multi_batch_upsert_matches_sequential_upserts(spark, stored, waiting):
    numbered_batches = [
        [row._replace(amount=i) for row in batch] for i, batch in enumerate(waiting)
    ]
    updates_df = make_df(spark, sum(numbered_batches, [])).withColumn(
        "turn", F.col("amount")
    )
    result_df = upsert_in_turn(make_df(spark, stored), updates_df, TRANSACTIONS, "turn")
    for batch in numbered_batches:
        stored = reference_upsert(stored, batch)
    assert_same_rows(result_df, stored)


@hypothesis_settings
@given(
    pauses=st.lists(
        st.sampled_from([0, 1, 299.5, 300, 300.000001, 599, 601]), min_size=20
    )
)
def test_session_ends_exactly_when_inactivity_exceeds_gap(spark, pauses):
    event_time = session_start = parse_timestamp("23:00")
    expected = [(event_time, session_start)]
    for gap_seconds in pauses:
        event_time += timedelta(seconds=gap_seconds)
        session_start = event_time if gap_seconds > 300 else session_start
        expected.append((event_time, session_start))
    df = make_df(spark, [payment("a", event_time) for event_time, _ in expected])
    result_df = with_session_start(df, "operation_id", "transaction_dt", 300)
    assert_same_rows(result_df.select("transaction_dt", "session_start"), expected)


def test_deduplicate_is_idempotent(spark, awkward):
    deduped_df = deduplicate(
        Snapshot(spark, awkward).source_transactions, TRANSACTIONS
    ).drop("copies")
    assert_same_rows(
        deduplicate(deduped_df, TRANSACTIONS), deduped_df.withColumn("copies", F.lit(1))
    )


def test_source_duplicates_do_not_affect_mart(spark, awkward, tmp_path):
    duplicated_dir = export(
        tmp_path,
        **{name: rows * 2 for name, rows in generate_edge_case_tables().items()},
    )
    assert_matches_sql(
        mart.warehouse_rebuild(spark, duplicated_dir),
        awkward,
        REFERENCE_SQL["warehouse_rebuild"],
    )


def test_backfill_matches_daily_publishing(spark, awkward):
    dates = [DAY + timedelta(days=offset) for offset in range(3)]
    daily_warehouse = create_working_copy(Snapshot(spark, awkward))
    for logical_date in dates:
        publish.publish_day(daily_warehouse, logical_date)
    backfill_df = mart.global_metrics_backfill(spark, awkward, dates[0], dates[-1])
    assert_same_rows(backfill_df, daily_warehouse.mart().read())
