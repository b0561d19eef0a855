"""Parsing tests. Load IDs are implementation-defined, so the SQL comparison excludes them."""

from __future__ import annotations

import pytest

from daybook.model import TRANSACTIONS
from daybook.operators.parsing import batch_rows
from daybook.queries import landing, landing_sql
from daybook.sources.snapshot import Snapshot
from tests.comparison import assert_same_rows, database

PARSER_CASES = {
    "transactions": (
        landing.parse_landed_transactions,
        landing_sql.VALID_TRANSACTION_LINES,
    ),
    "currencies": (landing.parse_landed_currencies, landing_sql.VALID_RATE_LINES),
}


@pytest.mark.parametrize("table", PARSER_CASES)
def test_valid_lines_are_parsed_with_unique_ordered_load_ids(
    spark, data_root, awkward, empty, table
):
    query, sql = PARSER_CASES[table]
    for data_dir in (str(data_root / "sf0.1"), awkward, empty):
        rows = sorted(query(spark, data_dir).collect(), key=lambda row: row.load_id)
        assert len({row.load_id for row in rows}) == len(rows)
        with database(data_dir) as connection:
            assert [row[:2] + row[3:] for row in rows] == connection.sql(sql).fetchall()


def test_load_ids_are_independent_of_partitioning(spark, awkward):
    lines_df = Snapshot(spark, awkward).landing(TRANSACTIONS).lines()
    repartitioned_df = lines_df.repartition(5)
    assert_same_rows(
        batch_rows(repartitioned_df, TRANSACTIONS), batch_rows(lines_df, TRANSACTIONS)
    )
