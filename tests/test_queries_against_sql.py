"""Check that each query with a SQL equivalent matches DuckDB's columns, types and rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.queries.catalog import QUERIES
from tests.comparison import REFERENCE_SQL, assert_matches_sql

EXPORTS = ("supplied", "awkward", "empty")


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_root: Path,
    awkward: str,
    empty: str,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = dict(zip(EXPORTS, (str(data_root / "sf0.01"), awkward, empty)))

    def compare(name: str, export: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[export]),
            data_dirs[export],
            REFERENCE_SQL[name],
        )

    items = (item for item in request.session.items if item.module is request.module)
    selected = [
        (item.callspec.params["name"], item.callspec.params["export"]) for item in items
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", EXPORTS)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name, export):
    comparisons[name, export].result()
