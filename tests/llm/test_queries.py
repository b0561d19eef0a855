"""Tests for corpus queries on the supplied tables, using reference results and held-out labels."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

import duckdb
import pytest

from daybook.llm import queries, queries_sql
from daybook.llm.queries import read_table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name", ["jaccard_groups", "benchmark_contamination", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_warc_round_trip_preserves_all_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = (
        read_table(spark, data_dir, "pages")
        .selectExpr("page_id", "binary(html)")
        .collect()
    )
    expected = [
        (i, len(html), b32encode(sha1(html).digest()).decode()) for i, html in pages
    ]
    result = queries.warc_round_trip(spark, data_dir)
    assert_same_rows(
        result.select("page_id", "payload_bytes", "payload_digest"), expected
    )


@pytest.mark.parametrize(
    "query, label, recall",
    # The toxicity recall target is lower: about 1 in 15 texts labelled toxic is junk with no insult.
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_recall_and_false_positive_rate_meet_targets(
    spark, data_root, query, label, recall
):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    held_out = query(spark, data_dir).filter("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= recall
