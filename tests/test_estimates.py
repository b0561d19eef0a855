"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from daybook.model import TRANSACTIONS
from daybook.plans.publish import publish_payer_sketches
from daybook.queries import estimates, estimates_sql
from daybook.reports.estimates import estimate_payers_by_period
from tests.builders import DAY, parse_timestamp, export, make_df, payment
from tests.comparison import database


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty", "crowded"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "supplied":
        return str(data_root / "sf0.1")
    if request.param != "crowded":
        return request.getfixturevalue(request.param)
    # Use high-cardinality groups so that no sketch can retain every value.
    rng = Random(0)
    rows = [
        payment(
            str(i),
            parse_timestamp("12:00") + timedelta(days=i % 2),
            payer=rng.randrange(1, 60_000),
            payee=int(100_000 ** rng.random()),
            amount=int(rng.lognormvariate(12, 2)) * rng.choice([1, -1]),
        )
        for i in range(120_000)
    ]
    return export(
        tmp_path_factory.mktemp("crowded"), src_transactions=rows, stg_transactions=rows
    )


def by_key(rows, width):
    values_by_key = {tuple(row[:width]): tuple(row[width:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_estimated_and_exact(query, spark, folder, sql, key_width):
    with database(folder) as connection:
        exact = by_key(connection.sql(sql).fetchall(), key_width)
    return by_key(query(spark, folder).collect(), key_width), exact


def near(estimate, count):
    return estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_daily_counts_within_error_bounds(spark, folder):
    sql = estimates_sql.EXACT_DAILY_COUNTS
    approx, exact = collect_estimated_and_exact(
        estimates.approx_daily_counts, spark, folder, sql, 2
    )
    assert approx.keys() == exact.keys()
    for key, (row_count, *counts) in exact.items():
        assert approx[key][0] == row_count and all(map(near, approx[key][1:], counts))


def test_approx_payers_by_period_within_error_bounds(spark, folder):
    sql = estimates_sql.EXACT_PAYERS_BY_PERIOD
    approx, exact = collect_estimated_and_exact(
        estimates.approx_payers_by_period, spark, folder, sql, 3
    )
    assert approx.keys() == exact.keys()
    for key, (day_count, payer_count) in exact.items():
        assert approx[key][0] == day_count and near(approx[key][1], payer_count)


def test_approx_amount_quantiles_within_error_bounds(spark, folder):
    sql = estimates_sql.SORTED_PAYMENT_SIZES
    approx, exact = collect_estimated_and_exact(
        estimates.approx_amount_quantiles, spark, folder, sql, 2
    )
    assert approx.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        row_count, max_amount, *quantiles = approx[key]
        assert (row_count, max_amount) == (
            len(amounts),
            amounts[-1],
        ) and quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(amounts, amount)
            high_rank = bisect_right(amounts, amount)
            assert low_rank < high_rank
            assert (
                low_rank <= (q + 0.005) * row_count + 1
                and high_rank >= (q - 0.005) * row_count - 1
            )


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    sql = estimates_sql.EXACT_ROWS_PER_ACCOUNT
    approx, exact = collect_estimated_and_exact(
        estimates.approx_heavy_accounts, spark, folder, sql, 2
    )
    assert {
        key for key, (total, row_count) in exact.items() if row_count >= 0.005 * total
    } <= approx.keys()
    for key, (role_total, estimate) in approx.items():
        total, row_count = exact[key]
        assert role_total == total and row_count >= 0.0025 * total
        assert abs(estimate - row_count) <= max(1, 0.001 * total)


def test_new_daily_sketch_merges_with_stored_sketches(spark, warehouse):
    staging = warehouse.staging(TRANSACTIONS)
    staging.write(
        make_df(spark, [payment(str(i), "2022-10-14", payer=i) for i in (1, 2)])
    )
    publish_payer_sketches(warehouse)
    staging.replace_all(make_df(spark, [payment(str(i), payer=i) for i in (2, 3)]))
    periods = estimate_payers_by_period(
        publish_payer_sketches(warehouse, [DAY]).read()
    ).collect()
    assert [(row.days, row.approx_payers) for row in periods] == [(2, 3)] * 4
