"""Tests for the graph reports against plain Python results on chains, hubs and cycles."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from daybook.model import CURRENCIES
from daybook.reports import networks
from tests.builders import DAY, parse_timestamp, make_df, payment, rate
from tests.comparison import assert_same_rows


def create_transfers_df(spark, edges):
    rows = [payment(str(i), payer=src, payee=dst) for i, (src, dst) in enumerate(edges)]
    return make_df(spark, rows)


def test_long_chain_is_one_connected_component(spark):
    chain = Random(0).sample(range(1000, 3000), 2000)
    hub = [(50, leaf) for leaf in range(10, 40)]
    actual_df = networks.find_connected_accounts(
        create_transfers_df(spark, [*pairwise(chain), *hub, *hub, (7, 7)])
    )
    expected = [(account, 1000, 2000) for account in chain]
    expected += [(account, 10, 31) for account in (50, *range(10, 40))]
    assert_same_rows(actual_df, [*expected, (7, 7, 1)])


def reference_page_rank(edges):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes - set(out_degree))
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    return scores


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(1, 2), (2, 3), (3, 1), (3, 2)], id="everyone pays"),
        pytest.param(
            [(1, 2), (1, 2), (1, 3), (2, 1), (2, 4), (5, 4)], id="some only receive"
        ),
        pytest.param(
            [(2, 1), *((1, leaf) for leaf in range(2, 1500))], id="one pays everyone"
        ),
    ],
)
def test_pagerank_matches_reference_after_twenty_iterations(spark, links):
    actual_df = networks.compute_account_pagerank(
        create_transfers_df(spark, [*links, (1, 1), (9, 9)])
    )
    assert_same_rows(actual_df, reference_page_rank(links).items())


def test_taint_propagates_only_forward_in_time(spark):
    rows = [
        payment("stolen", "10:00", payer=1, payee=2),
        payment("stolen", None, status="chargeback"),
        payment("too early", "09:59:59", payer=2, payee=9),
        payment("same second", "10:00", payer=2, payee=3),
        payment("short but slow", "15:00", payer=2, payee=4),
        payment("long but fast", "11:00", payer=3, payee=4),
        payment("needs the fast way", "12:00", payer=4, payee=5),
        payment("back again", "13:00", payer=5, payee=2),
    ]
    assert_same_rows(
        networks.find_tainted_accounts(make_df(spark, rows)),
        [
            (2, parse_timestamp("10:00"), 2, True),
            (3, parse_timestamp("10:00"), 1, False),
            (4, parse_timestamp("11:00"), 2, False),
            (5, parse_timestamp("12:00"), 1, False),
        ],
    )


def test_taint_stops_at_first_out_of_order_transfer_in_long_chain(spark):
    timestamps = [
        parse_timestamp("10:00") + timedelta(seconds=hop // 2) for hop in range(1000)
    ]
    timestamps[900] = parse_timestamp("09:00")
    rows = [
        payment(str(i), ts, payer=i + 1, payee=i + 2) for i, ts in enumerate(timestamps)
    ]
    pre_taint_payment = payment("decoy", "08:00", payer=5, payee=5000)
    rows += [pre_taint_payment, payment("0", status="chargeback")]
    expected = [(i + 2, ts, 1, i == 0) for i, ts in enumerate(timestamps[:900])]
    assert_same_rows(networks.find_tainted_accounts(make_df(spark, rows)), expected)


def test_selects_shortest_route_and_breaks_ties_by_lowest_next_currency(spark):
    edges = {
        (400, 420): "2",
        (410, 420): "3",
        (430, 410): "5",
        (430, 400): "7",
        (440, 430): "0.5",
    }
    edges |= {
        (410, 400): "9",
        (420, 400): "9",
        (420, 450): "9",
        (460, 470): "9",
        (470, 460): "9",
    }
    rates = [rate(value, "12:00", *pair) for pair, value in edges.items()]
    ignored_rates = [rate("8", "06:00"), rate("0", "18:00"), rate("4", None, 450)]
    routes = [
        (400, 1, 420, 2.0),
        (410, 1, 420, 3.0),
        (430, 2, 400, 14.0),
        (440, 3, 430, 7.0),
    ]
    routes += [(code, None, None, None) for code in (450, 460, 470)]
    actual_df = networks.find_shortest_usd_routes(
        make_df(spark, rates + ignored_rates, CURRENCIES)
    )
    assert_same_rows(actual_df, [(DAY, *route) for route in routes])
