"""Graph analytics over account transfers and currency quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.payments import is_transfer
from daybook.model import USD_CODE
from daybook.operators.graphs.components import connected_components
from daybook.operators.graphs.paths import earliest_arrivals, propagate_minimum
from daybook.operators.graphs.rank import page_rank
from daybook.operators.joins import lookup_join
from daybook.operators.rates import DAY_AND_CURRENCY, closing_quotes
from daybook.operators.settlement import with_charged_back
from daybook.sources.scratch import materialize


def _build_transfer_edges(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_transfer()).withColumnsRenamed(
        {"account_number_from": "source", "account_number_to": "target"}
    )


def find_connected_accounts(transactions: DataFrame) -> DataFrame:
    """Return the id and size of each account's connected component in the transfer graph.

    A component's id is its lowest account number.
    """
    components = connected_components(_build_transfer_edges(transactions))
    return components.selectExpr(
        "node AS account", "component AS group_id", "size AS group_size"
    )


def compute_account_pagerank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over transfers, excluding self-loops and weighting by distinct operations."""
    edges = (
        _build_transfer_edges(transactions)
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct("operation_id").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "account")


def find_tainted_accounts(transactions: DataFrame) -> DataFrame:
    """Find accounts that received tainted transfers, with the earliest arrival time for each.

    A transfer is tainted if it was charged back, which flags its payee as `direct`, or if its payer
    received a tainted transfer at or before the time it was made.
    """
    dated_edges = _build_transfer_edges(transactions).filter(
        all_not_null("transaction_dt")
    )
    transfers = materialize(
        with_charged_back(dated_edges, transactions).selectExpr(
            "source", "target", "transaction_dt AS time", "charged_back"
        )
    )
    seed_nodes = transfers.filter("charged_back").selectExpr(
        "target AS node", "time AS reached"
    )
    tainted_payers = earliest_arrivals(transfers, seed_nodes).withColumnRenamed(
        "node", "source"
    )
    tainted_transfers = lookup_join(transfers, tainted_payers, ["source"]).filter(
        "charged_back OR time >= reached"
    )
    return tainted_transfers.groupBy(F.col("target").alias("account")).agg(
        F.min("time").alias("reached_dt"),
        F.count("*").alias("tainted_transfers"),
        F.bool_or("charged_back").alias("direct"),
    )


def find_shortest_usd_routes(rates: DataFrame) -> DataFrame:
    """Find the shortest conversion route to USD for each day and quoted currency.

    Ties are broken by the smallest `next_currency`. Quotes are neither inverted nor carried over to
    other days. The route columns are null if no route exists.
    """
    quotes = materialize(closing_quotes(rates))

    def extend_routes(known_routes: DataFrame) -> DataFrame:
        next_hops = known_routes.withColumnRenamed(
            "currency_code", "currency_code_with"
        )
        extended_route = _build_route_struct(
            F.col("route.hops") + 1, F.col("rate") * F.col("route.usd_rate")
        )
        return quotes.join(next_hops, ["day", "currency_code_with"]).select(
            *DAY_AND_CURRENCY, extended_route
        )

    usd_quotes = quotes.filter(F.col("currency_code_with") == USD_CODE)
    direct_routes = usd_quotes.select(
        *DAY_AND_CURRENCY, _build_route_struct(F.lit(1), F.col("rate"))
    )
    routes = propagate_minimum(direct_routes, DAY_AND_CURRENCY, "route", extend_routes)
    currency_code = F.explode(F.array("currency_code", "currency_code_with")).alias(
        "currency_code"
    )
    currencies = (
        quotes.select("day", currency_code)
        .filter(F.col("currency_code") != USD_CODE)
        .distinct()
    )
    return currencies.join(routes, DAY_AND_CURRENCY, "left").select(
        *DAY_AND_CURRENCY, "route.*"
    )


def _build_route_struct(hops: Column, usd_rate: Column) -> Column:
    """Build a route struct whose field order makes it sort by hop count, then by next currency."""
    return F.struct(
        hops.cast("bigint").alias("hops"),
        F.col("currency_code_with").alias("next_currency"),
        usd_rate.cast("double").alias("usd_rate"),
    ).alias("route")
