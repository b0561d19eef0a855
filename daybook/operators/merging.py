"""Upserts and dry-run merge previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import all_of, any_of, all_not_null, holds
from daybook.model import CURRENCIES, TRANSACTIONS, TableSpec
from daybook.operators.cleaning import round_to_staging_precision
from daybook.operators.groups import GroupedRows


def upsert(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert a batch, replacing stored rows that match on either the key or the merge key."""
    return _drop_replaced_rows(stored, batch, spec).unionByName(
        batch.select(spec.columns)
    )


def upsert_in_turn(
    stored: DataFrame,
    batches: DataFrame,
    spec: TableSpec,
    turn: str,
    overlap: Column | None = None,
) -> DataFrame:
    """Upsert multiple batches in one pass, with the same result as applying them sequentially.

    `turn` names the column that orders the batches. A row is dropped if a later batch replaces it,
    even if that replacement is itself replaced. The optional `overlap` predicate limits which rows
    are compared across batches; it must be true for all rows whose timestamp is also in another
    batch.
    """
    may_overlap = F.lit(True) if overlap is None else holds(overlap)
    is_latest = all_of(
        ~all_not_null(*key)
        | (F.col(turn) == F.max(turn).over(Window.partitionBy(*key)))
        for key in spec.identities
    )
    # Both windows reuse one shuffle. Keys are unique per batch, so window partitions stay small.
    overlapping = batches.filter(may_overlap).repartition(*_common_key_columns(spec))
    latest = (
        overlapping.withColumn("stays", is_latest).filter("stays").select(spec.columns)
    )
    non_overlapping = batches.filter(~may_overlap).select(spec.columns)
    return (
        _drop_replaced_rows(stored, batches, spec)
        .unionByName(non_overlapping)
        .unionByName(latest)
    )


def _drop_replaced_rows(
    stored: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop stored rows that match the batch on either key.

    A single anti join on the keys' common columns handles both. Nulls never match.
    """

    def match_on(columns: Sequence[str]) -> Column:
        return F.expr(" AND ".join(f"stored.{name} = batch.{name}" for name in columns))

    join_condition = match_on(_common_key_columns(spec)) & any_of(
        map(match_on, spec.identities)
    )
    return stored.alias("stored").join(
        batch.alias("batch"), join_condition, "left_anti"
    )


def _common_key_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.key if all(name in key for key in spec.identities)]


def preview_transactions_merge(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the `action` a merge would take for each distinct source row.

    The action is 'insert', 'unchanged', 'update' (with the old status and amount), or 'ambiguous'
    if the merge key matches multiple rows on either side. Null keys never match. Assumes staging
    has no duplicate rows.
    """
    spec = TRANSACTIONS
    batch = round_to_staging_precision(source, spec).withColumn(
        "is_staged", F.lit(False)
    )
    combined = batch.unionByName(staged.withColumn("is_staged", F.lit(True)))
    origin_flags = F.bool_or(~F.col("is_staged")).alias("in_batch"), F.max(
        "is_staged"
    ).alias("is_staged")
    by_key = GroupedRows.of(combined, *spec.merge_key)
    compared = by_key.transform(
        lambda df: df.groupBy(spec.columns).agg(*origin_flags)
    ).with_totals(
        batch_rows=F.count_if("in_batch"),
        staged_rows=F.count_if("is_staged"),
        old_status=F.max(F.when(F.col("is_staged"), F.col("status"))),
        old_amount=F.max(F.when(F.col("is_staged"), F.col("amount"))),
    )
    action = (
        F.when(~all_not_null(*spec.merge_key) | (F.col("staged_rows") == 0), "insert")
        .when(F.greatest("staged_rows", "batch_rows") > 1, "ambiguous")
        .when(F.col("is_staged"), "unchanged")
        .otherwise("update")
    )
    old_values = [
        F.when(action == "update", F.col(name)).alias(name)
        for name in ("old_status", "old_amount")
    ]
    source_rows = compared.rows.filter("in_batch")
    return source_rows.select(*spec.columns, action.alias("action"), *old_values)


def preview_rates_merge(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the `action` a merge would take for each exchange rate key in the source.

    The action is 'insert', 'unchanged', 'update', or 'conflict' if the source has multiple
    `versions` of the rate.
    """
    key = list(CURRENCIES.key)
    rate = F.col("currency_with_div")
    source_rates = (
        round_to_staging_precision(source, CURRENCIES)
        .filter(all_not_null(*key))
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("versions"), F.max(rate).alias("rate"))
    )
    staged_rates = staged.select(
        *key, rate.alias("old_rate"), F.lit(True).alias("held")
    )
    action = (
        F.when(F.col("versions") > 1, "conflict")
        .when(F.col("held").isNull(), "insert")
        .when(F.col("rate").eqNullSafe(F.col("old_rate")), "unchanged")
        .otherwise("update")
    )
    new_rate = F.when(F.col("versions") == 1, F.col("rate"))
    return source_rates.join(staged_rates, key, "left").select(
        *key, "versions", "old_rate", new_rate.alias("new_rate"), action.alias("action")
    )
