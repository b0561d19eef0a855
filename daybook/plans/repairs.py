"""Repair jobs: reload incorrectly parsed files and restate totals converted at outdated rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import CONVERTED_AMOUNT_TYPE, convert_amount, or_zero
from daybook.functions.times import parse_collected_days, collect_days
from daybook.model import CURRENCIES, TableSpec, get_source_table
from daybook.operators.cleaning import round_to_staging_precision, to_reject_records
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.operators.metrics import group_totals, convert_group_totals
from daybook.operators.parsing import infer_file_layouts, screen_typed, parse_lines
from daybook.operators.rates import DAY_AND_CURRENCY, rate_or_par, summed_rates
from daybook.plans.batch import Batch
from daybook.plans.publish import replace_days, read_settled_payments
from daybook.plans.warehouse import Warehouse
from daybook.sources.landing import Landing
from daybook.sources.scratch import (
    lasting_tables,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from daybook.sources.table import Source

# The latest restatement of each USD total caused by a rate revision.
RESTATEMENTS = TableSpec(
    name="restatements",
    types={
        "date_update": "date",
        "currency_code": "bigint",
        "old_total": CONVERTED_AMOUNT_TYPE,
        "new_total": CONVERTED_AMOUNT_TYPE,
        "difference": CONVERTED_AMOUNT_TYPE,
    },
    time_column="date_update",
    key=("date_update", "currency_code"),
    sort_by=("currency_code",),
    small_days=True,
)


@temporary_tables()
def reload_by_header(
    warehouse: Warehouse, table_name: str, landing: Landing | None = None
) -> int:
    """Reload files with reordered or extra columns by header name; return the merged row count.

    The files are loaded as one batch. After the staging commit, their existing rejects are replaced
    with the lines that still fail, each with an updated reason.
    """
    spec = get_source_table(table_name)
    lines = (landing or warehouse.landing(spec)).lines()
    layouts, metrics = materialize_with_metrics(
        infer_file_layouts(lines, spec).filter("rearranged"), files=F.count("*")
    )
    parsed = parse_lines(lines, spec, broadcast_if_small(layouts, metrics["files"]))
    parsed, metrics = materialize_with_metrics(parsed, days=collect_days("extract_day"))
    batch = Batch.check(parsed, partial(screen_typed, spec=spec), spec)
    staging = warehouse.staging(spec)
    rejects = warehouse.rejects().of(spec)
    staging.commit(
        staging.draft(batch.merged_into(staging), batch.sizes), replacing=batch.days
    )
    days = parse_collected_days(metrics["days"])
    retained_rejects = lookup_join(
        rejects.read(days), layouts, ["file_name"], "left_anti"
    )
    rejects.write(
        retained_rejects.unionByName(_get_rejected_lines(parsed, batch)), replacing=days
    )
    return batch.rows_clean


def _get_rejected_lines(parsed: DataFrame, batch: Batch) -> DataFrame:
    """Return a reject record for each line that fails parsing or the batch's key validation."""
    key = F.struct(*batch.spec.key).alias("key")
    invalid_key_rows = batch.checked.filter("reason IN ('null_key', 'repeated_key')")
    key_violations = invalid_key_rows.select(
        key, F.col("reason").alias("flaw")
    ).distinct()
    validated = lookup_join(
        round_to_staging_precision(parsed, batch.spec).select("*", key),
        key_violations,
        ["key"],
    )
    validated = validated.withColumns(
        {"reason": F.coalesce("reason", "flaw"), "copies": F.lit(1)}
    )
    return to_reject_records(validated, batch.spec)


@temporary_tables()
def restate_rates(source: Source, warehouse: Warehouse) -> DataFrame:
    """Upsert all source rates and republish the days whose USD totals change as a result.

    Returns the changed totals, which are also written to `RESTATEMENTS`. Payments are read only for
    days with a changed rate. Rates are committed last, so a rerun after an interruption detects the
    same changes.
    """
    batch = Batch.from_source(source.source(CURRENCIES).read(), CURRENCIES)
    staging = warehouse.staging(CURRENCIES)
    new_rates = materialize(batch.merged_into(staging))
    rate_changes, metrics = materialize_with_metrics(
        _get_rate_changes(staging.read(batch.days), new_rates), days=collect_days("day")
    )
    totals = materialize(
        group_totals(
            read_settled_payments(warehouse, parse_collected_days(metrics["days"]))
        )
    )
    with lasting_tables():
        restatements, metrics = materialize_with_metrics(
            _compute_restatements(totals, rate_changes), days=collect_days("day")
        )
    days = parse_collected_days(metrics["days"])
    restatement_table = warehouse.derived(RESTATEMENTS)
    new_records = restatements.withColumnRenamed("day", RESTATEMENTS.time_column)
    retained_records = restatement_table.read(days).join(
        new_records, list(RESTATEMENTS.key), "left_anti"
    )
    restatement_table.write(retained_records.unionByName(new_records), replacing=days)
    replace_days(
        warehouse,
        convert_group_totals(totals.join(restatements, "day", "semi"), new_rates),
        days,
    )
    batch.load(warehouse, extract_days=None)
    return restatements


def _get_rate_changes(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return the `old` and `new` summed rates for each day and currency where they differ."""
    old_summed_rates = summed_rates(old_rates).withColumnRenamed("rate", "old")
    joined = old_summed_rates.join(summed_rates(new_rates), DAY_AND_CURRENCY, "full")
    return joined.withColumns(
        {"old": rate_or_par("old"), "new": rate_or_par("rate")}
    ).filter("old != new")


def _compute_restatements(totals: DataFrame, rate_changes: DataFrame) -> DataFrame:
    old_total, new_total = (
        convert_amount(or_zero("amount"), rate_column) for rate_column in ("old", "new")
    )
    restatements = totals.join(rate_changes, DAY_AND_CURRENCY).select(
        *DAY_AND_CURRENCY,
        old_total.alias("old_total"),
        new_total.alias("new_total"),
        (new_total - old_total).cast(CONVERTED_AMOUNT_TYPE).alias("difference"),
    )
    return restatements.filter("difference != 0")
