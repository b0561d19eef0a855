"""Cleaning and validation applied to input data before it is loaded into staging.

A *screened* row has the table's columns at staging precision, an `extract_day` and a reject
`reason`, which is null if the row has passed all checks so far. Rejected lines from landing files
also keep their `file_name`, `line_no` and raw `line`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import (
    any_of,
    empty_as_null,
    all_not_null,
    alias_columns,
    null,
)
from daybook.functions.records import join_fields
from daybook.functions.times import round_to_second
from daybook.model import REJECTS, TableSpec
from daybook.operators.groups import GroupedRows, Step

LINEAGE_COLUMNS = ("file_name", "line_no", "line")


def round_to_staging_precision(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Round the time column half-up to whole seconds."""
    return rows.withColumn(spec.time_column, round_to_second(spec.time_column))


def nullify_empty_strings(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace empty strings with null, matching the effect of a CSV round trip."""
    string_cols = [name for name, dtype in spec.types.items() if dtype == "string"]
    return rows.withColumns({name: empty_as_null(name) for name in string_cols})


def too_long(spec: TableSpec) -> Column:
    """Return a condition that is true where any string exceeds its staging column's max length.

    Byte length is checked first because it is cheaper to compute than character length.
    """
    return any_of(
        F.expr(f"octet_length({name}) > {limit} AND length({name}) > {limit}")
        for name, limit in spec.max_lengths.items()
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in `copies`. Nulls compare equal."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def deduplicate(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows at staging precision, recording their occurrence count in `copies`."""
    return count_copies(round_to_staging_precision(rows, spec))


def screen_source(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize and validate rows read directly from the source, as is done for landed lines."""
    screened = nullify_empty_strings(rows, spec).withColumns(
        {
            "extract_day": F.to_date(spec.time_column),
            "reason": F.when(too_long(spec), "length"),
        }
    )
    return round_to_staging_precision(screened, spec)


def check_key(
    rows: DataFrame,
    spec: TableSpec,
    validate: Step = lambda rows: rows,
    per_day: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Validate and deduplicate rows, adding a `copies` count and any extra aggregates.

    Rows with a null key column are then rejected as 'null_key'. If distinct rows share a key, all
    are rejected as 'repeated_key', since there is no way to tell which is correct. With `per_day`,
    duplicates and key conflicts are only detected within each extract day.
    """
    # Also group by the lineage columns to avoid skew from lines whose key could not be parsed.
    group_cols = [
        *spec.key,
        *(name for name in LINEAGE_COLUMNS if name in rows.columns),
    ]
    aggregates["copies"] = F.count("*")
    if per_day:
        group_cols.append("extract_day")
    else:
        aggregates["extract_day"] = F.min("extract_day")
    dedup_cols = [*group_cols, *spec.columns_outside(spec.key), "reason"]
    by_key = GroupedRows.of(rows, *group_cols, prepare=validate)
    deduped = by_key.transform(
        lambda df: df.groupBy(dedup_cols).agg(*alias_columns(aggregates))
    )
    with_counts = deduped.with_totals(claims=F.count_if(F.isnull("reason"))).rows
    key_error = F.when(~all_not_null(*spec.key), "null_key").when(
        F.col("claims") > 1, "repeated_key"
    )
    return with_counts.withColumn("reason", F.coalesce("reason", key_error)).drop(
        "claims"
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("reason"))


def to_reject_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected rows, conformed to the rejects table schema."""
    missing_cols = {
        name: null(REJECTS.types[name])
        for name in LINEAGE_COLUMNS
        if name not in df.columns
    }
    line = F.coalesce("line", join_fields(spec.types))
    return (
        df.filter(all_not_null("reason"))
        .withColumns(missing_cols)
        .withColumns({"table_name": F.lit(spec.name), "line": line})
        .select(REJECTS.columns)
    )
