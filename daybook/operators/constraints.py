"""Checks for unique-key and not-null constraints, which file storage does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.model import TableSpec
from daybook.operators.cleaning import deduplicate

_MAX_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised before any write when rows violate a unique-key or not-null constraint."""


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ConstraintError`, listing a few offending keys, if any constraint is violated."""
    per_key = df.groupBy(*spec.key).agg(
        F.count("*").alias("rows"),
        F.count_if(~all_not_null(*spec.required)).alias("incomplete"),
    )
    violations = per_key.filter((F.col("rows") > 1) | (F.col("incomplete") > 0)).take(
        _MAX_EXAMPLES
    )
    if violations:
        raise ConstraintError(
            f"rows unfit for {spec.name}: {[row.asDict() for row in violations]}"
        )


def find_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys that contain a null or are not unique at staging precision.

    `kind` is 'null_key', 'conflict' if the key's rows differ, or 'repeat' for exact duplicates.
    """
    counts = F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    per_key = deduplicate(df, spec).groupBy(*spec.key).agg(*counts)
    violation_type = (
        F.when(~all_not_null(*spec.key), "null_key")
        .when(F.col("distinct_rows") > 1, "conflict")
        .when(F.col("row_count") > 1, "repeat")
    )
    return per_key.withColumn("kind", violation_type).filter(all_not_null("kind"))
