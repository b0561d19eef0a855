"""Helpers for building and combining column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [col.alias(name) for name, col in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_not_null(*col_names: str) -> Column:
    """True where none of the named columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names) or "true")


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))
