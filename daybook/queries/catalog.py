"""Registry of query functions, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    accounts,
    estimates,
    ingest,
    landing,
    learning,
    mart,
    networks,
    operations,
    quality,
    streams,
    turnover,
)

_MODULES = (
    ingest,
    mart,
    landing,
    quality,
    turnover,
    accounts,
    operations,
    streams,
    estimates,
    networks,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
