"""Builders for small test tables. All rows and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook.model import (
    CURRENCIES,
    GLOBAL_METRICS,
    LANDED_LINES,
    TRANSACTIONS,
    TableSpec,
)

DAY = date(2022, 10, 15)
LOGICAL_DATE = date(2022, 10, 16)

SPECS = {
    "src_transactions": TRANSACTIONS,
    "src_currencies": CURRENCIES,
    "csv_transactions": LANDED_LINES,
    "csv_currencies": LANDED_LINES,
    "stg_transactions": TRANSACTIONS,
    "stg_currencies": CURRENCIES,
    "mart_published": GLOBAL_METRICS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
    "decimal(16,2)": pa.decimal128(16, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class Payment(NamedTuple):
    operation_id: str | None
    payer: int | None = 1
    payee: int | None = 2
    currency: int | None = 400
    country: str | None = "velmora"
    status: str | None = "done"
    kind: str | None = "sbp_incoming"
    amount: int | None = 100
    time: datetime | None = None


def parse_timestamp(time: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp, or a time of day on `DAY`. Non-strings are returned unchanged."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{DAY} {time}")


def payment(
    operation_id: str | None, time: str | datetime | None = "12:00", **values
) -> Payment:
    """Build a payment row with mart-eligible defaults, overridden by `values`."""
    return Payment(operation_id, time=parse_timestamp(time), **values)


def rate(
    value: str | None,
    time: str | None = "00:00",
    code: int | None = 400,
    against: int | None = 420,
) -> tuple:
    return (
        parse_timestamp(time),
        code,
        against,
        None if value is None else Decimal(value),
    )


def record(values: Sequence) -> str:
    """Serialize values as one CSV record using the standard library writer."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def landed(
    rows: Iterable[Sequence | str],
    spec: TableSpec = TRANSACTIONS,
    day: date = DAY,
    page: int = 0,
) -> list[tuple]:
    """Build a landing file's lines: a header, then each row as CSV. Strings are used verbatim."""
    lines = [
        row if isinstance(row, str) else record(row) for row in (spec.columns, *rows)
    ]
    file_name = f"stg_{spec.name}_{day}_{page}.csv"
    return [
        (file_name, line_number, day, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, spec), spec.schema)


def export(export_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each table of an export; omitted tables get an empty file."""
    for name, spec in SPECS.items():
        table_dir = export_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), spec),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(export_dir)


def _to_arrow_table(rows: Iterable[Sequence], spec: TableSpec) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()]
    )
    return pa.Table.from_pylist([dict(zip(spec.columns, row)) for row in rows], schema)
