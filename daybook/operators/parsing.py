"""Parse raw lines from landing files into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import any_of
from daybook.functions.records import field_text, split_fields, parse_field
from daybook.model import TableSpec
from daybook.operators.cleaning import (
    LINEAGE_COLUMNS,
    filter_accepted,
    round_to_staging_precision,
    too_long,
)
from daybook.operators.joins import broadcast_if_small
from daybook.sources.scratch import materialize_with_metrics

_IDS_PER_DAY = 10**12
_FILE = ["extract_day", "file_name"]


def parse_lines(
    lines: DataFrame, spec: TableSpec, layouts: DataFrame | None = None
) -> DataFrame:
    """Parse each non-header line, adding the table's columns and a reject `reason`.

    Fields are mapped by position. If `layouts` is given, only its files are parsed, and fields are
    mapped by each file's header. The reason is null for valid lines. Otherwise it is the first
    failed check: 'shape' (malformed quoting or wrong field count), 'type' (a value that cannot be
    parsed as its column's type) or 'length' (a string that is too long).
    """
    records = lines.filter(F.col("line_no") > 1)
    field_count = len(spec.types)
    indexes = list(range(field_count))
    if layouts is not None:
        records = records.join(layouts, "file_name")
        field_count = F.col("width")
        indexes = [F.col("indexes")[position] for position in indexes]
    raw_fields = _with_inlined_columns(
        records, split_fields("line").alias("_fields")
    ).select(
        *lines.columns,
        F.array_size("_fields").eqNullSafe(field_count).alias("_shaped"),
        *(
            field_text("_fields", index).alias(f"_{name}")
            for index, name in zip(indexes, spec.types)
        ),
    )
    parsed = raw_fields.withColumns(
        {
            name: parse_field(F.col(f"_{name}"), dtype)
            for name, dtype in spec.types.items()
        }
    )
    has_type_error = any_of(
        F.col(f"_{name}").isNotNull() & F.col(name).isNull()
        for name, dtype in spec.types.items()
        if dtype != "string"
    )
    reason = (
        F.when(~F.col("_shaped"), "shape")
        .when(has_type_error, "type")
        .when(too_long(spec), "length")
    )
    return parsed.select(*lines.columns, _inline(*spec.columns, reason.alias("reason")))


def screen_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return screen_typed(parse_lines(lines, spec), spec)


def screen_typed(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Round parsed lines to staging precision, keeping lineage values only for rejected lines."""
    is_rejected = F.isnotnull("reason")
    lineage = {name: F.when(is_rejected, F.col(name)) for name in LINEAGE_COLUMNS}
    return round_to_staging_precision(lines, spec).withColumns(lineage)


def sound_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid lines as typed rows at staging precision."""
    return round_to_staging_precision(
        filter_accepted(parse_lines(lines, spec)), spec
    ).drop("line", "reason")


def batch_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return valid rows at staging precision, with a `load_id` that increases in line order.

    Each extract day has its own ID range, so its IDs are deterministic across runs. Only the files
    need sorting: a row's ID is its file's offset plus its line number.
    """
    max_line_no = F.greatest(F.max("line_no"), F.lit(0))
    day_window = Window.partitionBy("extract_day").orderBy("file_name")
    preceding_lines = F.sum(max_line_no).over(day_window) - max_line_no
    offset = (F.unix_date("extract_day") * _IDS_PER_DAY + preceding_lines).alias(
        "load_id"
    )
    offsets, metrics = materialize_with_metrics(
        lines.groupBy(_FILE).agg(offset), files=F.count("*")
    )
    numbered = lines.join(broadcast_if_small(offsets, metrics["files"]), _FILE)
    numbered = numbered.withColumn("load_id", F.col("load_id") + F.col("line_no"))
    return sound_lines(numbered, spec).select(
        "file_name", "line_no", "load_id", *spec.columns
    )


def infer_file_layouts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the header's field count (`width`) and table column `indexes` for each `file_name`.

    `rearranged` is true if the header contains every table column exactly once, but in a different
    order or with extra columns.
    """
    field_count = F.array_size("fields")
    expected_cols = F.lit(spec.columns)
    # array_position returns 0 for a missing column, which gives an index past the last field.
    indexes = [
        field_count - F.array_position(F.reverse("fields"), name)
        for name in spec.columns
    ]
    matched_cols = F.filter("fields", lambda field: field.isin(spec.columns))
    has_all_cols = F.sort_array(matched_cols) == F.sort_array(expected_cols)
    return _with_inlined_columns(
        lines.filter(F.col("line_no") == 1), split_fields("line").alias("fields")
    ).select(
        "file_name",
        field_count.alias("width"),
        F.array(*indexes).cast("array<int>").alias("indexes"),
        (has_all_cols & (F.col("fields") != expected_cols)).alias("rearranged"),
    )


def fields_by_header(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract each line's raw string fields by header name rather than by position.

    Lines with malformed quoting or a different field count from their header are dropped. Columns
    missing from the header are null; for duplicate header names, the last occurrence is used.
    """
    fields = split_fields("line").alias("fields")
    field_count = F.array_size("fields")
    records = lines.filter(F.col("line_no") > 1).join(
        infer_file_layouts(lines, spec), "file_name"
    )
    well_formed = _with_inlined_columns(records, fields).filter(
        field_count == F.col("width")
    )
    return well_formed.select(
        "file_name",
        "line_no",
        *(
            field_text("fields", F.col("indexes")[position]).alias(name)
            for position, name in enumerate(spec.columns)
        ),
    )


def _with_inlined_columns(df: DataFrame, *columns: Column) -> DataFrame:
    return df.select("*", _inline(*columns))


def _inline(*columns: Column | str) -> Column:
    """Wrap columns in a generator so downstream filters do not re-evaluate their expressions."""
    return F.inline(F.array(F.struct(*columns)))
