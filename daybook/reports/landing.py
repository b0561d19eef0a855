"""Source pagination and data quality checks on the landed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null, holds
from daybook.functions.records import split_fields
from daybook.functions.times import slot_number
from daybook.model import PAGE_ROWS, TableSpec
from daybook.operators.cleaning import nullify_empty_strings
from daybook.operators.groups import GroupedRows
from daybook.operators.parsing import sound_lines, parse_lines
from daybook.sources.landing import Landing
from daybook.sources.table import DayReader, day_rows

# Matches the page number in a delivered file's name, or Spark's per-task file counter.
_PAGE_NUMBER_PATTERN = r"(?<=_|[.-]c)\d+(?=\.csv$)"
_FINDING_SCHEMA = (
    "struct<finding: string, file_name: string, first_page: bigint, last_page: bigint>"
)


def pages(df: DataFrame, spec: TableSpec, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Assign each timestamped row a 0-based `page_no` and 1-based `row_in_page` within its day.

    Rows are ordered by time and then by all other columns, so pagination is deterministic, with no
    overlaps or gaps. To avoid sorting a whole day, rows are numbered within each minute and offset
    by the row count of the day's earlier minutes.
    """
    time_col = spec.time_column
    bucketed = df.filter(all_not_null(time_col)).withColumn(
        "minute", slot_number(time_col, 60)
    )
    cumulative_window = Window.partitionBy("extract_day").orderBy("minute")
    minute_offsets = (
        bucketed.groupBy("minute", F.to_date(time_col).alias("extract_day"))
        .count()
        .withColumn("earlier", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    ordered = GroupedRows.of(bucketed, "minute").in_order(
        time_col, *spec.columns_outside((time_col,))
    )
    return ordered.with_values(minute_offsets).rows.selectExpr(
        "extract_day",
        f"(earlier + place - 1) div {page_rows} AS page_no",
        f"(earlier + place - 1) % {page_rows} + 1 AS row_in_page",
        *spec.columns,
    )


def find_duplicate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return lines dropped by deduplication, each with its first occurrence in the extract day."""
    occurrences = (
        GroupedRows.of(
            lines, *spec.columns, "extract_day", prepare=partial(sound_lines, spec=spec)
        )
        .in_order("file_name", "line_no")
        .with_first(kept_file=F.col("file_name"), kept_line=F.col("line_no"))
    )
    duplicates = occurrences.rows.withColumnRenamed("place", "copy_no").filter(
        F.col("copy_no") > 1
    )
    return duplicates.select(
        "file_name", "line_no", "extract_day", "copy_no", "kept_file", "kept_line"
    )


def check_completeness(
    landing: Landing, source: DayReader, spec: TableSpec
) -> DataFrame:
    """Reconcile landed rows with the source, counting missing and surplus rows per extract day.

    Duplicates are counted. A row landed under the wrong day is missing from one day and surplus in
    the other.
    """
    days = list(landing.extracts)
    source_df = nullify_empty_strings(source.read(days), spec).select(
        *spec.columns,
        F.to_date(spec.time_column).alias("extract_day"),
        F.lit("source").alias("side"),
    )
    side = F.when(F.isnull("reason"), "landed").otherwise("rejected").alias("side")
    landed_df = parse_lines(landing.lines(), spec).select(
        *spec.columns, "extract_day", side
    )
    record_counts = (
        source_df.unionByName(landed_df)
        .groupBy(*spec.columns, "extract_day")
        .agg(
            F.count_if(F.col("side") == "source").alias("source_rows"),
            F.count_if(F.col("side") == "landed").alias("landed_rows"),
            F.count_if(F.col("side") == "rejected").alias("rejected_lines"),
        )
    )
    count_diff = F.col("source_rows") - F.col("landed_rows")
    daily_counts = record_counts.groupBy("extract_day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("source_rows", "landed_rows", "rejected_lines")
        ),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
    )
    date_spine = day_rows(daily_counts.sparkSession, days, "extract_day")
    return date_spine.join(daily_counts, "extract_day", "left").fillna(0)


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected records per load and reason, both with and without duplicates."""
    return rejects.groupBy("table_name", "extract_day", "reason").agg(
        F.count("*").alias("records"), F.sum("copies").alias("row_count")
    )


def find_page_gaps(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Find pages to re-fetch using only the landed files, returning one row per `finding`.

    'missing_pages' gives a range from `first_page` to `last_page`, and the file name with `*` for
    the page number. Pages are 0-based; gaps after the last landed page cannot be detected.
    'no_header' marks a file whose first line is missing or contains none of the column names.
    'no_page_number' marks a file whose name has no parsable page number.
    """
    first_line_fields = F.when(F.col("line_no") == 1, split_fields("line"))
    is_header = holds(F.arrays_overlap(first_line_fields, F.lit(spec.columns)))
    files = lines.groupBy("extract_day", "file_name").agg(
        F.bool_or(is_header).alias("has_header")
    )
    page = (
        F.regexp_extract("file_name", _PAGE_NUMBER_PATTERN, 0)
        .try_cast("int")
        .cast("bigint")
    )
    file_pattern = F.regexp_replace("file_name", _PAGE_NUMBER_PATTERN, "*")
    page_window = Window.partitionBy("extract_day", file_pattern).orderBy(page)
    expected_page = F.zeroifnull(F.lag(page).over(page_window) + 1)

    def build_finding(name: str, condition: Column, *values: Column) -> Column:
        return F.when(condition, F.struct(F.lit(name), *values).cast(_FINDING_SCHEMA))

    findings = F.array(
        build_finding(
            "missing_pages", page > expected_page, file_pattern, expected_page, page - 1
        ),
        build_finding(
            "no_header", ~F.col("has_header"), F.col("file_name"), page, page
        ),
        build_finding("no_page_number", page.isNull(), F.col("file_name"), page, page),
    )
    file_findings = files.withColumn("findings", F.array_compact(findings))
    return file_findings.select("extract_day", F.inline("findings"))
