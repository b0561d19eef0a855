"""Column expressions for strict CSV parsing and serialization (RFC 4180).

Spark's CSV reader repairs malformed quoting, parses numbers leniently and does not report line
numbers. Loads need strict validation and line numbers, so they split and cast records with these.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import to_column, empty_as_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_TEXT_PATTERN = rf',"?((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?'

# Required text format for each column type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "decimal(5,3)": r"-?[0-9]+(?:\.[0-9]+)?",
    "timestamp_ntz": (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        r"(?:\.[0-9]{1,6})?"
    ),
}


def split_records(file_text: Column | str, width: int) -> Column:
    """Split a file into records, preserving quoted newlines. Malformed records end at the newline.

    A record may span multiple lines only if it has `width` fields, or as many as the header, and
    none of its inner lines is such a record on its own. This prevents unbalanced quotes on two
    malformed lines from enclosing the valid lines between them.
    """
    header = F.regexp_extract(file_text, r"\A[^\r\n]*", 0)
    header_width = F.coalesce(F.array_size(split_fields(header)), F.lit(width))
    quantifiers = f"{{{width - 1}}}", "{%1$d}"

    def build_record_pattern(field_pattern: str) -> str:
        remaining_fields = "|".join(
            f"(?:,{field_pattern}){quantifier}" for quantifier in quantifiers
        )
        return rf"{field_pattern}(?:{remaining_fields})(?=\r?\n|\z)"

    single_line_pattern = build_record_pattern(r'(?:"(?:[^"\n]++|"")*+"|[^",\r\n]*+)')
    multiline_pattern = build_record_pattern(
        rf'(?:"(?:[^"\n]++|""|\n(?!{single_line_pattern}))*+"|[^",\r\n]*+)'
    )
    # Try lines without quotes first, since they are the fastest to match.
    pattern = rf'\G(?!\z)([^"\r\n]*+|{multiline_pattern}|[^\n]*?)(?:\r?\n|\z)'
    return F.regexp_extract_all(
        file_text, F.format_string(pattern, header_width - 1), 1
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields and strip their outer quotes; null if the quoting is malformed."""
    record = to_column(record)
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(rf"\A{_RECORD_PATTERN}\z"),
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_FIELD_TEXT_PATTERN), 1
        ),
    )


def field_text(fields: Column | str, index: Column | int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or missing."""
    return empty_as_null(F.replace(F.get(fields, index), F.lit('""'), F.lit('"')))


def parse_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is invalid for that type."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def join_fields(column_types: Mapping[str, str]) -> Column:
    """Serialize the named columns as one CSV record, with nulls as empty fields."""
    fields_sql = ", ".join(
        _quote_field_sql(name) if data_type == "string" else f"string({name})"
        for name, data_type in column_types.items()
    )
    return F.expr(f"array_join(array({fields_sql}), ',', '')")


def _quote_field_sql(col_name: str) -> str:
    quoted_sql = f"""concat('"', replace({col_name}, '"', '""'), '"')"""
    return rf"""if({col_name} RLIKE '[",\r\n]', {quoted_sql}, {col_name})"""
