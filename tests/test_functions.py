"""Unit tests for the time, money and CSV record functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from daybook.functions import records, times
from daybook.functions.money import abs_amount, total
from daybook.model import TRANSACTIONS
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import DAY, parse_timestamp, make_df, payment, record


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [payment(text) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("operation_id"))).collect()]


def test_target_day_is_day_before_logical_date():
    assert times.get_target_day(date(2024, 3, 1)) == date(2024, 2, 29)
    assert times.get_target_days(date(2023, 1, 1), date(2023, 1, 2)) == [
        date(2022, 12, 31),
        date(2023, 1, 1),
    ]
    with pytest.raises(ValueError):
        times.get_target_days(date(2023, 1, 2), date(2023, 1, 1))


def test_timestamps_round_half_up_regardless_of_time_zone(spark):
    expected_by_input = {
        "2022-10-15 10:00:00.499999": "2022-10-15 10:00:00",
        "2022-10-15 10:00:00.5": "2022-10-15 10:00:01",
        "2022-12-31 23:59:59.7": "2023-01-01 00:00:00",
        "1969-12-31 23:59:58.5": "1969-12-31 23:59:59",
        # This time falls in a DST gap in the session time zone.
        "2022-10-02 02:30:00.2": "2022-10-02 02:30:00",
    }
    df = make_df(spark, [payment("op", ts) for ts in expected_by_input])
    actual = [
        row[0] for row in df.select(times.round_to_second("transaction_dt")).collect()
    ]
    assert actual == [parse_timestamp(ts) for ts in expected_by_input.values()]


def test_day_filter_uses_half_open_interval(spark):
    included = ["00:00", "23:59:59.999999", "2022-10-17 05:00"]
    excluded = [
        "2022-10-14 23:59:59.999999",
        "2022-10-16 00:00",
        "2021-10-15 12:00",
        None,
    ]
    df = make_df(spark, [payment("op", ts) for ts in included + excluded])
    actual = df.filter(
        times.on_days("transaction_dt", [DAY, date(2022, 10, 17)])
    ).collect()
    assert [row.transaction_dt for row in actual] == [
        parse_timestamp(ts) for ts in included
    ]


def test_sums_and_absolute_amounts_avoid_int64_overflow(spark):
    df = make_df(spark, [payment("op", amount=-(2**63))] * 3)
    assert tuple(df.agg(total("amount"), total(abs_amount("amount"))).first()) == (
        -3 * 2**63,
        3 * 2**63,
    )


def test_parses_fields_written_by_stdlib_csv(spark):
    def get_second_field(line):
        return records.field_text(records.split_fields(line), 1)

    actual = evaluate(
        spark,
        get_second_field,
        [record([text, text, text]) for text in EDGE_CASE_STRINGS],
    )
    assert actual == [text or None for text in EDGE_CASE_STRINGS]


def test_serialized_records_match_stdlib_csv(spark):
    rows = [
        payment(text, country=text, amount=None) for text in [*EDGE_CASE_STRINGS, None]
    ]
    actual = (
        make_df(spark, rows).select(records.join_fields(TRANSACTIONS.types)).collect()
    )
    assert [row[0] for row in actual] == [record(row) for row in rows]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # These records are intentionally malformed.
    malformed = ['a,"b', 'a,b"', '"a"b,c', 'a, "b"', '"""', "a\nb", "a,b\r", '"a",b\n']
    assert evaluate(spark, records.split_fields, malformed) == [None] * len(malformed)


def test_split_fields_handles_very_large_field(spark):
    text = 'a,"' * 300_000
    assert evaluate(spark, records.split_fields, [record([text, "b"])])[0][1] == "b"


def test_truncated_record_does_not_consume_next_record(spark):
    # The second record is intentionally truncated.
    text = 'a,"two\nlines"\r\nb,"torn\nc,d\n\ne,f'
    expected = ['a,"two\nlines"', 'b,"torn', "c,d", "", "e,f"]
    split = partial(records.split_records, width=2)
    assert evaluate(spark, split, [text, text + "\n"]) == [expected, expected]


def test_lines_between_truncated_records_are_not_merged(spark):
    # Intentionally truncated: if merged, the first pair has too few fields, the second just enough.
    files = [['a,b,"torn', "junk", 'end",c,d'], ['a,"torn', "b,c,d", 'end",e']]
    files = [["x,y,z", *lines] for lines in files] + [["x,y,z,added", 'a,"b\n\nc",d,e']]
    split = partial(records.split_records, width=3)
    assert evaluate(spark, split, ["\n".join(lines) for lines in files]) == files


@pytest.mark.parametrize(
    ("kind", "values", "unfit"),
    [
        (
            "bigint",
            {"007": 7, str(-(2**63)): -(2**63)},
            ["+1", " 1", "1.0", "1\n", str(2**63)],
        ),
        (
            "decimal(5,3)",
            {
                "0.0005": Decimal("0.001"),
                "-99.9994": Decimal("-99.999"),
                "1." + "0" * 50: 1,
            },
            ["99.9995", ".5", "1.", "1e1", "9" * 50],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59.5": parse_timestamp("2024-02-29 23:59:59.5")},
            [
                "2023-02-29 00:00:00",
                "2022-10-15",
                "2022-10-15 24:00:00",
                "2022-10-15T10:00:00",
            ],
        ),
    ],
)
def test_parse_field_casts_only_strictly_valid_values(spark, kind, values, unfit):
    actual = evaluate(
        spark, lambda text: records.parse_field(text, kind), [*values, *unfit]
    )
    assert actual == [*values.values(), *[None] * len(unfit)]
