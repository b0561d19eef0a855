"""Generate a synthetic export covering ties, key collisions, overflows and nulls.

Values have low cardinality, so collisions are frequent. The data is skewed: one operation and one
payer each account for about a third of the rows. Malformed lines are intentional.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from daybook.model import CURRENCIES, KNOWN_TYPES, STATUSES, TRANSACTIONS, TableSpec
from tests.builders import DAY, Payment, parse_timestamp, landed, record

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        "null",
        "#1",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '",',
        "back\\",
    ),
    *(
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "cr\r",
        "\n",
        "tab\t",
        "nul\x00",
        "\x00",
        "﻿mark",
    ),
    *("é", "é", "～", "\U0001f600" * 30, "\U0001f600" * 31, "a b", "a\x85b"),
]
_START_TIMES = [
    *("2022-10-15 00:00", "2022-10-15 11:59", "2022-10-15 23:55", "2022-10-14 23:58"),
    *(
        "2022-10-15 23:59:59",
        "2022-10-14 23:59:59",
        "2022-09-15 11:59",
        "2022-09-29 23:59:59",
    ),
    *(
        "2022-10-02 02:00",
        "2022-10-31 23:59:59",
        "2022-11-08 08:00",
        "2021-10-15 12:00",
    ),
    *("1969-12-31 23:59:59", "1900-01-01 00:00"),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    0.25,
    0.499999,
    0.5,
    1,
    120,
    120.5,
    121,
    300,
    300.000001,
    600,
    3600,
    3601,
]
_AMOUNTS = [100] * 12 + [-100] * 8 + [1, -7, 5, 0, None, 2**40]
_CURRENCY_CODES = [400] * 5 + [410, 420, 420, 430, 440, 450, None]
_RATES = [
    "0.005",
    "0.5",
    "0.525",
    "0.95",
    "1",
    "1.05",
    "2",
    "99.999",
    "0",
    "-1.5",
    None,
]
_INTEGER_STRINGS = [
    "+1",
    " 1",
    "1.0",
    "1e3",
    "-",
    "٣",
    "9223372036854775808",
    "007",
    "-0",
    '"5"',
    '""',
]
_DECIMAL_STRINGS = [
    "99.9994",
    "99.9995",
    "-99.9995",
    "0.0005",
    ".5",
    "1.",
    "1e1",
    "NaN",
    "0" * 50 + "1",
]
_TIMESTAMP_STRINGS = [
    *(
        "2022-02-30 10:00:00",
        "2022-10-15 24:00:00",
        "2022-10-15 23:59:60",
        "2022-10-15",
    ),
    *("2022-10-15T10:00:00", "2022-10-15 10:00:00.", "2022-10-15 10:00:00.1234567"),
    *("2022-10-15 10:00:00Z", "2022-10-15 1:00:00", '"2022-10-15 10:00:00.5"'),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    payments = [row for index in range(220) for row in _generate_operation(rng, index)]
    rates = [_generate_rate(rng) for _ in range(500)]
    staged = _sample_staging_rows(
        rng, payments, time=8, key=lambda row: (row[0], row[5], row[8])
    )
    return {
        "src_transactions": payments + rng.choices(payments, k=60) + payments[:1] * 40,
        "src_currencies": rates + rng.choices(rates, k=20),
        "csv_transactions": _files(rng, payments + payments[:1] * 90, TRANSACTIONS),
        "csv_currencies": _files(rng, rates, CURRENCIES),
        "stg_transactions": [row for row in staged if row[0] is not None],
        "stg_currencies": _sample_staging_rows(
            rng, rates, time=0, key=lambda row: row[:3]
        ),
        "mart_published": [
            (
                day,
                code,
                Decimal(100),
                count,
                count or None,
                Decimal(1) if count else None,
            )
            for day in (
                DAY,
                DAY - timedelta(days=7),
                date(2021, 10, 15),
                date(2022, 11, 1),
            )
            for code, count in ((400, 1), (990, 0))
        ],
    }


def _generate_operation(rng: Random, index: int) -> Iterable[Payment]:
    choice = rng.choice
    edge_case_id = choice([None, "x" * 60, "x" * 61, *EDGE_CASE_STRINGS])
    base = Payment(
        operation_id=choice(["hot", "hot", "hot", *[f"op{index}"] * 5, edge_case_id]),
        payer=choice([1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 2**62, -1]),
        payee=choice([2, 2, 2, 2, 2, 1, 3, 4, 7, 8, 9, 0]),
        currency=choice(_CURRENCY_CODES),
        country=choice(["velmora", choice(EDGE_CASE_STRINGS)]),
        kind=choice(
            [
                *KNOWN_TYPES,
                *["sbp_incoming", "sbp_outgoing"] * 3,
                *["authorisation"] * 4,
            ]
        ),
        amount=choice(_AMOUNTS) if index % 40 else choice([2**63 - 1, -(2**63)]),
    )
    start_time = parse_timestamp(choice(_START_TIMES[: choice([3, 99])]))
    for status in rng.choices(
        [*STATUSES, "Done"], weights=[5, 4, 1, 10, 1, 1], k=choice([2, 6])
    ):
        if base.operation_id == "hot" and status == "chargeback" and index % 2:
            continue
        offset = timedelta(
            days=choice([0] * 20 + [1, 30]), seconds=choice(_OFFSET_SECONDS)
        )
        row = base._replace(status=status, time=start_time + offset)
        corruptions = [
            {choice(Payment._fields): None},
            {choice(["status", "kind"]): choice(EDGE_CASE_STRINGS)},
        ]
        yield row._replace(**choice([*corruptions, {"amount": 9}, *[{}] * 15]))


def _generate_rate(rng: Random) -> tuple:
    timestamp = parse_timestamp(rng.choice(_START_TIMES)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    value = rng.choice(_RATES)
    currency_pair = rng.choice(_CURRENCY_CODES), rng.choice(
        [420, rng.choice(_CURRENCY_CODES[4:])]
    )
    return (
        None if rng.random() < 0.03 else timestamp,
        *currency_pair,
        value and Decimal(value),
    )


def _sample_staging_rows(
    rng: Random, rows: list[tuple], time: int, key: Callable
) -> list[tuple]:
    """Sample about 80% of the rows, truncate timestamps to seconds and deduplicate by key."""
    sampled = (row for row in rows if rng.random() < 0.8)
    truncated = (
        (*row[:time], row[time] and row[time].replace(microsecond=0), *row[time + 1 :])
        for row in sampled
    )
    return list({key(row): row for row in truncated}.values())


def _files(rng: Random, rows: list[tuple], spec: TableSpec) -> list[tuple]:
    days = [
        DAY + timedelta(days=offset)
        for offset in (-8, -5, -4, -3, -2, -1, 0, 0, 0, 1, 2)
    ]
    lines = landed([], spec, DAY + timedelta(days=3))
    for page, day in enumerate(days, start=2):
        sampled = rng.choices(rows, k=90)
        lines += landed(
            [_maybe_corrupt_line(rng, row, spec) for row in sampled], spec, day, page
        )
    headers = [
        [*reversed(spec.columns)],
        [*spec.columns, "extra"],
        spec.columns[:1] * 9,
    ]
    header_indices = [index for index, line in enumerate(lines) if line[1] == 1]
    for index, header in zip(header_indices[1:], [*map(record, headers), '"broken']):
        lines[index] = (*lines[index][:3], header)
    del lines[header_indices[-1]]
    return lines


def _maybe_corrupt_line(rng: Random, row: tuple, spec: TableSpec) -> str:
    line = record(row)
    fields = [record([value, ""])[:-1] for value in row]
    index, dtype = rng.choice(list(enumerate(spec.types.values())))
    edge_cases_by_type = {
        "bigint": _INTEGER_STRINGS,
        "timestamp_ntz": _TIMESTAMP_STRINGS,
        "string": ['a"b', '"a"b', ' "a"', '""'],
    }
    fields[index] = rng.choice(edge_cases_by_type.get(dtype, _DECIMAL_STRINGS))
    truncated = line[: rng.randrange(len(line))]
    malformed_lines = [
        "",
        truncated,
        line + line,
        f"{line},",
        line.replace(",", ";"),
        record(spec.columns),
    ]
    return rng.choice([*malformed_lines, *[",".join(fields)] * 8, *[line] * 40])
