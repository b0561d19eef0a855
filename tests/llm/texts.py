"""Helpers for building small test corpora. All words and text perturbations are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ke di mo lu ra se ti no vu pa ze wi ño kä".split()
# Names the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc_key text_key digest group lines kept leaf n_tokens epoch n_words score label a.b"
).split()


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 3)))
        for _ in range(count)
    ]


def generate_text(random: Random, n_words: int) -> str:
    return " ".join(words(random, n_words))


def perturb_text(random: Random, text: str, n_replacements: int) -> str:
    tokens = text.split()
    for pos in random.sample(range(len(tokens)), n_replacements):
        tokens[pos] = f"x{random.randrange(10**6)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table).repartition(3)


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 10, then add nulls, blanks, duplicates, reused IDs and a very long text."""
    rows = list(enumerate(texts, 10))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, None),
        (None, texts[0]),
        (None, "no id here"),
    ]
    duplicates = [
        rows[1],
        rows[1],
        (rows[2][0], texts[3]),
        (-(2**62), texts[4]),
        (2**62, texts[4]),
    ]
    return [
        *rows,
        *edge_cases,
        *duplicates,
        (4, f"{generate_text(Random(99), 60_000)} {texts[0]}"),
    ]


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
