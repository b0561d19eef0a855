"""Skew-resistant joins that avoid sending a hot key to a single task.

Spark broadcasts a join side whose measured size is small enough. Otherwise it shuffles both sides,
and adaptive query execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_of

# Maximum row count for broadcasting a table of known size.
BROADCAST_ROWS = 200_000
# In a many-to-many join, keys with more rows than this are salted across multiple tasks.
CELL_ROWS = 256


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is at most `BROADCAST_ROWS`."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    AQE does not split a skewed join that shares its shuffle with an upstream or downstream
    aggregation. Adding the key's hash to the join condition forces a separate shuffle.
    """
    key_aliases = {name: f"_{name}" for name in key}
    keys_match = all_of(
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    )
    hashes_match = F.hash(*key_aliases) == F.hash(*key_aliases.values())
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), keys_match & hashes_match, how
    )
    return joined.drop(*key_aliases.values())


def salt_for_grid_join(
    left: DataFrame, left_id_col: str, right: DataFrame, right_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `cell`, to both sides of a many-to-many join as an extra join key.

    Each side needs a `crowd` column with the key's row count, and an ID column that distinguishes
    rows within a key. A hot key is split into a square grid of cells. Each left row is replicated
    across one grid row and each right row across one grid column, so every pair matches exactly
    once. The grid grows with the key's size until it is large enough to use all tasks.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = F.least(
        F.ceil(F.col("crowd") / CELL_ROWS), F.lit(2 * isqrt(num_partitions))
    )
    grid_row, grid_col = (
        F.pmod(F.xxhash64(id_col), width) for id_col in (left_id_col, right_id_col)
    )
    return (
        left.withColumn(
            "cell",
            F.explode(F.sequence(grid_row * width, grid_row * width + width - 1)),
        ),
        right.withColumn(
            "cell", F.explode(F.sequence(grid_col, width * width - 1, width))
        ),
    )
