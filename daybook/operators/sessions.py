"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import holds
from daybook.functions.times import seconds, slot_number


def with_session_start(
    df: DataFrame, key_column: str, time_column: str, gap_seconds: int
) -> DataFrame:
    """Add `session_start`, starting a new session after any gap longer than `gap_seconds`.

    Rows are bucketed into time slots of `gap_seconds`, so only a slot's first row can start a
    session. The window therefore processes one row per slot, even for heavily skewed keys.
    """
    bucketed = df.withColumn("_slot", slot_number(time_column, gap_seconds))
    slot_bounds = bucketed.groupBy(key_column, "_slot").agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last")
    )
    key_window = Window.partitionBy(key_column).orderBy("_slot")
    continues_session = holds(
        F.col("first") - F.lag("last").over(key_window) <= seconds(gap_seconds)
    )
    session_starts = slot_bounds.withColumn(
        "start", F.when(~continues_session, F.col("first"))
    ).select(
        key_column, "_slot", F.max("start").over(key_window).alias("session_start")
    )
    return bucketed.join(session_starts, [key_column, "_slot"]).drop("_slot")
