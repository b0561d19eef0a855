"""Test helpers for fault injection and temporary Spark config overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from daybook.sources.days import DayIndex


@contextmanager
def stopped_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to `table` and assert the block raises it."""
    original_commit = DayIndex.commit

    def failing_commit(self: DayIndex, *args, **kwargs) -> None:
        is_target_table = self.path.endswith(table)
        if after_commit or not is_target_table:
            original_commit(self, *args, **kwargs)
        if is_target_table:
            raise OSError("stopped by the test")

    with patch.object(DayIndex, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
