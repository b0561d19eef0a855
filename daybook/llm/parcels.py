"""Shuffle large numbers of small records by packing each batch into one Spark row per bucket."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from daybook.llm.grams import find_runs

PACKED_BATCH_SCHEMA = "bucket int, parcel binary"


def pack_by_bucket(records: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise the records into one compressed payload per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records, buckets = records.take(order), buckets[order].astype(np.int32)
    starts, lengths = find_runs(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records.slice(*run).serialize()) for run in zip(starts, lengths)
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "parcel": pa.array(payloads, pa.binary())}
    )


def map_buckets(
    packed: DataFrame,
    n_buckets: int,
    record_schema: pa.Schema,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Unpack each bucket's records using `record_schema` and apply `func`, one task per bucket."""

    def process_bucket(table):
        records = pa.concat_batches(
            pa.ipc.read_record_batch(
                pa.py_buffer(zstandard.decompress(payload.as_py())), record_schema
            )
            for payload in table["parcel"]
        )
        return pa.Table.from_batches([func(records)])

    return (
        packed.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, output_schema)
    )


def bucket_count(df: DataFrame, n_records: int, bucket_size: int) -> int:
    """Return a bucket count targeting `bucket_size` records each, with at least one per core."""
    return max(
        n_records // bucket_size + 1, df.sparkSession.sparkContext.defaultParallelism
    )
