"""Shared text classifier utilities: example sampling, count aggregation and gradient descent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import shuffle_cleanup, materialise_step, text_bytes
from daybook.llm.grams import Batches, iter_chunks, values
from daybook.llm.tasks import make_arrow_udf, map_batches, map_texts
from daybook.sources.scratch import materialize_with_metrics

# Maps an array of UTF-8 texts to one scalar or one vector per text.
TextFunction = Callable[[np.ndarray], np.ndarray]

CHUNK_BYTES = 2**18
_BLOCK_CELLS = 2**12
_BATCH_SIZE = 256


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` deterministically hashes to the given fold; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (`text`, `label`) rows for at most `max_examples` ids, sampled by hash.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are ids and texts
    with conflicting labels.
    """
    ids = _drop_conflicting_labels(
        labels.filter(F.col("label").cast("int").isin(0, 1)), "doc_id"
    )
    ids = ids.join(docs.select("doc_id").distinct(), "doc_id")
    with shuffle_cleanup(ids):
        ids, metrics = materialize_with_metrics(ids, rows=F.count("*"))
    # Pre-filter on the map side so that only about 2 * max_examples ids need sorting.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(metrics["rows"], 1)))
    sampled_ids = (
        ids.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_bytes()).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return materialise_step(_drop_conflicting_labels(examples, "text"))


def _drop_conflicting_labels(df: DataFrame, key: str) -> DataFrame:
    mean_labels = df.groupBy(key).agg(F.avg(F.col("label").cast("int")).alias("label"))
    return mean_labels.filter("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def collect_training_set(
    examples: DataFrame, feature_func: TextFunction, dtype: np.dtype, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for at most `max_examples` examples, deterministically shuffled.

    `dtype` gives the type and shape of one example's features.
    """

    def extract_features(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            rows = pa.array(
                [row.tobytes() for row in feature_func(values(chunk, "text"))],
                pa.binary(),
            )
            yield chunk.drop_columns("text").append_column("features", rows)

    keyed = examples.select(F.xxhash64("text").alias("draw"), "label", "text")
    features = map_texts(keyed, extract_features, "features binary")
    table = features.orderBy("draw").limit(max_examples).toArrow()
    matrix = np.frombuffer(b"".join(values(table, "features")), dtype.base)
    return matrix.reshape(len(table), *dtype.shape), values(table, "label").astype(
        np.float32
    )


def aggregate_counts(
    texts: DataFrame,
    shape: tuple[int, int],
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build a fixed-shape count matrix by calling `update_counts` on every chunk of `texts`.

    Each task builds a partial matrix. These are summed block by block across the cluster.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            update_counts(counts, chunk)
        cells = counts.reshape(-1)
        starts = range(0, len(cells), _BLOCK_CELLS)
        yield _pack_blocks(
            {start: cells[start : start + _BLOCK_CELLS] for start in starts}
        )

    def merge_blocks(batches: Batches) -> Batches:
        yield _pack_blocks(_sum_blocks(batches))

    schema = "start bigint, cells binary"
    blocks = map_batches(
        map_batches(texts, count_partition, schema).repartition("start"),
        merge_blocks,
        schema,
    )
    total = np.zeros(shape, np.int64)
    for start, cells in _sum_blocks(blocks.toArrow().to_batches()).items():
        total.reshape(-1)[start : start + len(cells)] = cells
    return total


def _pack_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        start: zstandard.compress(cells, 1)
        for start, cells in blocks.items()
        if cells.any()
    }
    starts = pa.array(list(compressed), pa.int64())
    cells = pa.array(compressed.values(), pa.binary())
    return pa.record_batch({"start": starts, "cells": cells})


def _sum_blocks(batches: Batches) -> dict[int, np.ndarray]:
    blocks = defaultdict(int)
    for batch in batches:
        for start, cells in zip(batch["start"].to_pylist(), values(batch, "cells")):
            blocks[start] += np.frombuffer(zstandard.decompress(cells), np.int64)
    return blocks


def score_texts(score_func: TextFunction) -> Column:
    """Score the `text` column with `score_func`, treating null as empty."""

    def score_batch(texts):
        chunks = iter_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.array(
            np.concatenate([score_func(values(chunk, "text")) for chunk in chunks]),
            "f8",
        )

    # Mark as nondeterministic, or Spark may inline the UDF into a score filter and run it twice.
    return make_arrow_udf(score_batch, "double").asNondeterministic()(text_bytes())


def fit_adam(
    parameters: Sequence[np.ndarray],
    gradient_func: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    steps: int,
    rate: float,
) -> None:
    """Fit `parameters` in place with Adam. `gradient_func` takes a mini-batch of example indices."""
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(num_examples, size=_BATCH_SIZE)
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for parameter, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_func(batch)
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
