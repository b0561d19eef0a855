"""A profiling pass over a corpus: count n-grams and find those frequent enough to cause skew."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import materialise_step
from daybook.llm.grams import (
    Batches,
    Tokeniser,
    HashedWords,
    iter_chunks,
    to_list_array,
    find_runs,
    values,
)
from daybook.llm.tasks import map_texts

# Caps the number of common n-grams, and so the data sent to each task (16 bytes per n-gram).
MAX_COMMON_NGRAMS = 2**19
_MIN_OCCURRENCES = 64
_OUTPUT_SCHEMA = (
    "n_grams bigint, repeated array<struct<gram: bigint, sightings: bigint>>"
)


@dataclass(frozen=True)
class CommonNgrams:
    """The most frequent n-grams. They affect how work is partitioned, never the results."""

    grams: np.ndarray
    sightings: np.ndarray

    def sightings_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a lower bound on each n-gram's document frequency, or 0 if it is not common."""
        indices = pc.index_in(ngrams, pa.array(self.grams)).fill_null(len(self.grams))
        return np.append(self.sightings, 0)[indices.to_numpy()]


@dataclass(frozen=True)
class NgramStats:
    """N-gram statistics. `rows` replaces `text` with `n_grams`, its distinct n-gram count."""

    rows: DataFrame
    total_grams: int
    common: CommonNgrams


def compute_ngram_stats(
    texts: DataFrame, tokenise: Tokeniser, width: int
) -> NgramStats:
    """Count n-grams in the binary column `text`, shuffling only those repeated within a chunk."""

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            row_ids, ngrams = HashedWords.of(
                values(chunk, "text"), tokenise
            ).distinct_grams(width)
            counts = np.bincount(row_ids, minlength=len(chunk))
            with_counts = chunk.drop_columns("text").append_column(
                "n_grams", pa.array(counts)
            )
            yield with_counts.append_column(
                "repeated", _find_repeated_ngrams(ngrams, len(chunk))
            )

    stats = materialise_step(map_texts(texts, count_ngrams, _OUTPUT_SCHEMA))
    occurrences = F.expr(
        "aggregate(repeated.sightings, 0L, (total, more) -> total + more)"
    )
    n_grams, n_occurrences = (
        stats.agg(F.sum("n_grams"), F.sum(occurrences).alias("n")).fillna(0).first()
    )
    # Fewer than MAX_COMMON_NGRAMS n-grams can each exceed 1 / MAX_COMMON_NGRAMS of all occurrences.
    min_count = max(n_occurrences // MAX_COMMON_NGRAMS + 1, _MIN_OCCURRENCES)
    frequencies = (
        stats.select(F.inline("repeated"))
        .groupBy("gram")
        .agg(F.sum("sightings").alias("n"))
    )
    frequent = frequencies.filter(F.col("n") >= min_count).toArrow()
    common = CommonNgrams(
        values(frequent, "gram").view(np.uint64), values(frequent, "n")
    )
    return NgramStats(stats.drop("repeated"), n_grams, common)


def _find_repeated_ngrams(ngrams: np.ndarray, row_count: int) -> pa.ListArray:
    """Return a list column with all repeated n-grams and their counts in its first row."""
    ngrams = np.sort(ngrams)
    starts, lengths = find_runs(ngrams)
    repeated = pa.StructArray.from_arrays(
        [ngrams[starts[lengths > 1]].view(np.int64), lengths[lengths > 1]],
        ["gram", "sightings"],
    )
    return to_list_array(
        repeated, np.append(len(repeated), np.zeros(row_count - 1, int))
    )
