"""Shingle sets for a similarity join, ordered by corpus frequency for prefix filtering.

A shingle unique to one text cannot appear in any intersection. It sorts first in every ordering, so
it counts towards the set size and is then dropped. Texts whose prefix contains only unique shingles
are dropped entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.census import NgramStats, CommonNgrams
from daybook.llm.grams import (
    Batches,
    HashedWords,
    iter_chunks,
    mix_hashes,
    find_runs,
    values,
)
from daybook.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    bucket_count,
    map_buckets,
    pack_by_bucket,
)
from daybook.llm.tasks import map_batches

_POSTINGS_PER_BUCKET = 1_000_000
# Only one posting per text stores its `size`. The rest store 0, which compresses well.
_POSTING_SCHEMA = pa.schema(
    {"node": pa.int64(), "size": pa.int32(), "shingle": pa.uint64()}
)
_COUNTED_POSTING_SCHEMA = _POSTING_SCHEMA.append(pa.field("frequency", pa.int64()))
_SETS_SCHEMA = (
    "node bigint, size bigint, typicality double,"
    " shared array<bigint>, prefixes array<array<bigint>>"
)


@dataclass(frozen=True)
class ShingleConfig:
    """Words per shingle (`width`), similarity threshold (`percent`) and ordering count (`orders`)."""

    width: int
    percent: int
    orders: int

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"width and orders must be positive, and percent 1 to 100: {self}"
            )

    def split(self, text: bytes) -> list[bytes]:
        """Split into lowercase words, padding a short non-blank text to `width` with empty words."""
        words = text.lower().split()
        return (
            words + [b""] * (self.width - len(words))
            if 0 < len(words) < self.width
            else words
        )

    def prefixes(
        self, shingles: np.ndarray, frequency: np.ndarray, length: int
    ) -> list[np.ndarray]:
        """Return the first `length` shingles under each ordering.

        The first ordering sorts by frequency. The others sort only by its binary order of
        magnitude, and each breaks ties with a differently seeded hash.
        """
        magnitude = np.frexp(frequency)[1]
        sort_keys = [(shingles, frequency)]
        sort_keys += [
            (mix_hashes(shingles + np.uint64(seed)), magnitude)
            for seed in range(1, self.orders)
        ]
        return [shingles[np.lexsort(key)[:length]].view(np.int64) for key in sort_keys]


def build_ordered_sets(
    texts: DataFrame, stats: NgramStats, config: ShingleConfig
) -> DataFrame:
    """Build a shingle set for each distinct text (`node`, `text`) that could be similar to another.

    `size` is its shingle count, `shared` lists the shingles other texts may contain, `prefixes`
    holds the shared part of its prefix per ordering, and `typicality` is its mean log frequency.
    """
    num_buckets = bucket_count(texts, stats.total_grams, _POSTINGS_PER_BUCKET)
    counter = _ShingleCounter(config, stats.common, num_buckets)
    postings = map_batches(texts, counter.post, PACKED_BATCH_SCHEMA)
    counted = map_buckets(
        postings, num_buckets, _POSTING_SCHEMA, counter.count, PACKED_BATCH_SCHEMA
    )
    return map_buckets(
        counted, num_buckets, _COUNTED_POSTING_SCHEMA, counter.assemble, _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Three-stage counter: partition postings by shingle, count them, then regroup by text."""

    shingling: ShingleConfig
    common: CommonNgrams
    buckets: int

    def post(self, batches: Batches) -> Batches:
        """Emit postings bucketed by shingle, salting common ones with the node id to avoid skew."""
        for chunk in iter_chunks(batches):
            words = HashedWords.of(values(chunk, "text"), self.shingling.split)
            rows, shingles = words.distinct_grams(self.shingling.width)
            nodes = values(chunk, "node")[rows]
            sizes = np.zeros(len(rows), np.int32)
            sizes.put(*find_runs(rows))
            salt = mix_hashes(nodes.view(np.uint64)) * (
                self.common.sightings_of(shingles) > 0
            )
            postings = pa.record_batch([nodes, sizes, shingles], schema=_POSTING_SCHEMA)
            yield pack_by_bucket(postings, (shingles + salt) % self.buckets)

    def count(self, postings: pa.RecordBatch) -> pa.RecordBatch:
        """Add frequencies, keep postings that are shared or store a size, and rebucket by node."""
        shingles = postings["shingle"].dictionary_encode()
        shingle_indices = shingles.indices.to_numpy()
        common_counts = self.common.sightings_of(shingles.dictionary.to_numpy())
        frequency = np.where(
            common_counts > 0, common_counts, np.bincount(shingle_indices)
        )[shingle_indices]
        counted = postings.append_column("frequency", pa.array(frequency))
        counted = counted.filter((frequency > 1) | (values(postings, "size") > 0))
        return pack_by_bucket(
            counted, mix_hashes(values(counted, "node").view(np.uint64)) % self.buckets
        )

    def assemble(self, postings: pa.RecordBatch) -> pa.RecordBatch:
        nodes, sizes, shingles, frequency = (
            values(postings, name) for name in _COUNTED_POSTING_SCHEMA.names
        )
        order = np.lexsort((frequency == 1, nodes))
        starts, _ = find_runs(nodes[order])
        sizes = np.add.reduceat(sizes[order], starts, dtype=np.int64)
        shared_counts = np.add.reduceat(frequency[order] > 1, starts, dtype=np.int64)
        prefix_lengths = (
            shared_counts - (sizes * self.shingling.percent + 99) // 100 + 1
        )
        candidates = np.flatnonzero(prefix_lengths > 0)
        shared_rows = [
            order[starts[i] : starts[i] + shared_counts[i]] for i in candidates
        ]
        prefixes = [
            self.shingling.prefixes(shingles[rows], frequency[rows], length)
            for rows, length in zip(shared_rows, prefix_lengths[candidates])
        ]
        list_type = pa.list_(pa.int64())
        return pa.record_batch(
            {
                "node": nodes[order[starts[candidates]]],
                "size": sizes[candidates],
                "typicality": [np.log(frequency[rows]).sum() for rows in shared_rows]
                / sizes[candidates],
                "shared": pa.array(
                    [shingles[rows].view(np.int64) for rows in shared_rows], list_type
                ),
                "prefixes": pa.array(prefixes, pa.list_(list_type)),
            }
        )
