"""Exact substring deduplication: remove long passages that appear in an earlier document.

Identical word windows have the same minimiser (the n-gram with the smallest hash), so they are
partitioned into the same bucket. Consecutive windows usually share a minimiser and are shuffled as
one string, a super-k-mer (Li et al., "Memory efficient minimum substring partitioning", 2013). Each
word is therefore shuffled about three times instead of once per window. Within a bucket, windows
are sorted and compared word by word.

To prevent skew from boilerplate, strings are deduplicated within each chunk and common n-grams are
never used as minimisers. A window with only common n-grams falls back to n-grams half its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import grams
from daybook.llm.census import CommonNgrams, compute_ngram_stats
from daybook.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise_step,
    text_bytes,
)
from daybook.llm.grams import (
    Batches,
    HashedWords,
    iter_chunks,
    find_runs,
    start_offsets,
    values,
)
from daybook.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    bucket_count,
    map_buckets,
    pack_by_bucket,
)
from daybook.llm.tasks import map_batches
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import temporary_tables

_WINDOWS_PER_BUCKET = 400_000
_SENTINEL_HASH = np.iinfo(np.uint64).max
# `words` is empty if the map side has already found the whole passage in an earlier document.
_PASSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(DOC_KEY_COLUMNS, pa.int64()),
        "start": pa.int32(),
        "end": pa.int32(),
        "words": pa.binary(),
    }
)
_SPANS_SCHEMA = "doc_key bigint, text_key bigint, start int, end int"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_OUTPUT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<start: int, end: int>>, text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `removed` spans and deduplicated `text`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    `window` consecutive words that also appear in an input document with a smaller id. Spans are
    0-based word offsets with an exclusive end. The remaining words are joined by single spaces.
    `minimiser` is the minimiser length in words and affects only performance.

    Null text is treated as empty. Duplicates within a document, or among rows with the same id, are
    kept. A row with a null id is deduplicated against all rows with an id, but never causes
    removals from other rows.
    """
    if not 0 < minimiser <= window:
        raise ValueError(
            f"the minimiser must have 1 to {window} words, not {minimiser}"
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), *key_columns(), text_bytes())
    with temporary_tables():
        stats = compute_ngram_stats(texts.select("text"), bytes.split, minimiser)
    num_buckets = bucket_count(texts, stats.total_grams, _WINDOWS_PER_BUCKET)
    finder = _DuplicateSpanFinder(window, minimiser, stats.common, num_buckets)
    # Sort so that a retried task emits the same packed batches as its first attempt.
    packed_batches = map_batches(
        texts.drop("doc_id").sortWithinPartitions(*DOC_KEY_COLUMNS),
        finder.send,
        PACKED_BATCH_SCHEMA,
    )
    spans = map_buckets(
        packed_batches, num_buckets, _PASSAGE_SCHEMA, finder.repeats, _SPANS_SCHEMA
    )
    spans = materialise_step(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    texts_with_spans = lookup_join(texts, spans, DOC_KEY_COLUMNS).drop(*DOC_KEY_COLUMNS)
    return map_batches(
        texts_with_spans, _remove_spans_from_batches, _OUTPUT_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    window: int
    minimiser: int
    common: CommonNgrams
    buckets: int

    def send(self, batches: Batches) -> Batches:
        """Split texts into super-k-mers and assign them to buckets. Input must be sorted by key."""
        for chunk in iter_chunks(batches):
            chunk = chunk.take(
                find_runs(*(values(chunk, name) for name in DOC_KEY_COLUMNS))[0]
            )
            texts = values(chunk, "text")
            words = HashedWords.of(texts, bytes.split)
            rows, positions = words.windows(self.window)
            minimisers = self._minimisers(words.hashes)[positions]
            run_starts, run_lengths = find_runs(rows, minimisers)
            rows, lengths = rows[run_starts], run_lengths + self.window - 1
            starts = positions[run_starts] - start_offsets(words.counts)[rows]
            doc_keys, text_keys = (
                values(chunk, name)[rows] for name in DOC_KEY_COLUMNS
            )
            passages = _blank_duplicates(
                grams.extract_excerpts(texts, bytes.split, rows, starts, lengths),
                doc_keys,
            )
            salt = grams.mix_hashes((doc_keys + starts).view(np.uint64))
            bucket_keys = np.where(
                pc.binary_length(passages).to_numpy(), minimisers[run_starts], salt
            )
            columns = [doc_keys, text_keys, starts, starts + lengths, passages]
            yield pack_by_bucket(
                pa.record_batch(columns, schema=_PASSAGE_SCHEMA),
                bucket_keys % self.buckets,
            )

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        ngram_hashes = grams.ngram_hashes(hashes, self.minimiser)
        ngram_hashes = np.where(
            self.common.sightings_of(ngram_hashes) > 0, _SENTINEL_HASH, ngram_hashes
        )
        min_hashes = grams.sliding_minimum(
            ngram_hashes, self.window - self.minimiser + 1
        )
        half_window = (self.window + 1) // 2
        fallback = grams.sliding_minimum(
            grams.ngram_hashes(hashes, half_window), self.window - half_window + 1
        )
        return np.where(min_hashes == _SENTINEL_HASH, fallback, min_hashes)

    def repeats(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans of a bucket's windows that also occur in a document with a smaller id."""
        has_words = pc.binary_length(passages["words"]).to_numpy() > 0
        known_duplicates = passages.filter(~has_words)
        passages = passages.filter(has_words)
        word_lists = pc.split_pattern(passages["words"], b" ")
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        word_counts = word_lists.value_lengths().to_numpy().astype(np.int64)
        words = HashedWords(
            grams.mix_hashes(word_ids.astype(np.uint64) + 1), word_counts
        )
        rows, positions = words.windows(self.window)
        hashes = grams.ngram_hashes(words.hashes, self.window)[positions]
        is_duplicate = find_duplicate_windows(
            word_ids, positions, self.window, hashes, values(passages, "doc_key")[rows]
        )
        run_starts, run_lengths = find_runs(rows, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        matched_passages = passages.drop_columns("words").take(rows[run_starts])
        starts = (
            values(matched_passages, "start")
            + positions[run_starts]
            - start_offsets(word_counts)[rows[run_starts]]
        )
        columns = [
            *matched_passages.select(DOC_KEY_COLUMNS).columns,
            starts,
            starts + run_lengths + self.window - 1,
        ]
        new_duplicates = pa.record_batch(columns, schema=matched_passages.schema)
        return pa.concat_batches(
            [known_duplicates.drop_columns("words"), new_duplicates]
        )


def _blank_duplicates(passages: list[bytes], doc_keys: np.ndarray) -> pa.BinaryArray:
    """Replace passages seen in an earlier document with empty bytes. Keys must be ascending."""
    first_seen: dict[bytes, int] = {}
    pairs = zip(passages, doc_keys.tolist())
    deduplicated = [
        passage if first_seen.setdefault(passage, key) == key else b""
        for passage, key in pairs
    ]
    return pa.array(deduplicated, pa.binary())


def find_duplicate_windows(
    word_ids: np.ndarray,
    positions: np.ndarray,
    width: int,
    hashes: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """Return a mask of the windows at `positions` that also occur under a smaller document key.

    Windows are sorted by hash and document key (`owners`), then compared word by word with the
    first window in their hash group. Mismatches are rechecked in the next pass, so hash collisions
    never affect the result.
    """
    is_duplicate = np.zeros(len(positions), bool)
    pending = np.lexsort((owners, hashes))
    while len(pending):
        run_starts, run_lengths = find_runs(hashes[pending])
        run_heads = np.repeat(pending[run_starts], run_lengths)
        pending, run_heads = (
            pending[pending != run_heads],
            run_heads[pending != run_heads],
        )
        pending_positions = positions[pending]
        head_positions = positions[run_heads]
        is_equal = np.ones(len(pending), bool)
        for offset in range(width):
            is_equal &= (
                word_ids[offset:][pending_positions]
                == word_ids[offset:][head_positions]
            )
        is_duplicate[pending[is_equal & (owners[pending] > owners[run_heads])]] = True
        pending = pending[~is_equal]
    return is_duplicate


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        results = map(_remove_spans, values(chunk, "text"), chunk["spans"].to_pylist())
        n_words, n_removed, removed_spans, remaining_texts = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "text": pa.array(remaining_texts, pa.binary()),
            }
        )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[dict], bytes]:
    """Remove `spans` and return (word count, removed word count, merged spans, remaining text)."""
    words = text.split()
    remaining_words = []
    merged_spans = []
    last_end = 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if not merged_spans or span["start"] > last_end:
            remaining_words += words[last_end : span["start"]]
            merged_spans.append(span)
        last_end = merged_spans[-1]["end"] = max(last_end, span["end"])
    remaining_words += words[last_end:]
    return (
        len(words),
        len(words) - len(remaining_words),
        merged_spans,
        b" ".join(remaining_words),
    )
