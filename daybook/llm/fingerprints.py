"""Document similarity digests built from statistically improbable features.

Each byte window is ranked by how rare its entropy is in the corpus. A window that outranks its
neighbours often enough is selected as a feature, so identical passages yield the same features
regardless of position. Features are inserted into a chain of small Bloom filters, and two digests
are scored by how many more bits their filters share than expected by chance (Roussev, "Data
fingerprinting with similarity digests", 2010).
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import to_column
from daybook.llm.corpus import text_bytes
from daybook.llm.grams import (
    iter_chunks,
    find_runs,
    sliding_minimum,
    start_offsets,
    values,
    word_hashes,
)
from daybook.llm.tasks import make_arrow_udf
from daybook.llm.training import aggregate_counts

WINDOW_BYTES = 32
# Entropy is quantised to thousandths of a window's maximum possible entropy.
ENTROPY_LEVELS = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160

# A feature must be the rarest window in at least this many spans of WINDOW_BYTES windows.
_MIN_POPULARITY = 8
# Ignore low-entropy windows, such as separator lines and padding: they match in unrelated texts.
_MIN_ENTROPY = 100
_UNRANKED = ENTROPY_LEVELS
_BITS_PER_FEATURE = 5
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests.

    `ranks` orders entropy levels, rarest first. Only digests built with equal ranks are comparable.
    """

    ranks: np.ndarray

    @staticmethod
    def fit(docs: DataFrame) -> Fingerprinter:
        """Rank entropy levels by their window count across the corpus, breaking ties by level."""

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in iter_chunks([batch], _CHUNK_BYTES):
                buffer = _TextBuffer.of(values(chunk, "text"))
                levels = entropy_levels(buffer.data)[buffer.whole_windows()]
                counts[0] += np.bincount(levels, minlength=ENTROPY_LEVELS)

        (counts,) = aggregate_counts(
            docs.select(text_bytes()), (1, ENTROPY_LEVELS), update_counts
        )
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        ranks[:_MIN_ENTROPY] = _UNRANKED
        return Fingerprinter(ranks)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's Bloom filter chain in base64. Equal texts have equal fingerprints.

        If a text has no features, e.g. it is shorter than a window, the whole text is used as its
        only feature. Null and empty texts produce an empty fingerprint.
        """

        def fingerprint_batch(texts):
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            digests = [
                digest
                for chunk in chunks
                for digest in self._digests(values(chunk, "text"))
            ]
            return pa.array(digests, pa.string())

        return make_arrow_udf(fingerprint_batch, "string")(
            F.coalesce(to_column(text), F.lit("")).cast("binary")
        )

    def _digests(self, texts: np.ndarray) -> list[str]:
        features_by_text = self.features(texts)
        counts = np.array([len(features) for features in features_by_text])
        hashes = word_hashes(
            [feature for features in features_by_text for feature in features]
        )
        # Distribute features evenly across filters, since a nearly empty one would match by chance.
        n_filters = -(-counts // FEATURES_PER_FILTER)
        row_ids = np.repeat(np.arange(len(texts)), counts)
        positions = np.arange(len(row_ids)) - start_offsets(counts)[row_ids]
        filter_ids = (
            start_offsets(n_filters)[row_ids]
            + positions * n_filters[row_ids] // counts[row_ids]
        )
        bits = np.zeros((n_filters.sum(), FILTER_BITS), bool)
        for hash_index in range(_BITS_PER_FEATURE):
            bits[filter_ids, hashes // FILTER_BITS**hash_index % FILTER_BITS] = True
        chains = np.split(np.packbits(bits, axis=1), np.cumsum(n_filters)[:-1])
        return [b64encode(chain.tobytes()).decode() for chain in chains]

    def features(self, texts: np.ndarray) -> list[list[bytes]]:
        """Return each text's distinct features in order. Rank ties go to the earliest window."""
        buffer = _TextBuffer.of(texts)
        ranks = np.where(
            buffer.whole_windows(), self.ranks[entropy_levels(buffer.data)], _UNRANKED
        )
        minima = sliding_minimum(ranks << 32 | np.arange(len(ranks)), WINDOW_BYTES)
        run_starts, popularity = find_runs(minima)
        ranks, positions = np.divmod(minima[run_starts], 2**32)
        positions = positions[(popularity >= _MIN_POPULARITY) & (ranks != _UNRANKED)]
        features = []
        for text, starts in zip(
            texts, np.split(positions, np.searchsorted(positions, buffer.starts[1:]))
        ):
            windows = dict.fromkeys(
                buffer.data[start : start + WINDOW_BYTES] for start in starts.tolist()
            )
            features.append([text] if text and not windows else list(windows))
        return features


@dataclass(frozen=True)
class _TextBuffer:
    """Texts concatenated into one buffer, padded at both ends.

    No span of WINDOW_BYTES consecutive windows contains complete windows from two different texts.
    """

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: np.ndarray) -> _TextBuffer:
        padding = bytes(WINDOW_BYTES)
        sizes = np.array([len(text) for text in texts])
        return _TextBuffer(
            b"".join([padding, *texts, padding]),
            start_offsets(sizes) + WINDOW_BYTES,
            sizes,
        )

    def whole_windows(self) -> np.ndarray:
        """Return a boolean mask of the windows that lie entirely within one text."""
        mask = np.zeros(len(self.data) - WINDOW_BYTES + 1, bool)
        for start, size in zip(self.starts.tolist(), self.sizes.tolist()):
            mask[start : start + size - WINDOW_BYTES + 1] = True
        return mask


def entropy_levels(data: bytes) -> np.ndarray:
    """Compute each sliding window's entropy level incrementally, using fixed-point arithmetic."""
    codes = np.frombuffer(data, np.uint8)
    equal_before, equal_after = np.zeros((2, len(codes)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (codes[distance:] == codes[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    probs = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
    terms = (
        -probs * np.log2(probs) / np.log2(WINDOW_BYTES) * (ENTROPY_LEVELS - 1) * 2**16
    )
    increments = np.diff(np.round(terms), prepend=0).astype(np.int32)
    deltas = increments.take(equal_before)
    deltas[WINDOW_BYTES:] -= increments.take(equal_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> 16


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the containment of the smaller fingerprint in the larger, from 0 to 1.

    Equal fingerprints score 1, and an empty one scores 0 against any non-empty one. Null is treated
    as empty.
    """

    def score_batch(left_batch, right_batch):
        pairs = zip(
            left_batch.fill_null("").to_pylist(), right_batch.fill_null("").to_pylist()
        )
        return pa.array(
            [_filter_chain_similarity(*pair) for pair in pairs], pa.float64()
        )

    return make_arrow_udf(score_batch, "double")(left, right)


def _filter_chain_similarity(left: str, right: str) -> float:
    """Average the best overlap score of each filter in the shorter chain against the longer one."""
    if left == right or not left or not right:
        return float(left == right)
    chains = [
        np.frombuffer(b64decode(digest), np.uint64) for digest in sorted((left, right))
    ]
    shorter, longer = (
        chain.reshape(-1, FILTER_BITS // 64) for chain in sorted(chains, key=len)
    )
    bit_counts = _count_set_bits(longer)
    block_size = max(2**12 // len(longer), 1)
    blocks = (
        shorter[start : start + block_size, None]
        for start in range(0, len(shorter), block_size)
    )
    best_scores = (
        _overlap_score(
            _count_set_bits(block & longer), _count_set_bits(block), bit_counts
        ).max(axis=1)
        for block in blocks
    )
    return sum(float(scores.sum()) for scores in best_scores) / len(shorter)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def _overlap_score(
    n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> np.ndarray:
    """Scale shared bit counts from 0 (3 standard deviations above chance) to 1 (full overlap)."""
    expected = n_left * n_right / FILTER_BITS
    cutoff = expected + 3 * np.sqrt(
        expected * (1 - n_left / FILTER_BITS) * (1 - n_right / FILTER_BITS)
    )
    return np.clip(
        (n_shared - cutoff) / np.maximum(np.minimum(n_left, n_right) - cutoff, 1), 0, 1
    )
