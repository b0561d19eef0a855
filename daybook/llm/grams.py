"""Vectorised word and n-gram hashing for in-memory chunks of a few megabytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]
Tokeniser = Callable[[bytes], list[bytes]]

CHUNK_BYTES = 2**22


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of up to `max_bytes` of `text`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, length in zip(*find_runs(start_offsets(sizes) // max_bytes)):
            yield batch.slice(start, length)


def values(table: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy(zero_copy_only=False)


def to_list_array(items: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split the items into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), items
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit hashes, using the SplitMix64 multipliers."""
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one n-gram hash."""
    return _sliding_reduce(hashes, width, lambda left, right: mix_hashes(left) + right)


def sliding_minimum(array: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` elements."""
    return _sliding_reduce(array, width, np.minimum)


def _sliding_reduce(array: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce sliding windows in O(log width) passes by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        array = combine(array[:-step], array[step:])
        current_width += step
    return array


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class HashedWords:
    """The concatenated word hashes of one or more texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: Iterable[bytes], tokenise: Tokeniser) -> HashedWords:
        per_text = [word_hashes(tokenise(text)) for text in texts]
        return HashedWords(
            np.concatenate(per_text), np.array([len(hashes) for hashes in per_text])
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and offset in `hashes` of each `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        row_ids = np.repeat(np.arange(len(counts)), counts)
        return (
            row_ids,
            np.arange(len(row_ids))
            + (start_offsets(self.counts) - start_offsets(counts))[row_ids],
        )

    def distinct_grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-grams as parallel arrays of row indices and hashes."""
        row_ids, positions = self.windows(width)
        ngrams = ngram_hashes(self.hashes, width)[positions]
        for start, length in zip(*find_runs(row_ids)):
            ngrams[start : start + length].sort()
        run_starts, _ = find_runs(row_ids, ngrams)
        return row_ids[run_starts], ngrams[run_starts]


def extract_excerpts(
    texts: np.ndarray,
    tokenise: Tokeniser,
    row_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> list[bytes]:
    """Extract word spans, joined by single spaces. Group spans by row to avoid retokenising."""
    excerpts, words, current_row_id = [], [], None
    for row_id, start, length in zip(
        row_ids.tolist(), starts.tolist(), lengths.tolist()
    ):
        if row_id != current_row_id:
            words = tokenise(texts[row_id])
            current_row_id = row_id
        excerpts.append(b" ".join(words[start : start + length]))
    return excerpts
