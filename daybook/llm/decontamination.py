"""Detect benchmark contamination in training documents.

Winnowing selects the minimum k-gram hash in each window of words (Schleimer, Wilkerson and Aiken,
2003), so a document that shares a window with a benchmark item also shares a fingerprint with it.
After a join on fingerprint, each candidate is expanded to the windows that selected it and their
words are compared. No shared window is missed, and hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import grams
from daybook.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_columns,
    key_columns,
    materialise_step,
    text_bytes,
    unnest_columns,
)
from daybook.llm.grams import Batches, HashedWords, iter_chunks, find_runs, values
from daybook.llm.tasks import map_texts
from daybook.operators.joins import lookup_join

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()
# Bits in the bitmap that tasks use to prefilter fingerprints: 8 MB regardless of benchmark size.
_BITMAP_SIZE = 2**26
_OUTPUT_SCHEMA = (
    "n_words bigint,"
    " marks array<struct<fingerprint: bigint, width: int, start: int, words: binary>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted `item_ids` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is `window` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it
    is shorter. A document word is a hit if it falls within any matching window. Spans are
    zero-based, end-exclusive word ranges. `gram`, the fingerprint's n-gram size, affects only
    performance.

    Null texts have no words. Item ids are deduplicated, and items with a null id produce hits but
    are omitted from `item_ids`. An empty benchmark matches nothing.
    """
    doc_stats, matches = _find_benchmark_matches(docs, benchmark, window, gram)
    doc_matches = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "width")).alias("windows"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "windows", lambda w: F.sequence(w.start, w.start + w.width - 1)
    )
    hits = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(positions)))
    )
    hits = hits.select(
        *DOC_KEY_COLUMNS,
        "item_ids",
        F.size("hit").alias("n_hit"),
        _positions_to_spans(F.col("hit")),
    )
    return lookup_join(doc_stats, hits, DOC_KEY_COLUMNS).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window, gram)
    contaminated = materialise_step(matches.select(*DOC_KEY_COLUMNS).distinct())
    return unnest_columns(
        lookup_join(nest_columns(docs), contaminated, DOC_KEY_COLUMNS, "left_anti")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's id, key and `n_words`, and all benchmark window matches."""
    if window < 1 or gram < 1:
        raise ValueError("a window and a fingerprint must have at least one word")
    items = benchmark.select("item_id", text_bytes())
    items = materialise_step(_Winnower(range(1, window + 1), gram, None).apply(items))
    item_fingerprints = items.select("item_id", F.inline("marks"))
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ] or [window]
    texts = docs.select("doc_id", *key_columns(), text_bytes())
    winnowed = materialise_step(
        _Winnower(widths, gram, _build_fingerprint_bitmap(item_fingerprints)).apply(
            texts
        )
    )
    doc_fingerprints = winnowed.select(*DOC_KEY_COLUMNS, F.inline("marks"))
    candidates = lookup_join(
        doc_fingerprints,
        item_fingerprints.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    item_windows = (
        _explode_windows(item_fingerprints)
        .select("fingerprint", "words", "item_id")
        .distinct()
    )
    return winnowed.drop("marks"), _explode_windows(candidates).join(
        item_windows, ["fingerprint", "words"]
    )


def _build_fingerprint_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with the bit set for each benchmark fingerprint's hash slot."""
    slots = fingerprints.select(
        F.pmod("fingerprint", F.lit(_BITMAP_SIZE)).alias("slot")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    masks = slots.groupBy(F.expr("slot div 64").alias("place")).agg(bits).toArrow()
    bitmap = np.zeros(_BITMAP_SIZE // 64, np.uint64)
    bitmap[values(masks, "place")] = values(masks, "bits").view(np.uint64)
    return bitmap


def _explode_windows(df: DataFrame) -> DataFrame:
    """Return one row per window that selected a fingerprint, with its `start` and `words`."""
    df = df.withColumn("words", F.split(F.col("words").cast("string"), " "))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("width") + 1),
        lambda start: F.array_join(F.slice("words", start, F.col("width")), " "),
    )
    exploded = df.select("*", F.posexplode(windows).alias("offset", "window"))
    window_columns = {
        "start": F.col("start") + F.col("offset"),
        "words": F.col("window"),
    }
    return exploded.withColumns(window_columns).drop("offset", "window")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    ).alias("spans")


def _tokenise(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class _Winnower:
    """Extracts fingerprints from texts, each with the words of the windows that selected it.

    Documents are winnowed at every width in `widths` and prefiltered by the `screen` bitmap.
    Benchmark items use `screen=None` and are winnowed only at the largest width that fits them.
    """

    widths: Sequence[int]
    gram: int
    screen: np.ndarray | None

    def apply(self, texts: DataFrame) -> DataFrame:
        return map_texts(texts, self._winnow, _OUTPUT_SCHEMA)

    def _winnow(self, batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            texts = values(chunk, "text")
            words = HashedWords.of(texts, _tokenise)
            row_ids, fingerprints = zip(
                *(self._marks(texts, words, width) for width in self.widths)
            )
            row_ids = np.concatenate(row_ids)
            fingerprints = pa.concat_arrays(fingerprints).take(
                np.argsort(row_ids, kind="stable")
            )
            fingerprints = grams.to_list_array(
                fingerprints, np.bincount(row_ids, minlength=len(chunk))
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column("marks", fingerprints)

    def _marks(
        self, texts: np.ndarray, words: HashedWords, width: int
    ) -> tuple[np.ndarray, pa.Array]:
        ngram_size = min(self.gram, width)
        row_ids, positions = words.windows(width)
        min_hashes = grams.sliding_minimum(
            grams.ngram_hashes(words.hashes, ngram_size), width - ngram_size + 1
        )
        run_starts, run_lengths = find_runs(row_ids, min_hashes[positions])
        mask = self._wanted(
            min_hashes[positions[run_starts]], words.counts[row_ids[run_starts]], width
        )
        row_ids = row_ids[run_starts[mask]]
        positions = positions[run_starts[mask]]
        lengths = run_lengths[mask] + width - 1
        starts = positions - grams.start_offsets(words.counts)[row_ids]
        fields = {
            "fingerprint": min_hashes[positions].view(np.int64),
            "width": np.full(len(row_ids), width, np.int32),
            "start": starts.astype(np.int32),
            "words": pa.array(
                grams.extract_excerpts(texts, _tokenise, row_ids, starts, lengths),
                pa.binary(),
            ),
        }
        return row_ids, pa.record_batch(fields).to_struct_array()

    def _wanted(
        self, fingerprints: np.ndarray, word_counts: np.ndarray, width: int
    ) -> np.ndarray:
        if self.screen is None:
            return np.minimum(word_counts, max(self.widths)) == width
        slots = fingerprints % _BITMAP_SIZE
        return (self.screen[slots // 64] >> (slots % 64)) & 1 == 1
