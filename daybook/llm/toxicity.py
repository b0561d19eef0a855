"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes.

Each feature is a binary n-gram indicator multiplied by the n-gram's log-count ratio between toxic
and non-toxic texts (Wang and Manning, "Baselines and bigrams", 2012). Features are not normalised
by text length and weights are non-negative, so adding clean text cannot dilute toxic content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import training
from daybook.llm.grams import Batches, iter_chunks, find_runs, values
from daybook.llm.tasks import map_batches
from daybook.llm.training import sigmoid
from daybook.sources.scratch import temporary_tables

_SLOT_BITS = 21
_SLOTS = 2**_SLOT_BITS
# Fibonacci hashing: 2**64 divided by the golden ratio spreads consecutive values over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# Candidate slots shortlisted for exact n-gram counting, per requested feature.
_SHORTLIST = 8
_REGULARISATION = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    bias: float

    @staticmethod
    @temporary_tables()
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 4096,
        lengths: Sequence[int] = (4, 5, 6, 7, 8),
    ) -> ToxicityModel:
        """Train on at most `max_examples` labelled texts, using the top `max_features` n-grams.

        `labels` has `doc_id` and `label` (1 for toxic, 0 for non-toxic). Null and conflicting
        labels are ignored, and texts are deduplicated. If all examples have the same label, every
        score equals that label. If there are no examples, every score is 0.
        """
        examples = training.labelled_examples(docs, labels, max_examples)
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            empty_features = NgramFeatures(
                CharNgrams(lengths).among([]), np.zeros(0, np.uint64), np.zeros(0)
            )
            return ToxicityModel(
                empty_features, np.zeros(0), np.inf if 1 in label_counts else -np.inf
            )
        class_sizes = np.array([[label_counts[0]], [label_counts[1]]])
        features = NgramFeatures.select(
            examples, CharNgrams(lengths), class_sizes, max_features
        )
        dtype = np.dtype((np.uint8, (features.bytes_per_text,)))
        feature_bits, targets = training.collect_training_set(
            examples, features.bits, dtype, max_examples
        )
        return ToxicityModel(
            features, *_fit_logistic_regression(feature_bits, features.ratios, targets)
        )

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic. Null text is scored as empty."""
        return training.score_texts(self._probabilities)

    def _probabilities(self, texts: np.ndarray) -> np.ndarray:
        rows, feature_indices = self.features.present(texts)
        terms = (self.weights * self.features.ratios)[feature_indices]
        return sigmoid(np.bincount(rows, terms, len(texts)) + self.bias)


@dataclass(frozen=True)
class CharNgrams:
    """Lowercase character n-grams as 64-bit hashes, whose high bits are the hash slot index."""

    lengths: Sequence[int]
    wanted_slots: np.ndarray | None = None

    def among(self, slots: Sequence[int]) -> CharNgrams:
        return CharNgrams(self.lengths, np.isin(np.arange(_SLOTS), slots))

    def count_slots(self, counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        """Add each slot's document frequency in the chunk to `counts[label, slot]`, in place."""
        ngrams_by_length = self._hashes(values(chunk, "text"))
        pairs = np.concatenate(
            [rows << _SLOT_BITS | _slot(hashes) for rows, hashes in ngrams_by_length]
        )
        pairs.sort()
        rows, slots = np.divmod(pairs[find_runs(pairs)[0]], _SLOTS)
        np.add.at(counts.reshape(-1), values(chunk, "label")[rows] * _SLOTS + slots, 1)

    def distinct(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, n-gram hash) pairs as two arrays."""
        rows, hashes = map(np.concatenate, zip(*self._hashes(texts)))
        order = np.lexsort((hashes, rows))
        order = order[find_runs(rows[order], hashes[order])[0]]
        return rows[order], hashes[order]

    def _hashes(self, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and hashes for each n-gram length, filtered by `wanted_slots` if set."""
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        code_points = np.maximum(code_points, ord(" ")).astype(np.uint64)
        rows = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for offset in range(max(self.lengths)):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            if offset + 1 in self.lengths:
                mask = rows[: len(hashes)] == rows[offset:]
                if self.wanted_slots is not None:
                    mask &= self.wanted_slots.take(_slot(hashes))
                yield rows[offset:][mask], hashes[mask]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram features, sorted by hash, and their log-count ratios."""

    grams: CharNgrams
    hashes: np.ndarray
    ratios: np.ndarray

    @staticmethod
    def select(
        examples: DataFrame,
        ngrams: CharNgrams,
        class_sizes: np.ndarray,
        max_features: int,
    ) -> NgramFeatures:
        """Select the n-grams most predictive of toxicity. `class_sizes` counts examples per label.

        All n-grams are first counted by hash slot, in fixed memory. Only those in shortlisted slots
        are then shuffled and counted individually.
        """
        slot_counts = training.aggregate_counts(
            examples, (2, _SLOTS), ngrams.count_slots
        )
        candidates = ngrams.among(
            _select_significant_features(
                slot_counts, class_sizes, _SHORTLIST * max_features
            )
        )
        hashes, counts = _count_candidate_ngrams(examples, candidates)
        selected = _select_significant_features(counts, class_sizes, max_features)
        selected = selected[np.argsort(hashes[selected])]
        non_toxic_rates, toxic_rates = (
            counts[:, selected] + class_sizes / class_sizes.sum()
        ) / class_sizes
        ratios = np.log(toxic_rates / non_toxic_rates).astype(np.float32)
        return NgramFeatures(
            ngrams.among(_slot(hashes[selected])), hashes[selected], ratios
        )

    def present(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs found in `texts` as two arrays."""
        rows, hashes = self.grams.distinct(texts)
        is_feature = np.isin(hashes, self.hashes)
        return rows[is_feature], np.searchsorted(self.hashes, hashes[is_feature])

    def bits(self, texts: np.ndarray) -> np.ndarray:
        """Encode each text as a packed bit vector with one bit per feature."""
        rows, feature_indices = self.present(texts)
        packed = np.zeros((len(texts), self.bytes_per_text), np.uint8)
        np.add.at(
            packed,
            (rows, feature_indices // 8),
            (128 >> feature_indices % 8).astype(np.uint8),
        )
        return packed

    @property
    def bytes_per_text(self) -> int:
        return len(self.ratios) // 8 + 1


def _count_candidate_ngrams(
    examples: DataFrame, ngrams: CharNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-label document frequencies of the n-grams most common in toxic texts.

    The result is limited to twice the number of candidate slots.
    """

    def extract_ngrams(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, training.CHUNK_BYTES):
            rows, hashes = ngrams.distinct(values(chunk, "text"))
            labels = chunk["label"].take(rows)
            yield pa.record_batch({"gram": hashes.view(np.int64), "label": labels})

    by_ngram = map_batches(examples, extract_ngrams, "gram bigint, label int").groupBy(
        "gram"
    )
    counts = by_ngram.agg(
        F.expr("sum(1 - label) AS harmless"), F.expr("sum(label) AS toxic")
    )
    top_ngrams = (
        counts.orderBy(F.desc("toxic"), "gram")
        .limit(2 * int(ngrams.wanted_slots.sum()))
        .toArrow()
    )
    counts_by_label = np.array(
        [values(top_ngrams, "harmless"), values(top_ngrams, "toxic")]
    )
    return values(top_ngrams, "gram").view(np.uint64), counts_by_label


def _select_significant_features(
    counts: np.ndarray, class_sizes: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the column indices of `counts` most significantly associated with toxicity (G-test)."""
    toxic_indices = np.flatnonzero(
        counts[1] * class_sizes[0] > counts[0] * class_sizes[1]
    )
    g_statistics = np.zeros(len(toxic_indices))
    for observed in (counts[:, toxic_indices], class_sizes - counts[:, toxic_indices]):
        expected = np.maximum(observed.sum(axis=0), 1) * class_sizes / class_sizes.sum()
        g_statistics += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    top_indices = np.argsort(-g_statistics, kind="stable")[:max_features]
    return toxic_indices[top_indices[g_statistics[top_indices] >= _G_TEST_THRESHOLD]]


def _fit_logistic_regression(
    feature_bits: np.ndarray, ratios: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its non-negative weights and its bias."""
    weights = np.zeros(len(ratios), np.float32)
    bias = np.log([labels.mean() / (1 - labels.mean())])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        indicators = np.unpackbits(
            feature_bits[batch], axis=1, count=len(ratios)
        ).astype(np.float32)
        logits = np.einsum("ef,f->e", indicators, weights * ratios) + bias
        errors = (sigmoid(logits) - labels[batch]) / len(batch)
        loss_gradient = np.einsum("ef,e->f", indicators, errors) * ratios
        return [
            loss_gradient + _REGULARISATION * weights / len(labels),
            errors.sum(keepdims=True),
        ]

    training.fit_adam(
        [weights, bias], compute_gradients, len(labels), steps=1000, rate=0.03
    )
    return np.maximum(weights, 0), float(bias[0])
