"""A document quality classifier based on random-indexing word vectors.

Each word has a sparse random index vector derived from its hash. A word's vector is the sum of its
neighbours' index vectors over the whole corpus (Kanerva, Kristofersson and Holst, 2000), which
needs one pass and no vocabulary. A document's word vectors are pooled and fed to a two-layer
network, whose output is calibrated to a probability by temperature scaling on held-out examples
(Guo et al., 2017).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from daybook.llm import training
from daybook.llm.corpus import text_bytes
from daybook.llm.grams import HashedWords, find_runs, values, word_hashes
from daybook.llm.training import sigmoid
from daybook.sources.scratch import temporary_tables

# A token is a run of letters, or a single digit, punctuation mark or line break.
_tokenise = re.compile(rb"[A-Za-z\x80-\xff]+|[^ ]").findall
_POOLED_WORDS = 2**14
_HIDDEN_UNITS = 32
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass(frozen=True)
class WordVectors:
    """Hashed word embeddings, with one unit vector per hash slot."""

    vectors: np.ndarray

    @staticmethod
    def learn(docs: DataFrame, slots: int, dimensions: int) -> WordVectors:
        def accumulate(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
            words = HashedWords.of(values(batch, "text"), _tokenise)
            _, positions = words.windows(2)
            left, right = words.hashes[positions], words.hashes[positions + 1]
            # An index vector has one +1 and one -1, and differs for left and right contexts.
            for word, neighbour, bit_offset in ((left, right, 32), (right, left, 48)):
                row_offset = (word % slots * dimensions).view(np.int64)
                for sign, shift in ((1, bit_offset), (-1, bit_offset + 8)):
                    column = ((neighbour >> shift) % dimensions).view(np.int64)
                    np.add.at(contexts.reshape(-1), row_offset + column, sign)

        contexts = training.aggregate_counts(docs.select(text_bytes()), (slots, dimensions), accumulate)
        norms = np.linalg.norm(contexts, axis=1, keepdims=True)
        return WordVectors((contexts / np.maximum(norms, 1)).astype(np.float32))

    @property
    def pool_size(self) -> int:
        return 3 * self.vectors.shape[1] + 2

    def pooled(self, texts: np.ndarray) -> np.ndarray:
        return np.array([self._pool(text) for text in texts], np.float32)

    def _pool(self, text: bytes) -> np.ndarray:
        """Return the vectors' mean, variance, mean squared delta, distinct ratio and log count."""
        slots = (word_hashes(_tokenise(text)) % len(self.vectors)).astype(np.int32)
        sums = np.zeros((3, self.vectors.shape[1]))
        for start in range(0, len(slots), _POOLED_WORDS):
            with_overlap = self.vectors.take(slots[start : start + _POOLED_WORDS + 1], axis=0)
            chunk, deltas = with_overlap[:_POOLED_WORDS], with_overlap[1:] - with_overlap[:-1]
            sums += np.einsum("wd->d", chunk), *(np.einsum("wd,wd->d", x, x) for x in (chunk, deltas))
        mean, mean_sq, mean_sq_delta = sums / max(len(slots), 1)
        distinct_ratio = len(find_runs(np.sort(slots))[0]) / max(len(slots), 1)
        return np.concatenate([mean, mean_sq - mean**2, mean_sq_delta, [distinct_ratio, np.log1p(len(slots))]])


@dataclass
class NeuralNetwork:
    """A binary classifier with standardised inputs, one hidden ReLU layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @staticmethod
    def fit(features: np.ndarray, labels: np.ndarray, steps: int = 1500) -> NeuralNetwork:
        """Train on 80% of the examples and calibrate the temperature on the held-out 20%."""
        rng, n_holdout = np.random.default_rng(0), len(labels) // 5
        w_hidden = rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], _HIDDEN_UNITS))
        w_output = rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS)
        layers = [w_hidden, np.zeros(_HIDDEN_UNITS), w_output, np.zeros(1)]
        network = NeuralNetwork(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)

        def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
            return network.gradients(features[n_holdout + batch], labels[n_holdout + batch])

        training.fit_adam(layers, compute_gradients, len(labels) - n_holdout, steps, rate=0.01)
        network.temperature = best_temperature(network.logits(features[:n_holdout]), labels[:n_holdout])
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss plus weight decay for each of the `layers`."""
        w_hidden, _, w_output, _ = self.layers
        inputs, hidden, logits = self._forward(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w_output) * (hidden > 0)
        return [
            np.einsum("ef,eh->fh", inputs, grad_hidden) + _WEIGHT_DECAY * w_hidden,
            grad_hidden.sum(axis=0),
            np.einsum("eh,e->h", hidden, grad_logits) + _WEIGHT_DECAY * w_output,
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unlike matmul, einsum gives bit-identical results for a row regardless of its batch.
        w_hidden, b_hidden, w_output, b_output = self.layers
        inputs = ((features - self.centre) / self.scale).astype(np.float64)
        hidden = np.maximum(np.einsum("ef,fh->eh", inputs, w_hidden) + b_hidden, 0)
        return inputs, hidden, np.einsum("eh,h->e", hidden, w_output) + b_output


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Uses Platt's label smoothing so that a few easy examples do not make the model overconfident.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    if not n_pos or not n_neg:
        return 1.0
    targets = np.where(labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    losses = [(np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in _TEMPERATURES]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    words: WordVectors
    # Falls back to a constant score for non-blank texts if the training set is missing a class.
    network: NeuralNetwork | float

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        slots: int = 2**16,
        dimensions: int = 32,
    ) -> QualityModel:
        """Learn word vectors from all documents and train the network on the labelled ones.

        `labels` has `doc_id` and `label`, 1 for good and 0 for poor. Null and conflicting labels
        are ignored, and duplicate texts count once. Training uses at most `max_examples` texts.
        If they all share a label, it becomes the constant score; with no examples, that score is 1.
        """
        embeddings = WordVectors.learn(docs, slots, dimensions)
        dtype = np.dtype((np.float32, (embeddings.pool_size,)))
        with temporary_tables():
            examples = training.labelled_examples(docs, labels, max_examples)
            features, targets = training.collect_training_set(examples, embeddings.pooled, dtype, max_examples)
        if len(set(targets)) < 2:
            return QualityModel(embeddings, float(targets.min(initial=1)))
        return QualityModel(embeddings, NeuralNetwork.fit(features, targets))

    def score(self) -> Column:
        """Return the probability that `text` is high quality. Null and blank texts score 0."""
        return training.score_texts(self._probabilities)

    def _probabilities(self, texts: np.ndarray) -> np.ndarray:
        has_words = np.array([bool(text.strip()) for text in texts])
        if isinstance(self.network, float):
            return has_words * self.network
        return has_words * self.network.probabilities(self.words.pooled(texts))
