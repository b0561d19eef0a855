"""Tests for classifier accuracy on unseen texts and scoring of edge cases."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.quality import NeuralNetwork, QualityModel, best_temperature
from daybook.llm.toxicity import ToxicityModel
from daybook.llm.training import labelled_examples, sigmoid
from tests.comparison import assert_same_rows
from tests.llm.texts import corpus, generate_text, table, with_edge_case_rows, words


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


def graded(random: Random, good: bool) -> str:
    """Generate prose if `good`, otherwise low-quality text: all caps, a menu or a repeated word."""
    tokens = words(random, random.randint(20, 200))
    low_quality = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        f"{tokens[0]} " * len(tokens),
    ]
    return " ".join(tokens) if good else random.choice(low_quality)


def tempered(random: Random, toxic: bool) -> str:
    """Generate prose, inserting one synthetic insult if `toxic`."""
    tokens = words(random, random.randint(20, 400))
    insult = random.choice(["grolsh", "Snarfy", "blurgh"]) + random.choice(
        ["", "s", "ing", "!"]
    )
    tokens.insert(random.randrange(len(tokens)), insult if toxic else "")
    return " ".join(tokens)


MODELS = [(QualityModel, graded), (ToxicityModel, tempered)]


@pytest.mark.parametrize("model, write", MODELS)
def test_classifies_unseen_texts_and_scores_edge_cases(spark, model, write):
    random = Random(1)
    true_labels = {doc_id: int(random.random() < 0.4) for doc_id in range(10, 610)}
    rows = with_edge_case_rows([write(random, label) for label in true_labels.values()])
    train_labels = list(true_labels.items())[:400]
    train_labels += [(None, 1), (11, None), (12, 7), (13, 0), (13, 1), (9999, 1)]
    docs = corpus(spark, rows)
    scored = docs.select(
        "doc_id", "text", model.fit(docs, labels(spark, train_labels)).score()
    ).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for *_, score in scored)
    held_out_correct = [
        round(score) == true_labels[i] for i, _, score in scored if i in range(410, 610)
    ]
    assert np.mean(held_out_correct) >= 0.97
    score_by_text = {text or "": score for _, text, score in scored}
    assert all(score == score_by_text[text or ""] for _, text, score in scored)


def test_detects_insult_at_end_of_long_text(spark):
    random = Random(2)
    docs = corpus(spark, [(i, tempered(random, i % 3 == 0)) for i in range(600)])
    model = ToxicityModel.fit(
        docs, labels(spark, [(i, int(i % 3 == 0)) for i in range(600)])
    )
    long_text = generate_text(random, 200_000)
    long_docs = corpus(spark, [(0, long_text), (1, f"{long_text} grolsh")])
    assert_same_rows(
        long_docs.select("doc_id", F.round(model.score())), [(0, 0.0), (1, 1.0)]
    )


@pytest.mark.parametrize(
    "model, without_labels", [(QualityModel, 1), (ToxicityModel, 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, model, without_labels):
    docs = corpus(spark, [(1, "some words")])
    opposite_label = 1 - without_labels
    untrained = model.fit(corpus(spark, []), labels(spark, []))
    assert corpus(spark, []).select(untrained.score()).collect() == []
    single_class = model.fit(docs, labels(spark, [(1, opposite_label)]))
    assert docs.select(untrained.score(), single_class.score()).first() == (
        without_labels,
        opposite_label,
    )


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    docs = corpus(spark, [(i, str(i)) for i in range(300)])
    labels_df = labels(spark, [(i, i % 2) for i in range(1000)])
    sample = labelled_examples(docs, labels_df, 20).collect()
    assert len(sample) == 20
    assert_same_rows(
        labelled_examples(docs.repartition(5), labels_df.coalesce(1), 20), sample
    )


def test_gradients_match_finite_differences():
    random = np.random.default_rng(1)
    features = random.normal(size=(30, 4))
    targets = random.integers(2, size=30)
    network = NeuralNetwork.fit(features, targets, steps=3)

    def compute_loss():
        logits, (hidden_weights, _, output_weights, _) = (
            network.logits(features),
            network.layers,
        )
        l2_penalty = 1e-3 / 2 * ((hidden_weights**2).sum() + (output_weights**2).sum())
        return np.mean(np.logaddexp(0, logits) - targets * logits) + l2_penalty

    for layer, gradient in zip(network.layers, network.gradients(features, targets)):
        base_loss = compute_loss()
        layer.flat[0] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[0], abs=1e-4
        )


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(2)
    logits = random.normal(0, 2, 20_000)
    outcomes = (random.random(len(logits)) < sigmoid(logits)).astype(float)
    assert best_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)
