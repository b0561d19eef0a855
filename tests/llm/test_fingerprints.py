"""Tests for entropy-based feature selection and fingerprint similarity."""

from __future__ import annotations

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm.fingerprints import (
    WINDOW_BYTES,
    Fingerprinter,
    entropy_levels,
    fingerprint_similarity,
)
from tests.llm.texts import corpus, generate_text, table, with_edge_case_rows


@pytest.fixture(scope="module")
def fingerprinter(spark):
    random = Random(0)
    return Fingerprinter.fit(
        corpus(
            spark, with_edge_case_rows([generate_text(random, 300) for _ in range(20)])
        )
    )


def windows(data: bytes) -> list[bytes]:
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]


def test_rolling_entropy_matches_per_window_entropy():
    data = generate_text(Random(1), 100).encode() + bytes(50) + bytes(range(256))
    distributions = (
        [n / WINDOW_BYTES for n in Counter(window).values()] for window in windows(data)
    )
    expected = [
        -1000 * sum(p * log2(p) for p in probs) / log2(WINDOW_BYTES)
        for probs in distributions
    ]
    assert entropy_levels(data).tolist() == pytest.approx(expected, abs=1.01)


def test_batched_feature_selection_matches_per_text_brute_force(fingerprinter):
    texts = [generate_text(Random(size), size).encode() for size in (200, 9, 40)]
    for text, features in zip(texts, fingerprinter.features(texts)):
        ranked = [
            (fingerprinter.ranks[level], pos)
            for pos, level in enumerate(entropy_levels(text))
        ]
        starts = range(1 - WINDOW_BYTES, len(ranked))
        popularity = Counter(
            min(ranked[max(pos, 0) : pos + WINDOW_BYTES])[1] for pos in starts
        )
        assert features == [
            windows(text)[pos] for pos in sorted(popularity) if popularity[pos] >= 8
        ]


def test_similarity_is_symmetric_and_reflects_overlap(spark, fingerprinter):
    random = Random(2)
    text = generate_text(random, 600)
    other = generate_text(random, 600)
    long_text = generate_text(random, 100_000)
    cases = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        ("", text, 0, 0),
        ("short", "short", 1, 1),
        ("short", "other", 0, 0),
        ("-" * 500, "=" * 500, 0, 0),
        (text, other, 0, 0.05),
        (text, text[:2000] + other[2000:], 0.45, 0.8),
        (text, text[1500:] + text[:1500], 0.9, 1),
        (text[500:1200], text, 0.7, 1),
        (long_text, f"{other} {long_text}", 0.5, 1),
        (long_text, text, 0, 0.1),
    ]
    pairs = table(spark, cases, "a string, b string, least double, most double")
    left = fingerprinter.fingerprint("a")
    right = fingerprinter.fingerprint("b")
    scores = pairs.select(
        "least",
        "most",
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
    )
    for min_score, max_score, forward_score, reverse_score in scores.collect():
        assert min_score <= forward_score == reverse_score <= max_score


def test_fit_on_empty_corpus_returns_usable_fingerprinter(spark):
    fingerprint = Fingerprinter.fit(corpus(spark, [])).fingerprint
    assert corpus(spark, []).select(fingerprint("text")).collect() == []
    assert (
        spark.range(1)
        .select(fingerprint(F.lit(generate_text(Random(3), 50))))
        .first()[0]
    )
