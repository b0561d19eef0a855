"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from daybook.llm.jaccard import (
    drop_near_duplicates,
    link_counts,
    similar_pairs,
    similarity_groups,
)
from daybook.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    corpus,
    generate_text,
    perturb_text,
    with_edge_case_rows,
    words,
)


def brute_force_jaccard(rows, width, threshold_percent):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [row[0] for row, other_label in zip(rows, labels) if other_label == label]
        yield doc_id, len(shingles), min(
            (i for i in ids if i is not None), default=None
        ), len(ids)


def test_similarity_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "CELL_ROWS", 4)
    random = Random(1)
    base_texts = [generate_text(random, 150) for _ in range(6)]
    footer = generate_text(random, 60)
    chain_words = words(random, 400)
    texts = [*base_texts, base_texts[0].upper(), base_texts[1].replace(" ", "\n\x0b")]
    texts += ["One Two", "one\ttwo", "É", "é"]
    texts += [
        perturb_text(random, random.choice(base_texts), random.randint(1, 5))
        for _ in range(80)
    ]
    omitted_base = generate_text(random, 150)
    texts += [
        perturb_text(random, omitted_base, random.randint(1, 3)) for _ in range(40)
    ]
    texts += [
        f"{generate_text(random, random.randint(1, 30))} {footer}" for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        similarity_groups(corpus(spark, rows)), brute_force_jaccard(rows, 5, 80)
    )


def test_threshold_is_exact_with_small_vocabulary(spark):
    random = Random(2)
    letters = "abcdefghijklmnopqrstuvwx"
    rows = [
        (i, " ".join(random.sample(letters, random.randint(3, 10)))) for i in range(200)
    ]
    result = similarity_groups(corpus(spark, rows), width=1, percent=60, orders=4)
    assert_same_rows(result, brute_force_jaccard(rows, 1, 60))


def test_similar_pairs_lists_each_distinct_text_pair_once(spark):
    random = Random(5)
    token_sets = {
        frozenset(random.sample("abcdefghijklmn", random.randint(2, 9)))
        for _ in range(150)
    }
    texts = dict(enumerate(sorted(" ".join(sorted(tokens)) for tokens in token_sets)))
    expected = []
    for (i, a), (j, b) in combinations(
        ((i, set(text.split())) for i, text in texts.items()), 2
    ):
        if 100 * len(a & b) >= 70 * len(a | b):
            expected.append((i, j, len(a & b) / len(a | b)))
    docs = corpus(
        spark, [*texts.items(), *((None, text) for text in texts.values()), (-1, None)]
    )
    assert_same_rows(similar_pairs(docs, width=1, percent=70), expected)


def test_link_counts_match_brute_force(spark):
    random = Random(6)
    texts = [
        " ".join(random.sample("abcdefghij", random.randint(1, 7))) for _ in range(80)
    ]
    rows = with_edge_case_rows(texts + texts[:20])
    token_sets = [set((text or "").split()) for _, text in rows]
    expected = []
    for (doc_id, text), tokens in zip(rows, token_sets):
        ids = [
            i
            for i, other_text in rows
            if i is not None and (other_text or "") == (text or "")
        ]
        n_similar = sum(
            100 * len(tokens & other) >= 70 * len(tokens | other)
            for other in token_sets
        )
        expected.append(
            (doc_id, min(ids, default=None), n_similar - 1 if tokens else 0)
        )
    assert_same_rows(link_counts(corpus(spark, rows), width=1, percent=70), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(3), 200)
    other = generate_text(Random(4), 20)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{text} more"),
        (8, other),
        (1, None),
        (2, ""),
    ]
    docs = corpus(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, corpus(spark, [(5, text), (8, other), (1, None), (2, "")])
    )


@pytest.mark.parametrize("join", [similarity_groups, link_counts])
def test_empty_corpus_has_no_groups_or_links(spark, join):
    assert join(corpus(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        similarity_groups(corpus(spark, []), percent=0)
