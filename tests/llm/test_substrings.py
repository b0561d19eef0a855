"""Tests for substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from daybook.llm.substrings import find_duplicate_windows, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    corpus,
    generate_text,
    doc_id_sort_key,
    perturb_text,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            passage = b" ".join(words[start : start + window])
            min_doc_ids[passage] = min(
                min_doc_ids.get(passage, doc_id_sort_key(None)), doc_id_sort_key(doc_id)
            )
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_doc_ids[b" ".join(words[start : start + window])] < doc_id_sort_key(
                doc_id
            ):
                removed_positions.update(range(start, start + window))
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text.decode()


@pytest.mark.parametrize("window, minimiser", [(50, 4), (9, 1), (3, 3)])
def test_substring_dedup_matches_brute_force(spark, window, minimiser):
    random = Random(window)
    passages = [generate_text(random, count) for count in (120, 70, 51, 50, 49, 10)]
    texts = [
        *passages,
        passages[0].upper(),
        passages[1].replace(" ", " \n"),
        "echo " * 200,
    ]
    texts += [
        perturb_text(random, passages[0], 1),
        "echo " * 60,
        f"{generate_text(random, 60)} " * 3,
    ]
    for _ in range(300):
        texts.append(
            f"{generate_text(random, 9)} {random.choice(passages[:4])} {generate_text(random, 30)}"
        )
    texts += [" ".join(random.choices("01", k=80)) for _ in range(100)]
    rows = with_edge_case_rows(texts)
    cleaned = remove_repeated_passages(corpus(spark, rows), window, minimiser)
    assert_same_rows(cleaned.drop("removed"), brute_force_substring_dedup(rows, window))


def test_merges_overlapping_and_adjacent_spans(spark):
    rows = [(1, "a b c d"), (2, "x y z"), (3, "q a b c d x y z r b c d")]
    cleaned = (
        remove_repeated_passages(corpus(spark, rows), 3, 2).filter("doc_id = 3").first()
    )
    assert (cleaned.removed, cleaned.text) == ([(1, 8), (9, 12)], "q r")


def test_hash_collisions_are_not_treated_as_duplicates():
    token_ids = np.array([1, 2, 3, 4, 1, 2, 3, 4, 5, 6])
    starts = np.array([0, 2, 4, 6, 8])
    is_duplicate = find_duplicate_windows(
        token_ids, starts, 2, np.zeros(5, np.uint64), owners=np.array([1, 5, 3, 4, 2])
    )
    assert is_duplicate.tolist() == [False, True, True, False, False]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
