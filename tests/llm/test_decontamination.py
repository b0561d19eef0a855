"""Tests for winnowing-based decontamination against a brute-force window search."""

from __future__ import annotations

import re
from random import Random

import pytest

from daybook.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    corpus,
    generate_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id bigint, text string"))


def brute_force_decontamination(rows, items, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("window, gram", [(10, 5), (4, 1)])
def test_contamination_matches_brute_force(spark, window, gram):
    random = Random(window)
    items = list(
        enumerate(generate_text(random, count) for count in (40, 25, 11, 10, 9, 6, 3))
    )
    items += [
        items[0],
        (7, items[1][1]),
        (8, None),
        (9, "?!"),
        (None, generate_text(random, 12)),
    ]
    items += [(10, "Solitary"), (11, "echo " * 12)]
    texts = [
        f"{generate_text(random, 5)} {text}, {generate_text(random, 5)}"
        for _, text in items
    ]
    texts += [
        items[0][1].title().replace(" ", " -- "),
        "echo " * 300,
        "a solitary_word",
    ]
    for _ in range(100):
        words = random.choice(items[:3])[1].split()
        start = random.randrange(len(words))
        texts.append(
            " ".join(
                [
                    generate_text(random, 20),
                    *words[start : start + random.randint(8, 12)],
                ]
            )
        )
    rows = with_edge_case_rows(texts)
    result = find_contamination(
        corpus(spark, rows), benchmark(spark, items), window, gram
    )
    assert_same_rows(
        result.drop("spans"), brute_force_decontamination(rows, items, window)
    )


def test_reports_spans_and_drops_contaminated_documents(spark):
    rows = [(1, "x a b c d y a b c"), (1, "a b x c"), (None, "b c d"), (3, None)]
    docs = corpus(spark, rows)
    items = benchmark(spark, [(5, "A, b; c d")])
    spans = find_contamination(docs, items, window=3).select("spans")
    assert_same_rows(spans, [([(1, 5), (6, 9)],), ([],), ([(0, 3)],), ([],)])
    assert_same_rows(
        drop_contaminated(docs, items, window=3), corpus(spark, rows[1::2])
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result = find_contamination(corpus(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(result, [(1, 2, 0, [], [])])
