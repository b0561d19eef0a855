"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from daybook.llm.lines import drop_repeated_lines, remove_repeated_lines
from daybook.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.texts import corpus, generate_text, table


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    mismatch_pos = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_pos is None:
        return abs(len(left) - len(right)) <= max_edits
    steps = ((1, 0), (0, 1), (1, 1)) if max_edits else ()
    return any(
        is_within_edit_distance(
            left[mismatch_pos + i :], right[mismatch_pos + j :], max_edits - 1
        )
        for i, j in steps
    )


def apply_random_edits(random: Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = random.choice([0, len(line) - 1, *random.sample(range(len(line)), 3)])
        inserted = random.choice(["", "", "q", "🙂"])
        line = line[:pos] + inserted + line[pos + random.randint(0, 1) :]
    return line


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        unique_lines, n_repeated, n_similar = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if line in seen:
                n_repeated += 1
            elif any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                n_similar += 1
            else:
                unique_lines.append(line)
            seen.add(line)
        yield doc_id, "\n".join(unique_lines), n_repeated, n_similar


@pytest.mark.parametrize("max_edits, min_chars", [(2, 24), (3, 1), (1, 8)])
def test_line_dedup_matches_brute_force(spark, monkeypatch, max_edits, min_chars):
    monkeypatch.setattr(joins, "CELL_ROWS", 8)
    random = Random(max_edits)
    base_lines = [
        generate_text(random, 40)[:length] for length in [*range(10, 70), 150] * 3
    ]
    lines = [
        apply_random_edits(random, random.choice(base_lines), random.randint(0, 4))
        for _ in range(700)
    ]
    lines += [
        f"This page was served at {random.randrange(10**5)} sharp" for _ in range(100)
    ]
    lines += ["a", "ab", "abc", "xyz"]
    random.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    cleaned = remove_repeated_lines(corpus(spark, rows), max_edits, min_chars)
    result = cleaned.select("doc_id", "text", "n_repeated", "n_similar")
    assert_same_rows(result, brute_force_line_dedup(rows, max_edits, min_chars))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, max_edits):
    strings = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("aé", repeat=size)
    ]
    pairs = table(spark, product(strings, strings), "a string, b string")
    pairs = pairs.filter(f"abs(length(a) - length(b)) <= {max_edits}")
    left = F.col("a")
    right = F.col("b")
    is_match = F.levenshtein("a", "b") <= max_edits
    is_candidate = passes_parity_filter(
        bigram_parity(left), bigram_parity(right), max_edits
    )
    assert pairs.filter(
        (within_edit_distance(left, right, max_edits) != is_match)
        | is_match & ~is_candidate
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(5), 30_000)
    rows = [(1, None), (2, ""), *[(3, "one\n\n \none")] * 2, (None, "one\ntwo\nfour")]
    rows += [
        (4, "two\n"),
        (5, "two\n\none"),
        (6, long_text),
        (7, f"!{long_text}!\nthree"),
    ]
    docs = corpus(spark, rows).withColumns(
        {"n_chars": F.lit(-1), "N_LINES": F.lit("mine")}
    )
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_repeated", "n_similar"]
    expected = [
        (1, None, None, 0, 0),
        (2, "", 0, 0, 0),
        *[(3, "one\n\n ", 6, 2, 1)] * 2,
    ]
    expected += [(None, "four", 4, 3, 2), (4, "two\n", 4, 1, 0), (5, "", 0, 2, 2)]
    expected += [(6, long_text, len(long_text), 1, 0), (7, "three", 5, 2, 0)]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_chars", "n_lines", "n_repeated"), expected
    )


def test_drops_document_only_when_all_lines_are_duplicates(spark):
    docs = corpus(spark, [(1, "a"), (2, "a\n"), (3, "a\nb"), (4, None), (5, " ")])
    deduplicated = drop_repeated_lines(docs)
    assert_same_rows(
        deduplicated, corpus(spark, [(1, "a"), (3, "b"), (4, None), (5, " ")])
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(corpus(spark, [])).collect() == []
