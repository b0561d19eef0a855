"""Tests that token budgets follow the weights and per-leaf sampling matches a full sort."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm.mixing import Recipe, leaf_budgets, mix_corpus
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, table, with_conflicting_columns


def documents(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string"
    return with_conflicting_columns(table(spark, rows, schema))


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    token_counts = {
        ("en", "a"): 50,
        ("en", "b"): 5000,
        ("en", "c"): 5000,
        ("de", "b"): 5000,
    }
    token_counts |= {
        ("en", "wiki"): 30,
        ("de", "wiki"): 70,
        ("fr", "b"): 5000,
        ("en", "spam"): 5000,
    }
    docs = documents(
        spark, [(tokens, "", *leaf) for leaf, tokens in token_counts.items()]
    )
    recipe = Recipe(
        tokens=1000,
        domains={"wiki": "knowledge"},
        lang_weights={"en": 3, "fr": 0},
        source_weights={"c": 4, "spam": 0, "a": 2},
        max_epochs=2,
    )
    budgets = leaf_budgets(docs, recipe, tokens=F.col("doc_id")).collect()
    assert {(row.lang, row.source): row.budget for row in budgets} == {
        ("en", "wiki"): 60,
        ("de", "wiki"): 140,
        ("de", "b"): 200,
        ("en", "a"): 100,
        ("en", "b"): 100,
        ("en", "c"): 400,
        ("fr", "b"): 0,
        ("en", "spam"): 0,
    }


def test_each_leaf_samples_longest_sorted_prefix_within_budget(spark):
    random = Random(1)
    leaves = [("en", "hot")] * 12 + [
        ("en", "rare"),
        ("de", "hot"),
        (None, "hot"),
        ("en", None),
    ]
    rows = [
        (i, generate_text(random, random.randint(1, 30)), *random.choice(leaves))
        for i in range(9000)
    ]
    rows += [
        *rows[:300],
        (None, "no id", "en", "hot"),
        (-1, generate_text(random, 50_000), "de", "hot"),
    ]
    docs = documents(spark, [*rows, (-2, None, "en", "hot"), (-3, " ", "xx", "blank")])
    recipe = Recipe(share=0.5, max_epochs=3, seed=4)
    columns = "lang", "source", "epoch", "draw", "doc_id", "n_tokens"
    candidates = (
        mix_corpus(docs, replace(recipe, share=100.0)).select(*columns).collect()
    )
    assert len(candidates) == 3 * len(rows)
    sampled = mix_corpus(docs, recipe).select(*columns, "leaf_budget").collect()
    remaining_budget = defaultdict(int, {row[:2]: row.leaf_budget for row in sampled})
    assert sum(remaining_budget.values()) == pytest.approx(
        sum(row.n_tokens for row in candidates) / 6, abs=3
    )
    expected = []
    for group_key, tied_rows in groupby(
        sorted(candidates, key=lambda row: row[2:4]), lambda row: row[:4]
    ):
        tied_rows = list(tied_rows)
        remaining_budget[group_key[:2]] -= sum(row.n_tokens for row in tied_rows)
        expected += tied_rows if remaining_budget[group_key[:2]] >= 0 else []
    assert_same_rows([row[:-1] for row in sampled], expected)
    assert {row.epoch for row in sampled} == {0, 1, 2}


def test_empty_corpus_returns_empty_mix_with_expected_columns(spark):
    docs = documents(spark, [])
    mixed = mix_corpus(docs, Recipe(tokens=100))
    assert (
        mixed.columns == [*docs.columns, "domain", "leaf_budget", "draw"]
        and mixed.isEmpty()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Recipe(lang_weights={"en": -1})
