"""Tests for license notice detection and inheritance from the nearest license file."""

from __future__ import annotations

import re
from collections import Counter
from math import hypot, log
from random import Random

import pytest

from daybook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from daybook.llm.licenses import UNRECOGNISED, scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, table, with_conflicting_columns


def files(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "repo string, path string, text string")
    )


def make_license_text(spdx_id: str) -> str:
    """Return the license's longest template with a dummy copyright header and disclaimer."""
    template = max((text for spdx, text in TEMPLATES if spdx == spdx_id), key=len)
    return f"Copyright (c) 2020 Nobody Ltd.\nAll rights reserved.\n\n{template}\n\nNo warranty."


def test_distinguishes_all_supported_licenses(spark):
    names = sorted({spdx for spdx, _ in TEMPLATES})
    rows = [
        (name, "LICENSE", make_license_text(name).replace(".\n", ".\n\n"))
        for name in names
    ]
    rows += [
        (name, "a.c", re.sub("(?m)^", " * ", f"\n{make_license_text(name)}\n"))
        for name in names
    ]
    result = scan_licenses(files(spark, rows)).select("repo", "license", "origin")
    assert_same_rows(result, [(name, name, "notice") for name in names * 2])


def test_files_use_own_notice_or_inherit_nearest_license(spark):
    long_text = generate_text(Random(1), 60_000)
    cases = [
        ("r", "LICENSE", make_license_text("MIT"), "MIT", "LICENSE"),
        ("r", "a/b/c.py", "print(1)", "MIT", "LICENSE"),
        ("r", "a/b/c.py", "print(1)", "MIT", "LICENSE"),
        (
            "r",
            "a/talk.md",
            "She had permission to renew her driving licence.",
            "MIT",
            "LICENSE",
        ),
        (
            "r",
            "a/long",
            f"{long_text}\nAll rights reserved.\n{long_text}",
            ALL_RIGHTS_RESERVED,
            "a/long",
        ),
        (
            "r",
            "lib/COPYING.txt",
            make_license_text("GPL-2.0"),
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        ("r", "./lib//deep/x", None, "GPL-2.0", "lib/COPYING.txt"),
        ("r", "library/x", "", "MIT", "LICENSE"),
        ("r", "own/licence", "Ask us first.", UNRECOGNISED, "own/licence"),
        ("r", "own/x", "", UNRECOGNISED, "own/licence"),
        ("r", None, "no path", None, None),
        ("r", "", "empty path", "MIT", "LICENSE"),
        ("other", "a/b/c.py", "print(1)", None, None),
        (None, "LICENSE-A", make_license_text("ISC"), "ISC", "LICENSE-A"),
        (None, "LICENSE-B", make_license_text("MIT"), "MIT", "LICENSE-B"),
        (None, "x", "", "ISC AND MIT", "LICENSE-A"),
    ]
    result = scan_licenses(files(spark, [case[:3] for case in cases]))
    expected = [(*case[:2], *case[3:], "mine") for case in cases]
    assert_same_rows(
        result.select("repo", "path", "license", "license_path", "row"), expected
    )


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [("A", "license to use and to share"), ("B", "license to look only")]
    text = "a license to use or to share"

    def count_terms(passage):
        words = passage.split()
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(passage):
        doc_freqs = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        idf = {term: 1 + log(2 / doc_freq) for term, doc_freq in doc_freqs.items()}
        return {
            term: (1 + log(n)) * idf.get(term, 1)
            for term, n in count_terms(passage).items()
        }

    text_vec = compute_tfidf(text)
    template_vec = compute_tfidf(templates[0][1])
    dot_product = sum(
        weight * template_vec.get(term, 0) for term, weight in text_vec.items()
    )
    result = scan_licenses(
        files(spark, [("r", "x", text)]), templates, min_cosine=0.1
    ).first()
    assert result.license == "A"
    assert result.cosine == pytest.approx(
        dot_product / hypot(*text_vec.values()) / hypot(*template_vec.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
