"""Brute-force DuckDB reference SQL for the exact queries. Assumes ids are unique."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(table: str, key: str, width: str) -> str:
    """Build SQL that selects each sliding window of `width` words and its 1-based `start`."""
    return f"""
    SELECT {key}, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT {key}, words, {width} AS width FROM {table} WHERE len(words) > 0)"""


JACCARD_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, passage FROM ({_word_windows_sql("texts", "doc_id", "least(5, len(words))")})),
sizes AS (
    SELECT doc_id, count(passage) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (passage) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words
    FROM benchmark),
tests AS ({_word_windows_sql("items", "item_id", "least(10, len(words))")}),
passages AS ({_word_windows_sql("texts", "doc_id", "unnest((SELECT list(DISTINCT width) FROM tests))")}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(p.start, p.start + p.width)) AS place
    FROM passages p JOIN tests USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
late AS (
    SELECT * FROM ({_word_windows_sql("texts", "doc_id", "50")})
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + width)) AS place FROM late),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT}) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
