"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

If a line is split into `max_edits + 1` segments, any line within `max_edits` of it contains one
segment unchanged, at nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments
are therefore indexed by length and position, each line probes the index with the few substrings
that could match, and candidates are verified with a banded bit-parallel edit distance.

Exact duplicates are merged first. Verification is a semi join that stops at a line's first earlier
match, so candidate pairs are never materialised. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import holds
from daybook.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    nest_columns,
    key_columns,
    materialise_step,
    text_or_empty,
    unnest_columns,
)
from daybook.llm.edit_distance import (
    MAX_EDITS,
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from daybook.operators.joins import lookup_join, salt_for_grid_join
from daybook.sources.scratch import lasting_tables, temporary_tables

# Line lengths are indexed in bands of this width, so most lines only need to probe one band.
_LENGTH_BAND_WIDTH = 8


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines`, `n_repeated` and `n_similar`.

    Lines are split on line feeds and ordered by document id, then position. A line is *repeated*
    if it equals an earlier input line. Otherwise it is *similar* if an earlier line is within
    `max_edits` edits and both have at least `min_chars` characters. Both kinds are removed. Blank
    lines are kept and not counted. The `n_chars` column is recomputed if present.

    A null text stays null, and a text with every line removed becomes blank. Duplicate rows count
    as one document, so each keeps the same lines. Different texts with the same id are ordered by
    hash, and null ids sort last.
    """
    counts = {name: F.col(name) for name in ("n_lines", "n_repeated", "n_similar")}
    return _select_output(_deduplicate_lines(docs, max_edits, min_chars), **counts)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24
) -> DataFrame:
    """Like `remove_repeated_lines`, but omit the counts and drop rows with every line removed."""
    return _select_output(
        _deduplicate_lines(docs, max_edits, min_chars).filter("has_rest")
    )


def _deduplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be 0 to {MAX_EDITS}, not {max_edits}")
    with temporary_tables():
        lines = materialise_step(_distinct_lines(docs))
        similar = _find_similar_lines(
            lines.filter(F.col("chars") >= min_chars), max_edits
        )
        flagged = lines.join(
            similar.withColumn("similar", F.lit(True)), "line_id", "left"
        )
        per_doc = flagged.select("first.*", "similar").groupBy(*DOC_KEY_COLUMNS)
        retained = F.collect_list(F.when(F.isnull("similar"), F.col("number"))).alias(
            "kept"
        )
        with lasting_tables():
            per_doc = materialise_step(
                per_doc.agg(retained, F.count("similar").alias("n_similar"))
            )
    return _rebuild_texts(
        lookup_join(nest_columns(docs), per_doc.hint("shuffle_hash"), DOC_KEY_COLUMNS)
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct `line` with a `line_id`, its length (`chars`) and `first` occurrence."""
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    lines = texts.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    first_occurrence = F.min(F.struct(*DOC_KEY_COLUMNS, "number")).alias("first")
    distinct = (
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .groupBy("line")
        .agg(first_occurrence)
    )
    return distinct.withColumns(
        {"line_id": F.monotonically_increasing_id(), "chars": F.length("line")}
    )


def _find_similar_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of each line within `max_edits` of an earlier line."""
    entries = lines.join(
        _find_candidate_buckets(lines, max_edits).hint("shuffle_hash"), "line_id"
    )
    entries = materialise_step(
        entries.withColumn("parity", bigram_parity(F.col("line")))
    )
    entries = entries.select("*", F.inline("buckets")).drop("buckets")
    # Two lines only need comparing in a bucket if at least one of them is indexed there.
    targets = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("indexed"))))
    later, earlier = salt_for_grid_join(
        entries.withColumn("sought", targets), "line_id", entries, "line_id"
    )
    keys_match = F.expr(
        "a.segment = b.segment AND a.cell = b.cell AND a.sought = b.indexed"
    )
    prefilter = passes_parity_filter(
        F.col("a.parity"), F.col("b.parity"), max_edits
    ) & F.expr(f"abs(a.chars - b.chars) <= {max_edits} AND b.first < a.first")
    is_similar = F.when(
        prefilter, within_edit_distance(F.col("a.line"), F.col("b.line"), max_edits)
    )
    matched = later.alias("a").join(
        earlier.alias("b"), keys_match & is_similar, "left_semi"
    )
    return matched.select("line_id").distinct()


def _find_candidate_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """For each line with a candidate match, return the index `buckets` it shares with other lines.

    Each bucket has a `segment` hash, its line count (`crowd`), and whether this line is `indexed`
    there or only probes it. This step shuffles no text.
    """
    index = _index(lines, max_edits).hint("shuffle_hash")
    hits = lookup_join(_probe_segments(lines, max_edits), index, ["segment"], "inner")
    # An indexed line matches itself. If alone in its bucket, keep it only when another line hits it.
    second_row = "if(holders = 1, holder, line_id), indexed OR holders = 1"
    stacked = F.expr(f"stack(2, line_id, indexed, {second_row})").alias(
        "line_id", "indexed"
    )
    members = hits.filter("holders > 1 OR line_id != holder").select("segment", stacked)
    members = materialise_step(members.distinct())
    bucket_sizes = members.groupBy("segment").agg(F.count("*").alias("crowd"))
    buckets = F.collect_list(F.struct("segment", "crowd", "indexed")).alias("buckets")
    return (
        lookup_join(members, bucket_sizes, ["segment"]).groupBy("line_id").agg(buckets)
    )


def _index(lines: DataFrame, max_edits: int) -> DataFrame:
    """Index each `segment` with its line count (`holders`) and lowest line id (`holder`)."""
    segments = F.array(*(_segment_hash(i, 0, max_edits) for i in range(max_edits + 1)))
    return (
        lines.withColumn("band", F.expr(f"chars div {_LENGTH_BAND_WIDTH}"))
        .select("line_id", F.explode(segments).alias("segment"))
        .groupBy("segment")
        .agg(F.count("*").alias("holders"), F.min("line_id").alias("holder"))
    )


def _probe_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash the substrings that could match a `segment` of a line up to `max_edits` shorter."""
    # At least one unchanged segment has no more edits than segments on each side, bounding its shift.
    max_shifts = [min(i, max_edits - i) for i in range(max_edits + 1)]
    probes = [
        (i, shift)
        for i, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]
    hashes = F.array(*(_segment_hash(i, shift, max_edits) for i, shift in probes))
    unshifted = F.col("move").isin(
        [i for i, (_, shift) in enumerate(probes) if not shift]
    )
    line_band = F.expr(f"chars div {_LENGTH_BAND_WIDTH}")
    bands = F.sequence(
        F.expr(f"greatest(chars - {max_edits}, 0) div {_LENGTH_BAND_WIDTH}"), line_band
    )
    return (
        lines.withColumn("band", F.explode(bands))
        .select(
            "line_id", "chars", "band", F.posexplode(hashes).alias("move", "segment")
        )
        .select(
            "line_id",
            "segment",
            (unshifted & (F.col("band") == line_band)).alias("indexed"),
        )
    )


def _segment_hash(segment_idx: int, shift: int, max_edits: int) -> Column:
    """Hash one segment of `line`, sized for the length `band` and offset by `shift`.

    The first half of the segments are anchored to the start of the line and the rest to its end,
    so they never overlap and their offsets do not depend on the exact line length.
    """
    size = F.expr(f"int(band * {_LENGTH_BAND_WIDTH} div {max_edits + 1})")
    from_end = F.col("chars") - (max_edits + 1 - segment_idx) * size
    start = segment_idx * size if 2 * segment_idx <= max_edits else from_end
    return F.xxhash64(
        "band", F.lit(segment_idx), F.col("line").substr(start + shift + 1, size)
    )


def _rebuild_texts(rows: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the line numbers in `kept`."""
    blanks = F.transform("lines", lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    rows = rows.withColumns(
        {
            "lines": F.split("row.text", "\n"),
            "kept": F.coalesce("kept", F.array()),
            "n_similar": F.coalesce("n_similar", F.lit(0)),
        }
    ).withColumn("blanks", F.array_compact(blanks))
    line_numbers = F.sort_array(F.concat("kept", "blanks"))
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blanks"), F.lit(0)).cast(
        "bigint"
    )
    return rows.withColumns(
        {
            "text": F.array_join(
                F.transform(line_numbers, lambda i: F.get("lines", i)), "\n"
            ),
            "n_lines": n_lines,
            "n_repeated": n_lines - F.size("kept") - F.col("n_similar"),
            "has_rest": (F.size("kept") > 0)
            | ~holds(F.col("row.text").rlike(WORD_PATTERN)),
        }
    )


def _select_output(rows: DataFrame, **counts: Column) -> DataFrame:
    if "n_chars" in rows.schema["row"].dataType.names:
        counts["n_chars"] = F.length("text").cast("bigint")
    return unnest_columns(rows, text=F.col("text"), **counts)
