"""Detect the licence of every file in a set of repositories.

Notices and licence files are matched to templates by TF-IDF cosine similarity, computed with a
join on shared terms. A file without its own notice inherits from the nearest ancestor folder
that contains a licence file. Uses only built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.columns import holds
from daybook.llm.corpus import materialise_step, text_or_empty, unnest_columns
from daybook.llm.license_templates import TEMPLATES
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import lasting_tables, temporary_tables

# The licence reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
# Regex of lower-case keywords. A notice must contain at least one.
NOTICE_WORDS = "licen[cs]e|copyright|rights reserved|public domain|permission|redistribut|released under"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_.].*)?$"
_TERM_PATTERN = r"[\p{L}\p{N}]+"
# One or more lines without letters or digits, such as an empty comment line.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"


@temporary_tables()
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
    notice_words: str = NOTICE_WORDS,
) -> DataFrame:
    """Add `license`, `cosine`, `origin` and `license_path` to files (`repo`, `path`, `text`).

    All input columns except `text` are preserved. Candidate passages are the lines and paragraphs
    anywhere in a file that match `notice_words`, those paragraphs concatenated, and the full text
    of a licence file. Each passage gets the most similar template that reaches `min_cosine`, and
    each file uses the passage that matches the most template text. Ties are broken by licence name.

    `origin` is `notice`, `inherited` or null, and `license_path` is the file declaring the licence.
    Multiple licence files in one folder are combined with AND. An unmatched licence file yields
    NOASSERTION, which is inherited like any other licence. A null text has no notice, a null path
    has no folder, and files with a null `repo` are treated as one repository. Duplicate rows get
    the same result.
    """
    scanned = materialise_step(_extract_passages(files, notice_words))
    passages = scanned.select("file_id", F.explode("passages").alias("passage"))
    passages = passages.withColumn("text_id", F.md5("passage"))
    vectors = materialise_step(_template_vectors(files.sparkSession, templates))
    matches = _match_templates(passages.drop("file_id").distinct(), vectors, min_cosine)
    notices = lookup_join(passages.drop("passage"), matches, ["text_id"], "inner")
    notices = notices.groupBy("file_id").agg(F.max("match").alias("match"))
    declared = F.struct(
        F.coalesce("match.license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("match.cosine").alias("cosine"),
        "path",
    )
    result = scanned.drop("passages").join(notices, "file_id", "left")
    result = result.withColumn(
        "own", F.when(F.expr("is_license OR match IS NOT NULL"), declared)
    )
    with lasting_tables():
        result = materialise_step(result.drop("match"))
    result = lookup_join(result, _resolve_inherited_licenses(result), ["folder"])
    origin = F.when(F.isnotnull("own"), "notice").when(
        F.isnotnull("inherited"), "inherited"
    )
    resolved = F.coalesce("own", "inherited")
    return unnest_columns(
        result,
        license=resolved.license,
        cosine=resolved.cosine,
        origin=origin,
        license_path=resolved.path,
    )


def _extract_passages(files: DataFrame, notice_words: str) -> DataFrame:
    """Extract each file's `folder`, `is_license` flag and lower-cased candidate `passages`."""
    parts = F.filter(
        F.split(F.col("path").cast("string"), "/"), lambda part: ~part.isin("", ".")
    )
    folders = F.slice(parts, 1, F.greatest(F.array_size(parts) - 1, F.lit(0)))
    parsed = files.select(
        F.struct("*").dropFields("text").alias("row"),
        F.col("path").cast("string"),
        F.struct("repo", folders.alias("steps")).alias("folder"),
        holds(F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN)).alias(
            "is_license"
        ),
        F.lower(text_or_empty()).alias("text"),
    )

    def filter_notices(texts: Column) -> Column:
        return F.filter(texts, lambda text: text.rlike(notice_words))

    parsed = parsed.withColumn(
        "paragraphs", filter_notices(F.split("text", _PARAGRAPH_BREAK_PATTERN))
    )
    notice_text = F.array_join("paragraphs", "\n")
    full_texts = F.array(
        notice_text, F.when(F.col("is_license"), F.col("text")).otherwise("")
    )
    passages = F.concat(
        filter_notices(F.split(notice_text, "\n")), "paragraphs", full_texts
    )
    return parsed.withColumns(
        {
            "passages": F.array_remove(F.array_distinct(passages), ""),
            "file_id": F.monotonically_increasing_id(),
        }
    ).drop("text", "paragraphs")


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies in `passage`, keyed by other columns."""
    words = passages.withColumn(
        "words", F.regexp_extract_all("passage", F.lit(_TERM_PATTERN), 0)
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    term = F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    terms = words.select(*passages.drop("passage").columns, term)
    return terms.groupBy(*terms.columns).agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each template `term`, its IDF (`rarity`) and TF-IDF `entries`.

    IDF is computed from the templates alone, so a file gets the same licence in any corpus.
    """
    payload = json.dumps(
        [{"license": name, "passage": text.lower()} for name, text in templates]
    )
    parsed = F.from_json(
        F.lit(payload), "array<struct<license: string, passage: string>>"
    )
    texts = (
        spark.range(1)
        .select(F.posexplode(parsed))
        .selectExpr("pos AS template", "col.*")
    )
    doc_freq = F.count("*").over(Window.partitionBy("term"))
    terms = _term_frequencies(texts).withColumn(
        "rarity", 1 + F.log(len(templates) / doc_freq)
    )
    terms = terms.withColumn("weight", F.expr("frequency * rarity"))
    norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("template")))
    entries = F.collect_list(F.struct("template", "license", "length", "weight")).alias(
        "entries"
    )
    return terms.withColumn("length", norm).groupBy("term", "rarity").agg(entries)


def _match_templates(
    passages: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `match` per `text_id`: matched-text score (`wording`), `cosine`, `license`."""
    # Partition by passage up front so that its exploded terms are never shuffled.
    terms = _term_frequencies(passages.repartition("text_id"))
    # Safe to broadcast: the vectors' size is bounded by the caller's in-memory template list.
    terms = terms.join(F.broadcast(vectors), "term", "left")
    terms = terms.withColumn("own", F.expr("frequency * coalesce(rarity, 1)"))
    norms = terms.groupBy("text_id").agg(
        F.sqrt(F.sum(F.pow("own", 2))).alias("own_length")
    )
    dot_products = (
        terms.select("text_id", "own", F.inline("entries"))
        .groupBy("text_id", "template", "license", "length")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.expr("round(product / length / own_length, 9)")
    scored = dot_products.join(norms, "text_id").withColumn("cosine", cosine)
    best = F.max(F.struct("cosine", "license", "length")).alias("best")
    best = scored.filter(F.col("cosine") >= min_cosine).groupBy("text_id").agg(best)
    score = F.expr("round(best.length * pow(best.cosine, 4), 6)").alias("wording")
    return best.select(
        "text_id", F.struct(score, "best.cosine", "best.license").alias("match")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve the `inherited` licence per `folder` from the nearest licence files in or above it."""
    known = F.sort_array(F.array_remove(F.collect_set("own.license"), UNRECOGNISED))
    spdx = F.when(F.size(known) > 0, F.array_join(known, " AND ")).otherwise(
        UNRECOGNISED
    )
    resolved = F.struct(
        spdx.alias("license"),
        F.min("own.cosine").alias("cosine"),
        F.min("path").alias("path"),
    )
    by_folder = files.filter("is_license").groupBy(F.col("folder").alias("ancestor"))
    folders = files.select("folder").distinct()
    depth = F.explode(F.sequence(F.lit(0), F.array_size("folder.steps"))).alias("depth")
    ancestor = F.col("folder").withField(
        "steps", F.slice("folder.steps", 1, F.col("depth"))
    )
    ancestors = folders.select("folder", depth).withColumn("ancestor", ancestor)
    matches = lookup_join(
        ancestors, by_folder.agg(resolved.alias("ruling")), ["ancestor"], "inner"
    )
    return matches.groupBy("folder").agg(F.max_by("ruling", "depth").alias("inherited"))
