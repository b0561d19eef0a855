"""Queries that run the operators with production settings, given a session and a corpus folder.

The folder contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import warc
from daybook.llm.archive import Archive
from daybook.llm.decontamination import find_contamination
from daybook.llm.jaccard import similarity_groups
from daybook.llm.lines import remove_repeated_lines
from daybook.llm.mixing import Recipe, mix_corpus
from daybook.llm.quality import QualityModel
from daybook.llm.substrings import remove_repeated_passages
from daybook.llm.toxicity import ToxicityModel
from daybook.llm.training import in_fold
from daybook.sources.files import Folder
from daybook.sources.scratch import generate_output_path

GOOD_FROM, TOXIC_FROM = 0.7, 0.5
# (number of folds, index of the fold held out from training)
_QUALITY_FOLD, _TOXICITY_FOLD = (4, 2), (5, 0)
# The typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 2**27

# The training mix upweights curated sources, for up to two epochs, and downsamples web data.
RECIPE = Recipe(
    share=0.8,
    domains={
        "src1": "encyclopedic",
        "src2": "encyclopedic",
        "src3": "books",
        "src4": "books",
    },
    domain_weights={"web": 0.6, "encyclopedic": 0.25, "books": 0.15},
    lang_weights={"en": 3},
    max_epochs=2,
    seed=17,
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small single-file text tables to use all cores."""
    path = f"{corpus}/{name}.parquet"
    df = spark.read.parquet(path)
    is_single_file = name in ("documents", "pages") and len(df.inputFiles()) == 1
    if is_single_file and Folder(spark, path).size() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def jaccard_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents with at least 80% Jaccard similarity on five-word shingles."""
    return similarity_groups(read_table(spark, corpus, "documents"))


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Build the training mix, with one row each time a document is sampled."""
    return mix_corpus(read_table(spark, corpus, "documents"), RECIPE)


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Archive all pages, rebuild their WARC files from the archive, and list the file contents."""
    output_dir = generate_output_path(spark, "warc")
    archive = Archive(spark, f"{output_dir}/archive")
    warc.archive_pages(read_table(spark, corpus, "pages"), archive, datetime.now(UTC))
    warc.write_warc(archive.records(), f"{output_dir}/files")
    return warc.describe_pages(warc.read_warc(spark, f"{output_dir}/files"))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> QualityModel:
    """Train a quality model on `docs` using the corpus labels, excluding the held-out fold."""
    return QualityModel.fit(
        docs, _training_labels(spark, corpus, "quality", _QUALITY_FOLD)
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = read_table(spark, corpus, "documents")
    return _predictions(
        docs, train_quality_model(spark, docs, corpus).score(), _QUALITY_FOLD, GOOD_FROM
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    docs = read_table(spark, corpus, "documents")
    model = ToxicityModel.fit(
        docs, _training_labels(spark, corpus, "toxic", _TOXICITY_FOLD)
    )
    return _predictions(docs, model.score(), _TOXICITY_FOLD, TOXIC_FROM)


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a cleaned-text hash."""
    cleaned = remove_repeated_passages(read_table(spark, corpus, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove document lines that are within two edits of an earlier line."""
    return remove_repeated_lines(read_table(spark, corpus, "documents"))


def _training_labels(
    spark: SparkSession, corpus: str, name: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, corpus, "labels").filter(~in_fold(*fold))
    return labels.select("doc_id", F.col(name).alias("label"))


def _predictions(
    docs: DataFrame, score: Column, fold: tuple[int, int], threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
