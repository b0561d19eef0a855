"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the full output of the previous one. All but the last preserve the input
schema, including extra columns. A corpus directory contains the Parquet tables `documents`,
`labels` and `benchmark`.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jaccard import drop_near_duplicates
from daybook.llm.lines import drop_repeated_lines
from daybook.llm.mixing import mix_corpus
from daybook.llm.queries import GOOD_FROM, RECIPE, train_quality_model, read_table
from daybook.session import build_session
from daybook.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return docs.filter(train_quality_model(spark, docs, sf_dir).score() >= GOOD_FROM)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left empty.

    Null and blank texts pass through, duplicate rows get the same result, and null ids sort last.
    """
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the lowest id in each group of exact or near duplicates.

    Null and blank texts are never treated as duplicates, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and blank texts are kept, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its token budget, emitting one row per use of a document.

    Texts without words are excluded, a null language or source forms its own group, and duplicate
    rows are sampled together.
    """
    return mix_corpus(docs, RECIPE)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument("corpus", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
