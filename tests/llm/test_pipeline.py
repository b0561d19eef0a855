"""End-to-end tests that each pipeline stage removes only the test data injected for it."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.texts import generate_text, table, with_conflicting_columns


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (i, text, "en" if i else None, f"src{(i or 0) % 5}", None) for i, text in texts
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    tables = {
        "documents": with_conflicting_columns(table(spark, rows, schema)),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame during a run, keyed by stage name."""
    stage_inputs = {}

    def capture_input(name, stage):
        return lambda spark, docs, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs), data_dir
        )

    stages = [
        (name, capture_input(name, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_filters_previous_stage_output(spark, tmp_path, inputs):
    random = Random(1)
    footer = "All prices include tax as of May 2021"
    question = generate_text(random, 15)
    clean = {i: generate_text(random, 150) for i in range(1, 101)}
    low_quality = {
        i: "!! ".join(generate_text(random, 80).upper().split())
        for i in range(101, 141)
    }
    injected = {
        201: f"{generate_text(random, 150)}\n{footer}",
        202: f"{generate_text(random, 150)}\n{footer.replace('21', '22')}",
        203: clean[1],
        204: f"{clean[2]} {generate_text(random, 5)}",
        205: f"{generate_text(random, 150)} {question}",
    }
    edge_cases = [
        (1, clean[1]),
        (None, generate_text(random, 150)),
        (301, None),
        (302, ""),
    ]
    texts = [
        *(clean | low_quality | injected).items(),
        *edge_cases,
        (303, generate_text(random, 900)),
    ]
    labels = [*((i, 1) for i in clean), *((i, 0) for i in low_quality)]
    write_corpus(spark, tmp_path, texts, labels, [(1, question)])

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(docs.dtypes == inputs["quality"].dtypes for docs in inputs.values())
    rows = [docs.collect() for docs in inputs.values()]
    ids = [{row.doc_id for row in stage_rows} for stage_rows in rows]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        {*low_quality, 301, 302},
        {203},
        {204},
        {205},
    ]
    assert len(rows[-1]) == len(ids[-1])
    assert [row.doc_id for row in rows[-1] if "All prices" in row.text] == [201]
    assert all(row.n_chars == len(row.text) for row in rows[-1])
    budget = 0.8 * sum(len(row.text.split()) for row in rows[-1])
    assert 0.85 * budget <= sum(row.n_tokens for row in mixed) <= budget + 3


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
