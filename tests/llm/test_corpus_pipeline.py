"""End-to-end tests for the corpus pipeline stages. All texts built here are synthetic."""

from itertools import count, cycle

import pytest

import corpus_pipeline
from candlehouse.llm.queries import read_table
from candlehouse.sources.scratch import materialize
from tests.helpers import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    apply_random_edits,
)

BENCHMARK_ITEM = random_text("item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, 1, None) for n in range(30)] + [(None, None, None)]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(
        spark, "item_id long, text string", [(0, BENCHMARK_ITEM), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    texts = [random_text(n, 200, stem="aaab"[n % 4]) for n in range(40)] + [
        random_text("long", 20_000)
    ]
    texts += [
        texts[0],
        apply_random_edits(texts[1], 1, 0),
        f"{random_text('leak', 90)} {BENCHMARK_ITEM}",
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        zip(count(), texts, cycle(["en", "en", None, "de"]), cycle(["a", None]))
    )
    schema = "doc_id long, text string, lang string, source string"
    return with_conflicting_columns(
        table(spark, schema, rows + rows[:1]), "kept", "rate", "matches"
    )


def test_each_stage_outputs_expected_documents(spark, folder, docs):
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
    assert ids_by_stage["quality_rules"] == [0, *range(44)]
    assert ids_by_stage["near_dedup"] == [*range(41), 43]
    assert ids_by_stage["decontamination"] == [*range(41)]
    assert (
        ids_by_stage["token_records"]
        == ids_by_stage["mixing"]
        != ids_by_stage["decontamination"]
    )
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])


def test_handles_empty_input(spark, folder, docs):
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_sample_corpus_token_records_are_contiguous(spark, data_dir):
    records = collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "n_tokens"
    )
    assert 0.5 < len(records) / read_table(spark, data_dir, "documents").count() < 1
    assert [start for _, start, _ in records] == [
        0,
        *(s + n for _, s, n in records[:-1]),
    ]
