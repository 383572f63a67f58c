"""Tests for full and incremental line deduplication. All texts are synthetic."""

import random

from candlehouse.llm import queries, queries_sql
from candlehouse.llm.line_dedup import LineIndex, dedup_lines
from tests.helpers import assert_matches_sql, get_executed_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    create_text_duckdb,
    with_conflicting_columns,
)


def brute_force_line_dedup(texts):
    first_doc_by_line, rows = {}, []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return rows


def make_mixed_texts(num_texts):
    rng = random.Random(1)
    lines = [
        "ninechars",
        "ten  chars",
        " TEN  Chars\r",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "ééééééééé",
    ]
    lines += ["", *(f"common line {i}" for i in range(60))]
    return [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(num_texts)
    ]


def test_matches_brute_force(spark):
    long_text = "\n".join(f"line number {i % 30_000}" for i in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *make_mixed_texts(80),
        *EDGE_CASE_TEXTS,
        long_text[:200_000],
        long_text,
    ]
    assert collect_sorted(
        dedup_lines(documents(spark, texts))
    ) == brute_force_line_dedup(texts)


def test_incremental_dedup_resumes_compacts_and_is_idempotent(spark, tmp_path):
    texts = make_mixed_texts(50)
    results = []
    runs_per_level = []
    docs_df = documents(spark, texts)
    for batch_id in range(5):
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2 + batch_id)
        results += collect_sorted(
            index.deduplicate(
                docs_df.filter(f"doc_id div 10 = {batch_id}"), str(batch_id)
            )
        )
        runs_per_level.append([len(level) for level in index.levels()])
    assert results == brute_force_line_dedup(texts)
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    levels_before_replay = index.levels()
    assert (
        collect_sorted(index.deduplicate(docs_df.filter("doc_id div 10 = 1"), "1"))
        == results[10:20]
    )
    assert index.levels() == levels_before_replay

    probe_df = spark.range(5).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS line_hash"
    )
    plan = get_executed_plan(index.unseen(probe_df))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2


def test_index_runs_need_no_extra_sort_or_shuffle(spark, tmp_path):
    plans = []

    class PlanCapturingIndex(LineIndex):
        def _write(self, df):
            plans.append(get_executed_plan(df))
            return super()._write(df)

    index = PlanCapturingIndex(spark, str(tmp_path), fanout=3, buckets=4)
    original_conf = spark.conf.getAll
    for batch_id in range(3):
        ids_df = spark.range(100 * batch_id, 100 * batch_id + 200)
        lines_df = ids_df.selectExpr(
            "id AS doc_id", "unhex(md5(string(id))) AS line_hash"
        )
        index.claim(lines_df, str(batch_id))
    *_, two_run_join_plan, compaction_plan = plans
    assert (
        two_run_join_plan.count("SortMergeJoin") == 2
        and two_run_join_plan.count("Sort [") == 1
    )
    assert "Exchange" not in compaction_plan
    assert spark.conf.getAll == original_conf

    [[], [run]] = index.levels()
    assert len(list(tmp_path.glob(f"runs/{run}/*.parquet"))) == 4
    compacted_df = spark.read.parquet(f"{tmp_path}/runs/{run}")
    assert collect_sorted(compacted_df, "doc_id") == [
        (doc_id,) for doc_id in range(400)
    ]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    line = "a shared line"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"{line}\nmine"),
        (2, f"yours\n{line}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "lines", "N_lines"
    )
    result_df = dedup_lines(docs_df, batches=1)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lines",
        "a.b c",
        "n_lines",
        "n_dropped",
    ]
    expected = [(1, line), (1, line), (2, "mine"), (2, "yours"), (None, line)]
    assert collect_sorted(result_df, "doc_id", "text", "lines") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_sql(spark, data_dir):
    actual = queries.line_dedup(spark, data_dir).toArrow()
    assert_matches_sql(actual, create_text_duckdb(data_dir), queries_sql.LINE_DEDUP)
