"""Test substring deduplication against a brute-force scan of all windows. Texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from candlehouse.llm import queries, queries_sql
from candlehouse.llm.substring_dedup import assign_blocks, dedup_substrings
from tests.helpers import assert_matches_sql, get_executed_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    create_text_duckdb,
    with_conflicting_columns,
    words_of,
)


def brute_force_substring_dedup(texts, window_size):
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            removed_indices.update(
                range(start, start + window_size) if ngram in seen else ()
            )
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        rows.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return rows


@pytest.mark.parametrize("window, doublings", [(20, 2), (7, 3), (1, 2)])
def test_matches_brute_force(spark, window, doublings):
    rng = random.Random(2)
    passages = [
        random_text(size, size, 40) for size in (4, 5, 9, 10, 19, 20, 21, 39, 60)
    ]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "echo " * 50, "tick tock " * 30]
    texts += [random_text("long", 40_000, 30) * 2, *EDGE_CASE_TEXTS]
    result = dedup_substrings(documents(spark, texts), window, doublings=doublings)
    actual = collect_sorted(result, "doc_id", "text", "n_words", "n_removed")
    tokenized_rows = [
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in actual
    ]
    assert tokenized_rows == brute_force_substring_dedup(texts, window)


def test_whitespace_and_spans_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\na\tb  c y\na b c"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "block", "n_words"
    )
    result = dedup_substrings(docs, 3).orderBy("doc_id", "n_removed").collect()
    assert [row.text for row in result] == ["a b c", "a b c", "", " x\ny\n", None]
    assert [row.removed_spans for row in result] == [
        [],
        [],
        [(0, 3)],
        [(1, 4), (5, 8)],
        [],
    ]
    assert [(row.block, row["a.b c"], row.n_words) for row in result[-2:]] == [
        ("mine", "mine", 8),
        ("mine", "mine", 0),
    ]


def test_many_texts_per_id_match_brute_force(spark):
    rng = random.Random(7)
    passages = [random_text(size, size) for size in range(15, 45)]
    rows = [(n % 3, " ".join(rng.choices(passages, k=2))) for n in range(150)] * 2
    docs = table(spark, "doc_id long, text string", rows).withColumn(
        "place", F.lit(None)
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    ids, texts, _ = zip(*docs.orderBy(*sort_keys).collect())
    expected = [(ids[i], *rest) for i, *rest in brute_force_substring_dedup(texts, 20)]
    actual = collect_sorted(
        dedup_substrings(docs), "doc_id", "text", "n_words", "n_removed"
    )
    tokenized_rows = [
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in actual
    ]
    assert sorted(tokenized_rows) == sorted(expected)


@pytest.mark.parametrize("doc_id", ["7", "null"])
def test_duplicate_rows_are_distributed_across_all_blocks(spark, doc_id):
    duplicates = spark.range(8000).selectExpr(
        f"bigint({doc_id}) AS doc_id", "'the same' AS text"
    )
    block_sizes = collect_sorted(
        assign_blocks(duplicates, 16).groupBy("block").count(), "count"
    )
    assert len(block_sizes) == 16 and max(block_sizes) < (650,)


def test_other_columns_of_any_type_pass_through(spark):
    extra_cols = (
        "timestamp_seconds(5)",
        "map('a', array(1.5))",
        "struct(1, 'b')",
        "null",
        "X'00'",
    )
    docs = spark.range(3).selectExpr(
        "int(id) AS doc_id", "string(id) AS text", *extra_cols
    )
    assert [
        row[:-3] for row in sorted(dedup_substrings(docs).collect())
    ] == docs.collect()


def test_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0


def test_query_matches_sql_and_scans_input_once(spark, data_dir):
    result = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(
        result.toArrow(), create_text_duckdb(data_dir), queries_sql.SUBSTRING_DEDUP
    )
    assert get_executed_plan(result).count("FileScan") == 1
