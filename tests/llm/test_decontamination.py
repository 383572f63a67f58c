"""Test decontamination against brute-force edit distance. All texts built here are synthetic."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm import queries
from candlehouse.llm.decontamination import drop_contaminated, find_contamination
from candlehouse.llm.edit_index import (
    EditDistanceIndex,
    cgk_hash_keys,
    substring_distance,
)
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    create_text_duckdb,
    with_conflicting_columns,
    apply_random_edits,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_is_exact(pattern, text):
    assert substring_distance(pattern, text) == brute_force_edit_distance(pattern, text)


def test_cgk_walks_resynchronize_after_shift():
    item, other = np.random.default_rng(0).integers(1, 2**63, (2, 60), dtype=np.uint64)
    keys = cgk_hash_keys(np.stack([item, item, np.roll(item, 1), other]), range(300))
    identical_rate, shifted_rate, unrelated_rate = (keys[1:] == keys[0]).mean(axis=1)
    assert identical_rate == 1 and shifted_rate > 0.4 and unrelated_rate < 0.02


def test_high_recall_at_max_distance_without_false_positives():
    items = [random_text(n, 10 + n % 55, 3000) for n in range(220)]
    index = EditDistanceIndex(pa.array(items), 0.2, 0.99)
    texts, expected = [], set()
    for i, item in enumerate(items * 4):
        edited = apply_random_edits(item, len(item.split()) // 5 + (i >= 660), i)
        prefix = random_text(-i - 1, i % 3 * 9)
        suffix = random_text((i,), i % 4)
        texts.append(f"{prefix} {edited} {suffix}")
        if (
            distance := brute_force_edit_distance(item.split(), texts[-1].split())
        ) <= len(item.split()) // 5:
            expected.add((i, i % len(items), distance))
    actual = set(index.search(pa.array(texts)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 640


def test_long_item_is_matched_on_full_length_edit_distance():
    item = random_text("long", 5003)
    at_limit, over_limit = (
        apply_random_edits(item, num_edits, 0, "r") for num_edits in (1000, 1001)
    )
    texts = pa.array(
        [item, f"{random_text(1, 50)} {at_limit}", over_limit, item[: len(item) // 2]]
    )
    assert set(EditDistanceIndex(pa.array([item]), 0.2, 0.99).search(texts)) == {
        (0, 0, 0),
        (1, 0, 1000),
    }


def test_matching_ignores_position_case_and_spacing_across_index_blocks(spark):
    first_item = random_text(1, 30)
    second_item = random_text(2, 12)
    long_text = random_text(3, 100_000)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, "Ünïque"),
        (4, None),
        (5, " ... "),
    ]
    midpoint = len(first_item.split()) // 2
    cases = {
        first_item: [(1, 0)],
        f"{long_text} {first_item.upper().replace(' ', ',\n')}": [(1, 0)],
        f"{second_item} {long_text[:500]} {apply_random_edits(first_item, 2, 0, 'r')} {second_item}": [
            (1, 2),
            (2, 0),
        ],
        " ".join(first_item.split()[:midpoint]): [],
        " ".join(first_item.split()[midpoint:]): [],
        "an üNÏque word": [(None, 0)],
        long_text: [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(spark, cases)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    for row in find_contamination(docs_df, benchmark_df, block_bytes=500).collect():
        assert (row.matches, row.contaminated) == (
            cases[row.text],
            bool(cases[row.text]),
        )


def test_indexes_items_without_collecting_them_to_driver(spark, monkeypatch):
    items = [(n, random_text(n, 20, stem="item")) for n in range(12)]
    docs_df = documents(spark, (text for _, text in items))
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    collected = []

    def spy_on(action):
        def wrapper(df):
            collected.append(action(df))
            return collected[-1]

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(docs_df), name, spy_on(getattr(type(docs_df), name)))
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=2000)
    assert not any(text[:30] in str(collected) for _, text in items)
    assert dict(result_df.select("doc_id", "matches").collect()) == {
        n: [(n, 0)] for n, _ in items
    }


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    item = random_text(1, 20)
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "contaminated"
    )
    benchmark_df = with_conflicting_columns(
        table(spark, ITEM_SCHEMA, [(1, item)]), "doc_id"
    )
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == [
        (*row, "mine", "mine") for row in rows[3:]
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_flags_contaminated_documents_without_shuffle(spark, data_dir):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    result_df = queries.decontamination(spark, data_dir)
    expected = sorted(create_text_duckdb(data_dir).sql(exact_match_sql).fetchall())
    assert (
        expected
        and collect_sorted(result_df.where("contaminated"), "doc_id") == expected
    )
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("search(") == 1
