"""Test quality rules against a plain Python reference and labels. Texts built here are synthetic."""

from collections import Counter

from candlehouse.llm import queries
from candlehouse.llm.quality_rules import QualityRule, assess_quality, drop_low_quality
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words_of,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx \n#*$%&|<>",
    ]
    texts += [random_text(n, 30 + n, 2 + n % 9) for n in range(60)] + [
        random_text(0, 200_000, 60)
    ]
    actual = collect_sorted(
        assess_quality(documents(spark, texts)), "doc_id", *BASE_COLUMNS
    )
    assert actual == [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_and_its_threshold(spark):
    phrase = random_text("half", 25)
    lines = [random_text(n, 20) for n in range(10)]
    cases = {
        random_text(1, 50): [],
        random_text(1, 49): ["too_short"],
        f"{phrase} {random_text(2, 50)} {phrase}": [],
        f"{phrase} {random_text(2, 49)} {phrase}": ["repeated_phrases"],
        random_text(3, 80, stem="w" * 12): ["word_length"],
        random_text(4, 80) + "#" * 8: [],
        random_text(4, 80) + "#" * 9: ["symbols"],
        random_text(4, 80, stem="WOW"): ["shouting"],
        " ".join(f"word{n}" for n in range(80)): ["few_stop_words"],
        random_text(5, 80) + "\nagain" * 5: ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["cut_off_lines"],
    }
    for row in assess_quality(documents(spark, cases)).collect():
        assert (row.failed_rules, row.kept) == (cases[row.text], not cases[row.text])


def test_custom_rules_handle_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b c"), (3, None)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept", "added"
    )
    rules = [QualityRule("size", "n_words", least=1, most=2)]
    assert collect_sorted(drop_low_quality(docs, rules)) == collect_sorted(
        docs.filter("text = 'a b'")
    )
    actual = collect_sorted(assess_quality(docs, rules), "kept", "added")
    assert actual == [(False, "mine")] * 2 + [(True, "mine")] * 3
    assert drop_low_quality(docs, []).count() == 5
    assert assess_quality(docs.limit(0)).count() == 0


def test_query_runs_in_single_native_pass_and_matches_labels(spark, data_dir):
    result = queries.quality_rules(spark, data_dir)
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Exchange", "Generate")
    )
    texts = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(result, "doc_id", *BASE_COLUMNS) == [
        (i, *brute_force_quality_metrics(text)) for i, text in texts
    ]
    labelled_rows = result.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )
