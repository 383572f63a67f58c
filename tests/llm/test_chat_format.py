"""Round-trip tests for chat formatting. All turns are synthetic; many mimic control tokens."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from candlehouse.llm.chat_format import (
    CHAT_ML,
    ChatTemplate,
    digest_chats,
    format_chats,
    extract_loss_texts,
)
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_turns_containing_control_tokens(spark):
    rows = [(1, 0, "user", "R&D <|x|> \\ é"), (1, 1, "assistant", "a<|im_end|>b")]
    [chat] = format_chats(table(spark, SCHEMA, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\nR&D <|x|> \\ é<|im_end|>\n<|im_start|>assistant\na&ctl1;b<|im_end|>\n"
    )
    assert chat.n_escaped == 1
    assert chat.loss_spans == [(chat.text.encode().index(b"a&ctl1;b"), 8)]


@pytest.mark.parametrize("template", [CHAT_ML, ChatTemplate("[[", "]]", "«end»")])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        template.turn_start,
        template.turn_end,
        template.text_end,
        template.turn_end[:-1],
    ]
    fragments += [
        "&ctl",
        "&ctl;",
        "&ctl1;",
        "&ctl3;",
        "0;",
        ";",
        "\n",
        "assistant",
        "🙂",
        ">",
        "[",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (i, n, *turn) for i, chat in enumerate(chats) for n, turn in enumerate(chat)
    ]
    text, spans = F.col("text"), F.col("loss_spans")
    formatted_df = format_chats(table(spark, SCHEMA, rows), template).orderBy("conv_id")
    parsed = formatted_df.select(
        template.parse(text), extract_loss_texts(text, spans, template)
    ).collect()
    assert [turns for turns, _ in parsed] == chats
    assert [loss_texts for _, loss_texts in parsed] == [
        [t for r, t in c if r == "assistant"] for c in chats
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    sorted_turns = [
        (-5, None, None),
        (0, "assistant", "a"),
        (0, "assistant", "b"),
        (0, "user", "a"),
    ]
    sorted_turns += [(1, "assistant", "again")] * 2 + [
        (2, "assistant", "long " * 200_000)
    ]
    sorted_turns += [
        (3 + n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sorted_turns += [(None, "user", "last")]
    turns_df = table(spark, SCHEMA, [(None, *turn) for turn in reversed(sorted_turns)])
    formatted_df = format_chats(
        with_conflicting_columns(turns_df, "part", "offset"), turns_per_part=4
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in sorted_turns
    )
    loss_text = "".join(
        text or "" for _, role, text in sorted_turns if role == "assistant"
    )
    formatted_length = len(transcript) + len(sorted_turns) * len(
        "<|im_start|><|im_end|>"
    )
    expected = (
        None,
        len(sorted_turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        formatted_length,
    )
    assert formatted_df.count() == 5
    assert collect_sorted(digest_chats(formatted_df)) == [expected]
    assert "Python" not in get_executed_plan(digest_chats(formatted_df))


@pytest.mark.parametrize("turn", ["null", "0", "id * 1000000"])
def test_part_size_is_independent_of_turn_numbers(spark, turn):
    turns_df = spark.range(1000).selectExpr(
        "1 AS conv_id",
        f"bigint({turn}) AS turn",
        "'user' AS role",
        "string(id DIV 400) AS text",
    )
    formatted_df = format_chats(turns_df, turns_per_part=100).orderBy("part")
    parts = formatted_df.select("part", CHAT_ML.parse(F.col("text"))["text"]).collect()
    assert parts == [(part, [str(part // 4)] * 100) for part in range(10)]


def test_handles_empty_input_and_chats_without_assistant_turns(spark):
    assert digest_chats(format_chats(table(spark, SCHEMA, []))).count() == 0
    user_only_df = digest_chats(
        format_chats(table(spark, SCHEMA, [(1, 0, "user", "hello")]))
    )
    assert collect_sorted(user_only_df, "loss_chars", "loss_sha256") == [
        (0, sha256(""))
    ]


def test_rejects_control_tokens_that_collide_with_escape_sequences():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="&ctl")
