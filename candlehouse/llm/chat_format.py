"""Render conversations as training text with a loss mask, and verify that the text round-trips.

Each turn is rendered, parsed back and compared with its source. On a mismatch it is re-rendered
with stricter escaping. Safe turns are therefore left unchanged, and no content can inject a fake
turn. Both the renderer and the parser are native column expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm.crowds import rank_within_hot_keys
from candlehouse.llm.frames import PassthroughColumns, let, text_or_empty
from candlehouse.sources.scratch import materialize

# "&ctl0;" encodes a template's first control string, and so on; "&ctl;" encodes a literal "&ctl".
_ESCAPE = "&ctl"
# Escape levels, from least to most strict. The last escapes every character that starts a marker.
_NOTHING, _MARKERS, _LOOKALIKES, _INITIALS = range(4)


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(turn_start role "\\n" text turn_end "\\n")*``, terminated by ``text_end``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    text_end: str = "<|endoftext|>"

    def __post_init__(self) -> None:
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"[^&;\n\w][^&;\n]*", m) for m in markers
        ):
            raise ValueError(
                "markers must differ, start with a symbol and hold no &, ; or newline"
            )

    def render(self, turn: Column, escape_level: int) -> Column:
        """Render one turn as text, escaping its role and content at the given level."""
        role = self._escape(turn["role"], escape_level, "\n")
        text = self._escape(turn["text"], escape_level)
        start = F.lit(self.turn_start)
        end = F.lit(self.turn_end + "\n")
        return F.concat(start, role, F.lit("\n"), text, end)

    def parse(self, text: Column) -> Column:
        """Parse arbitrary text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, "\n", 1)
            content = F.substr(body, F.length(role) + 2)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        segments = F.split(
            F.substring_index(text, self.text_end, 1), re.escape(self.turn_start)
        )
        return F.transform(
            F.filter(segments, lambda _, index: index > 0),
            lambda segment: let(
                F.substring_index(segment, self.turn_end, 1), parse_turn
            ),
        )

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or content string to its original value."""
        for index, control in enumerate(self._controls()):
            text = F.replace(text, F.lit(f"{_ESCAPE}{index};"), F.lit(control))
        return F.replace(text, F.lit(f"{_ESCAPE};"), F.lit(_ESCAPE))

    def _controls(self) -> tuple[str, ...]:
        """Return all escapable control strings, ordered by escape code."""
        markers = astuple(self)
        return tuple(
            dict.fromkeys([*markers, "\n", *(marker[0] for marker in markers)])
        )

    def _escape(self, text: Column, escape_level: int, *extra_controls: str) -> Column:
        if escape_level == _NOTHING:
            return text
        if escape_level >= _LOOKALIKES:
            text = F.replace(text, F.lit(_ESCAPE), F.lit(f"{_ESCAPE};"))
        markers = (
            marker[0] if escape_level == _INITIALS else marker
            for marker in astuple(self)
        )
        for control in (*markers, *extra_controls):
            code = f"{_ESCAPE}{self._controls().index(control)};"
            text = F.replace(text, F.lit(control), F.lit(code))
        return text


CHAT_ML = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, ``text``, ``n_escaped`` (number of escaped turns) and
    ``loss_spans``: the zero-based ``start`` and ``length``, in UTF-8 bytes, of the content of each
    turn whose role is in ``loss_roles``. To bound row and task size, conversations are split into
    parts of ``turns_per_part`` rows regardless of turn numbers. Parts are numbered from 0, and
    concatenating them in order gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, other columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    df = PassthroughColumns(turns, "conv_id", "turn", "role", "text").rows.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    source_turn = F.struct("role", "text")
    order_by = [F.asc_nulls_last("turn"), F.col("role")]
    rendered = rank_within_hot_keys(
        df, "conv_id", [*order_by, F.col("text")], turns_per_part
    ).select(
        "conv_id",
        F.expr(f"place div {turns_per_part:d}").alias("part"),
        "turn",
        "role",
        let(source_turn, lambda turn: _render_round_trip_safe(turn, template)).alias(
            "rendered"
        ),
    )

    text = F.col("rendered.text")
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*order_by, template.parse(text)[0]["text"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum(F.octet_length(text)).over(preceding_window), F.lit(0))
    header_bytes = F.octet_length(F.substring_index(text, "\n", 1)) + 1
    length = F.octet_length(text) - header_bytes - len(template.turn_end.encode()) - 1
    span = F.struct(
        (F.col("offset") + header_bytes).cast("int").alias("start"),
        length.alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", text.alias("text"))))
    spans = F.sort_array(
        F.collect_list(F.when(F.col("role").isin(list(loss_roles)), span))
    )
    return (
        rendered.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["text"], "").alias("text"),
            F.count_if("rendered.escaped").alias("n_escaped"),
            spans.alias("loss_spans"),
        )
    )


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = CHAT_ML
) -> Column:
    """Return the unescaped content of each loss span in a formatted text."""

    def extract_span(data: Column, span: Column) -> Column:
        return template.unescape(
            data.substr(span["start"] + 1, span["length"]).cast("string")
        )

    return let(
        text.cast("binary"),
        lambda data: F.transform(spans, lambda span: extract_span(data, span)),
    )


def digest_chats(formatted: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Audit the output of ``format_chats`` by parsing it and hashing each parsed conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Partial SHA-256 digests can't be
    merged, so unlike formatting, this needs all parts of a conversation in one row. Only multipart
    conversations are shuffled for that.
    """
    continued_ids = formatted.filter("part > 0").select(
        F.col("conv_id").alias("split_id")
    )
    split_ids = materialize(continued_ids.distinct())
    join_condition = F.expr("conv_id <=> split_id")

    def parse_parts(parts: DataFrame) -> DataFrame:
        turn_texts = F.expr(
            r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
        )
        loss_texts = extract_loss_texts(F.col("text"), F.col("loss_spans"), template)
        return parts.withColumn("turns", template.parse(F.col("text"))).select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.length("text").cast("long").alias("formatted_chars"),
            F.array_join(turn_texts, "").alias("said"),
            F.array_join(loss_texts, "").alias("masked"),
        )

    def concat_parts(col_name: str) -> Column:
        ordered = F.sort_array(F.collect_list(F.struct("part", col_name)))
        return F.array_join(ordered[col_name], "").alias(col_name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multipart = parse_parts(
        formatted.join(split_ids, join_condition, "left_semi")
    ).groupBy("conv_id")
    single_part = parse_parts(
        formatted.join(split_ids, join_condition, "left_anti")
    ).drop("part")
    return single_part.union(
        multipart.agg(*sums, concat_parts("said"), concat_parts("masked"))
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render_round_trip_safe(
    turn: Column, template: ChatTemplate, escape_level: int = _NOTHING
) -> Column:
    """Render a turn at the lowest escape level that parses back to exactly the same turn.

    A rendered turn ends with a newline, which no marker contains, so turns that round-trip
    individually also round-trip when concatenated.
    """
    if escape_level > _INITIALS:
        return F.raise_error("a turn does not read back under this chat template")

    def validate_or_retry(text: Column) -> Column:
        accepted = F.struct(
            text.alias("text"), F.lit(escape_level > _NOTHING).alias("escaped")
        )
        fallback = _render_round_trip_safe(turn, template, escape_level + 1)
        return F.when(template.parse(text) == F.array(turn), accepted).otherwise(
            fallback
        )

    return let(template.render(turn, escape_level), validate_or_retry)
