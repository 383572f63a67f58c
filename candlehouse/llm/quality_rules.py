"""Evaluate threshold-based document quality rules in a single projection without UDFs.

Words are delimited by ASCII whitespace. There is no shuffle, so key skew is not a concern.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.frames import (
    WHITE_SPACE,
    PassthroughColumns,
    let,
    text_or_empty,
    with_struct_fields,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is it that for was on are as with be by at this from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring ``least <= count / per <= most``, checked exactly by cross-multiplication.

    ``count`` and ``per`` name metrics from ``measure``; without ``per``, the bounds apply to the raw
    count. Failing a ``base`` rule marks a document as unusable rather than just low quality.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    base: bool = False

    def fails(self, counts: Column) -> Column:
        """Return whether a document with these counts violates the rule."""

        def excess_over(bound: float) -> Column:
            numerator, denominator = Fraction(str(bound)).as_integer_ratio()
            total = counts[self.per] if self.per else 1
            return counts[self.count] * denominator - total * numerator

        too_low = F.lit(False) if self.least is None else excess_over(self.least) < 0
        too_high = F.lit(False) if self.most is None else excess_over(self.most) > 0
        return too_low | too_high


QUALITY_RULES = (
    QualityRule("too_short", "n_words", least=50, base=True),
    QualityRule(
        "repeated_phrases", "n_repeat_words", per="n_words", most=0.5, base=True
    ),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("shouting", "n_capital_runs", per="n_words", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics from ``measure``, plus ``failed_rules``, ``base_failed`` and ``kept``.

    Each row is evaluated only on its full ``text``, so duplicate rows get the same result and
    nulls in other columns have no effect. Null or empty text has all-zero counts and fails
    ``too_short``. Empty input produces empty output.
    """
    return with_struct_fields(docs, _build_quality_struct(rules, stop_words), "text")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        passthrough.rows.filter(_build_quality_struct(rules, stop_words)["kept"])
    )


def measure(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    """Compute the metrics available to rules from a text, its words and its non-blank lines."""
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }


def _build_quality_struct(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Build a struct of metrics and rule results, tokenizing the text only once."""
    text = normalized = text_or_empty("text")
    for control_char in WHITE_SPACE.strip(" "):
        normalized = F.replace(normalized, F.lit(control_char), F.lit(" "))
    tokenized = F.struct(
        F.array_remove(F.split(normalized, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: _strip_whitespace(line) != "").alias(
            "lines"
        ),
    )

    def evaluate_rules(counts: Column, metric_names: Collection[str]) -> Column:
        failed_rules = F.array(
            *(F.when(rule.fails(counts), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(failed_rules.cast("array<string>"))
        base_failures = F.array(
            F.lit(False), *(rule.fails(counts) for rule in rules if rule.base)
        )
        return F.struct(
            *(counts[name].alias(name) for name in metric_names),
            failed_rules.alias("failed_rules"),
            F.array_max(base_failures).alias("base_failed"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    def assess_text(parts: Column) -> Column:
        counts = measure(text, parts["words"], parts["lines"], stop_words)
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return let(
            F.struct(*fields),
            lambda counts_struct: evaluate_rules(counts_struct, counts),
        )

    return let(tokenized, assess_text)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting the trigrams' 64-bit hashes makes duplicates adjacent, so the cost is O(n log n) for
    n words, however repetitive the text is.
    """
    n_ngrams = F.size(words) - (_REPEAT_WINDOW - 1)
    shifted = (F.slice(words, offset + 1, n_ngrams) for offset in range(_REPEAT_WINDOW))
    hashes = F.transform(F.arrays_zip(*shifted), lambda ngram: F.xxhash64(ngram))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(
            F.size(F.array_distinct(ngram_hashes)) < n_ngrams,
            let(starts, count_covered_words),
        ).otherwise(0)

    return F.when(n_ngrams > 1, let(hashes, count_from_hashes)).otherwise(0)


def _strip_whitespace(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def _is_bullet(line: Column) -> Column:
    return F.substring(_strip_whitespace(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return _strip_whitespace(line).endswith("...") | _strip_whitespace(line).endswith(
        "…"
    )
