"""Small synthetic corpora for testing the text operators."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlehouse.session import create_small_df

# Null, empty, whitespace-only, irregularly spaced and non-ASCII texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "  two\twords \r\n",
    "nul\x00byte and\x1cseparator, no break and line\x85end",
    "İstanbul ΟΔΟΣ straße é 日本語 🙂🙂",
    "x" * 5000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the rows spread across three partitions."""
    return create_small_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, all set to "mine"."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*columns, "a.b c")))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(
    seed: object, num_words: int, vocab_size: int = 50_000, stem: str = "w"
) -> str:
    """Generate seeded random text in which every fifth word is a stop word."""
    rng = random.Random(str(seed))
    stop_words = ("the", "of", "and")
    return " ".join(
        f"{stem}{rng.randrange(vocab_size)}" if position % 5 else rng.choice(stop_words)
        for position in range(1, num_words + 1)
    )


def apply_random_edits(
    text: str, num_edits: int, seed: object, edit_types: str = "rid"
) -> str:
    """Apply ``num_edits`` random word replacements (r), insertions (i) or deletions (d)."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        edit_type = rng.choice(edit_types)
        new_words = [f"edit{rng.randrange(10**9)}"]
        words[position : position + (edit_type != "i")] = (
            [] if edit_type == "d" else new_words
        )
    return " ".join(words)


def create_text_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each text table."""
    conn = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        conn.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(name)
    return conn
