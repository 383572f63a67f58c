"""Extract the main text of web pages with a recurrent block labeller.

Pages are parsed and labelled within their partitions, without a shuffle. The model size is fixed.
"""

from collections.abc import Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.arrays import iter_text_chunks
from candlehouse.llm.block_features import block_features
from candlehouse.llm.block_labeller import BlockLabeller
from candlehouse.llm.frames import PassthroughColumns, broadcast, text_or_empty
from candlehouse.llm.html_blocks import extract_leaf_blocks
from candlehouse.llm.page_layouts import generate_synthetic_pages

_PAGES_PER_BATCH = 32
_NUM_SYNTHETIC_PAGES = 3000


def extract_main_text(
    pages_df: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Add the main content of the full ``html`` page as ``text``, and its length as ``n_chars``.

    Blocks are joined with single newlines in document order. Within each block, entities are
    decoded and whitespace is collapsed. A ``<br>`` ends a block. The article headline is included.

    Null or empty HTML and pages without an article produce an empty string. Rows are processed
    independently, so duplicate rows get the same text and nulls elsewhere have no effect. Malformed
    markup is parsed leniently in linear time. Empty input returns an empty DataFrame.
    """
    labeller_bc = broadcast(pages_df.sparkSession, labeller or default_labeller())

    def extract(htmls: pa.Array) -> pa.Array:
        chunks = (
            main_texts(chunk.to_pylist(), labeller_bc.value)
            for chunk in iter_text_chunks(htmls)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in chunks])

    passthrough = PassthroughColumns(pages_df, "html")
    result_df = passthrough.rows.withColumn(
        "text", F.arrow_udf(extract, "string")(text_or_empty("html"))
    )
    result_df = result_df.withColumn("n_chars", F.length("text").cast("long"))
    return passthrough.restore(result_df, "text", "n_chars")


def main_texts(htmls: Sequence[str], labeller: BlockLabeller) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    scores = iter(labeller.scores(block_features(pages)).tolist())
    return [
        "\n".join(block.text for block in page if next(scores) > 0) for page in pages
    ]


def fit_labeller(
    labelled_df: DataFrame, *, most_pages: int = 3000, epochs: int = 6
) -> BlockLabeller:
    """Train a labeller on pairs of ``html`` and expected main ``text`` (one block per line).

    Samples at most ``most_pages`` pages by HTML hash. Rows with either column null are ignored.
    """
    examples_df = (
        PassthroughColumns(labelled_df, "html", "text")
        .rows.select("html", "text")
        .dropna()
    )
    return _train(
        examples_df.orderBy(F.xxhash64("html"), "text").limit(most_pages).collect(),
        epochs,
    )


@cache
def default_labeller() -> BlockLabeller:
    """Return a labeller for common page layouts, trained on synthetic pages in a few seconds."""
    return _train(generate_synthetic_pages(_NUM_SYNTHETIC_PAGES), epochs=4)


def _train(examples: Sequence[tuple[str, str]], epochs: int) -> BlockLabeller:
    batches = []
    for batch in batched(examples, _PAGES_PER_BATCH):
        pages = [extract_leaf_blocks(html) for html, _ in batch]
        targets = (set(text.split("\n")) for _, text in batch)
        if labels := [
            block.text in lines for page, lines in zip(pages, targets) for block in page
        ]:
            batches.append((block_features(pages), np.array(labels, np.float32)))
    if not batches:
        raise ValueError("there is no labelled page with any text")
    labeller = BlockLabeller()
    labeller.fit(batches, epochs)
    return labeller
