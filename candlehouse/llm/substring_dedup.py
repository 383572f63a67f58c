"""Deduplicate substrings across a corpus by iteratively doubling the window length.

A window can be a duplicate only if both its halves are. Short windows are checked first, and only
duplicates are extended to twice their length, until no candidates remain or the full length is
reached. Longer duplicates need no extra level because duplicate full-length windows cover them.

Texts are shuffled once, into blocks of a few megabytes. At each level, a block sends lookup
requests for its distinct candidate windows to hash buckets, which respond with one flag per key in
request order. Word positions are never shuffled, and a window takes one bucket entry per block
however often it occurs. Requests and responses are packed into one row per block and bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlehouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    factorize,
    sizes_to_offsets,
)
from candlehouse.llm.crowds import rank_within_hot_keys
from candlehouse.llm.frames import PassthroughColumns, text_or_empty, compute_num_splits
from candlehouse.llm.words import Words

_LOOKUP_REQUEST_SCHEMA = "block long, bucket long, keys binary, owners binary"
_LOOKUP_RESPONSE_SCHEMA = "block long, bucket long, flags binary"
_DEDUP_STATS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_BLOCKS_PER_BUCKET = 3
_ROW_BYTES = 64


@dataclass(frozen=True)
class _WindowLevel:
    """Settings for one window length.

    Intermediate levels use 32-bit keys because a false positive there only costs extra work.
    """

    length: int
    buckets: int
    is_last: bool

    @property
    def key_type(self) -> type:
        return np.uint64 if self.is_last else np.uint32


def dedup_substrings(
    docs: DataFrame, window: int = 20, *, doublings: int = 2, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Duplicates are detected on the
    original input. Words are compared exactly, ignoring the whitespace between them.
    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive).
    A task holds about ``block_bytes`` of text at a time, plus any longer document.

    Null and empty texts have no words and are unchanged. Rows with the same ID are ordered by
    text hash, so a duplicate row counts as a later occurrence. Rows with a null ID are unchanged
    and never cause removals. Rows with duplicate or null IDs are distributed across all blocks to
    avoid skew. Empty input produces empty output.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings not negative")
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    total_bytes = passthrough.rows.agg(
        F.sum(F.octet_length(text_or_empty("text")) + _ROW_BYTES)
    ).first()[0]
    num_buckets = compute_num_splits(
        spark, total_bytes, _BLOCKS_PER_BUCKET * block_bytes
    )
    blocks = assign_blocks(
        passthrough.rows, compute_num_splits(spark, total_bytes, block_bytes)
    ).groupBy("block")

    lengths = sorted(
        {math.ceil(window / 2**halvings) for halvings in range(doublings + 1)}
    )
    levels = [_WindowLevel(length, num_buckets, length == window) for length in lengths]
    responses = _flag_duplicate_keys(
        _build_initial_requests(blocks, levels[0]), levels[0]
    )
    for prev_level, level in zip(levels, levels[1:]):
        responses = _flag_duplicate_keys(
            _build_candidate_requests(blocks, responses, prev_level, level), level
        )

    schema = StructType(
        [
            *passthrough.rows.schema.toNullable(),
            *StructType.fromDDL(_DEDUP_STATS_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def dedup_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        return block.without(block.repeats(block_responses, levels[-1]), window).cast(
            arrow_schema
        )

    result = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        dedup_block, schema
    )
    return passthrough.restore(result, "n_words", "n_removed", "removed_spans")


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``place`` (the row's rank within its ``doc_id``) and ``block`` (its hash partition)."""
    ranked = rank_within_hot_keys(docs, "doc_id", [F.xxhash64("text")], most=1)
    return ranked.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "place"), F.lit(num_blocks))
    )


def _build_initial_requests(blocks: GroupedData, level: _WindowLevel) -> DataFrame:
    def build_requests(rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        return block.questions(block.room >= level.length, level)

    return blocks.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)


def _build_candidate_requests(
    blocks: GroupedData,
    responses: DataFrame,
    prev_level: _WindowLevel,
    level: _WindowLevel,
) -> DataFrame:
    def build_requests(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        first_half = block.repeats(block_responses, prev_level)
        second_half = np.roll(first_half, prev_level.length - level.length)
        return block.questions(
            first_half & second_half & (block.room >= level.length), level
        )

    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        build_requests, _LOOKUP_REQUEST_SCHEMA
    )


def _flag_duplicate_keys(requests: DataFrame, level: _WindowLevel) -> DataFrame:
    """Flag keys that also occur in another block. At the last level, only earlier rows count."""

    def build_responses(bucket_requests: pa.Table) -> pa.Table:
        routing = bucket_requests.select(["block", "bucket"])
        if bucket_requests["bucket"][0].as_py() < 0:
            return routing.append_column("flags", bucket_requests["keys"])
        data, offsets = flatten_bytes(bucket_requests["keys"])
        keys = data.view(level.key_type)
        codes, is_first = factorize(keys)
        if level.is_last:
            doc_ids, ranks = (
                flatten_bytes(bucket_requests["owners"])[0]
                .view(np.int64)
                .reshape(-1, 2)
                .T
            )
            ranks = np.where(
                _exceeds_group_min(doc_ids, codes, is_first),
                np.iinfo(np.int64).max,
                ranks,
            )
            flags = _exceeds_group_min(ranks, codes, is_first)
        else:
            flags = (np.bincount(codes) > 1)[codes]
        return routing.append_column(
            "flags", to_binary_array(flags, offsets // keys.itemsize)
        )

    return requests.groupBy("bucket").applyInArrow(
        build_responses, _LOOKUP_RESPONSE_SCHEMA
    )


def _exceeds_group_min(
    values: np.ndarray, codes: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return a mask of values greater than their group's minimum, grouping by ``codes``."""
    group_min = values[is_first]
    np.minimum.at(group_min, codes, values)
    return values > group_min[codes]


class _CandidateWindows:
    """A block's candidate windows and the request order of their distinct keys."""

    def __init__(
        self, words: Words, candidates: np.ndarray, level: _WindowLevel
    ) -> None:
        self.starts = np.flatnonzero(candidates)
        hashes = words.window_hashes(self.starts, level.length)
        self.codes, self.is_first = factorize(hashes)
        self.keys = hashes[self.is_first].astype(level.key_type)
        # Bucket by a second hash so the key collision rate does not grow with corpus size.
        buckets = (
            words.window_hashes(self.starts[self.is_first], level.length, 1)
            % level.buckets
        )
        self.buckets = buckets.astype(np.min_scalar_type(level.buckets))
        self.order = np.argsort(self.buckets, kind="stable")


class _DocumentBlock:
    """A block of documents sorted in corpus order, so rebuilding it is deterministic."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["block"][0].as_py()
        rows = rows.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        self.places = rows["place"].to_numpy()
        self.rows = rows.drop_columns(["place", "block"])
        self.words = Words(self.rows["text"])
        has_id = self.rows["doc_id"].is_valid().to_numpy()
        self.room = self.words.room() * np.repeat(has_id, self.words.counts)

    def questions(self, candidates: np.ndarray, level: _WindowLevel) -> pa.Table:
        """Build lookup requests, with one row of packed keys per bucket.

        An extra row with a negative bucket holds the candidate bitmap and is echoed back unchanged.
        """
        windows = _CandidateWindows(self.words, candidates, level)
        buckets = windows.buckets[windows.order].astype(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        owners = pa.nulls(len(offsets) - 1, pa.binary())
        if level.is_last:
            doc_ids = self.rows["doc_id"].fill_null(0).to_numpy().astype(np.int64)
            first_starts = windows.starts[windows.is_first][windows.order]
            row_keys = np.column_stack([doc_ids, self.places])[
                self.words.texts()[first_starts]
            ]
            owners = to_binary_array(row_keys.ravel(), 2 * offsets)
        bitmap = pa.array([np.packbits(candidates).tobytes()])
        return pa.table(
            {
                "block": np.full(len(offsets), self.number),
                "bucket": np.append(-1 - self.number, buckets[offsets[:-1]]),
                "keys": pa.concat_arrays(
                    [bitmap, to_binary_array(windows.keys[windows.order], offsets)]
                ),
                "owners": pa.concat_arrays([pa.nulls(1, pa.binary()), owners]),
            }
        )

    def repeats(self, responses: pa.Table, level: _WindowLevel) -> np.ndarray:
        """Return a mask of duplicate window starts. The last level excludes first occurrences."""
        data, offsets = flatten_bytes(responses.sort_by("bucket")["flags"])
        bitmap, flags = np.split(data, offsets[1:2])
        windows = _CandidateWindows(self.words, np.unpackbits(bitmap).view(bool), level)
        cross_block_dups = np.empty(len(flags), bool)
        cross_block_dups[windows.order] = flags
        local_dups = (
            ~windows.is_first
            if level.is_last
            else np.bincount(windows.codes)[windows.codes] > 1
        )
        is_duplicate = np.zeros(len(self.words), bool)
        is_duplicate[windows.starts] = local_dups | cross_block_dups[windows.codes]
        return is_duplicate

    def without(self, is_duplicate: np.ndarray, window: int) -> pa.Table:
        """Remove the flagged windows and their trailing whitespace, and add removal statistics."""
        words = self.words
        starts = np.flatnonzero(is_duplicate)
        row_indices = words.texts()[starts]
        is_new_span = (np.diff(row_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > window
        )
        span_starts = starts[is_new_span]
        span_ends = starts[np.roll(is_new_span, -1)] + window
        row_indices = row_indices[is_new_span]

        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends],
            words.offsets[row_indices + 1],
        )
        sizes = np.diff(
            np.ravel([byte_starts, byte_ends], "F"), prepend=0, append=len(words.data)
        )
        keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        span_offsets = np.searchsorted(row_indices, np.arange(len(words.bounds)))
        offsets = (
            words.offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        original = self.rows["text"]
        deduped = to_binary_array(words.data[keep_mask], offsets).cast(original.type)
        deduped = pc.if_else(original.is_valid(), deduped, original)

        doc_starts = words.bounds[row_indices]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return (
            self.rows.set_column(self.rows.column_names.index("text"), "text", deduped)
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "n_removed",
                pa.array(
                    np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets])
                ),
            )
            .append_column(
                "removed_spans", pa.ListArray.from_arrays(span_offsets, spans)
            )
        )
