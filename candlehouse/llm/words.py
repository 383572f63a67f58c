"""Vectorized word tokenization and n-gram hashing, using byte offsets and 64-bit hashes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from candlehouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    segment_positions,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII alphanumeric or part of a non-ASCII character."""
    return (data > 127) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and contains the words from ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> None:
        self.data, self.offsets = flatten_bytes(texts)
        word_mask = is_word_byte(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(word_mask > continues_word[:-1])
        self.ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_ranges(self.data, self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def window_hashes(
        self, starts: np.ndarray, length: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each start. Each seed gives independent hashes.

        Uses a polynomial rolling hash over the word hashes, so prefix sums support any length.
        """
        base = int(mix64(np.array([seed]))[0]) & ~7 | 5
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        inverse_powers = powers[::-1][starts] * np.uint64(
            pow(base, -len(self), 1 << 64)
        )
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers
        )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)

    long_idx = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_idx] - 1) // 8
    idx = np.repeat(long_idx, extra_chunk_counts)
    offsets = 8 * (segment_positions(extra_chunk_counts) + 1)
    chunks = (
        u64_view[starts[idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[idx] - offsets, 8)]
    )
    chunks = mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_idx] += np.add.reduceat(
        chunks, sizes_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes)
