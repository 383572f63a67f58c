"""NumPy and Arrow helpers for the work that tasks do on a batch of rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some twenty times the size of their text, so text is taken in small pieces.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into uniform unsigned 64-bit numbers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes start, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive segments of these sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number values in order of first appearance, and flag those first appearances."""
    codes, _ = pd.factorize(values)
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def slices_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into stretches of at most ``limit`` bytes. A larger row is a stretch by itself."""
    offsets = sizes_to_offsets(sizes.astype(np.int64) + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Whole texts, in order, about ``limit`` bytes at a time."""
    return (texts[part] for part in slices_by_size(byte_lengths(texts), limit))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], *texts: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Whole rows, in order, about ``limit`` bytes of the named columns at a time."""
    for batch in batches:
        sizes = sum(byte_lengths(batch[name]) for name in texts)
        yield from (batch[part] for part in slices_by_size(sizes, limit))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or blobs end to end, and their offsets."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut an array at these element offsets into a binary column."""
    ends = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
