"""Vectorized masked CRC-32C checksums for batches of byte strings.

A CRC is linear: it is the XOR of per-byte contributions that depend on the byte's distance from
the end. Table lookups can therefore process all blocks of all strings without a per-byte loop.
"""

from collections.abc import Sequence

import numpy as np

from candlehouse.llm.arrays import sizes_to_offsets, segment_positions

# The reflected Castagnoli polynomial, and the constant TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BYTES = 64


class Crc32c:
    """Table-driven CRC-32C calculator. The lookup tables take about a millisecond to build."""

    def __init__(self) -> None:
        table = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for _ in range(8):
            table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
        # Entry n advances the register by 2**n zero bytes, with one table per register byte.
        self._skips = [table]
        for _ in range(31):
            self._skips.append(_look_up(self._skips[-1], self._skips[-1]))
        values, distances = np.meshgrid(
            np.arange(256, dtype=np.uint32), np.arange(_BLOCK_BYTES, 0, -1)
        )
        self._in_block = self._advance(values.ravel(), distances.ravel()).reshape(
            _BLOCK_BYTES, 256
        )

    def plain(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the unmasked CRC-32C of each string."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        block_counts = sizes // _BLOCK_BYTES + 1
        # Leading zeros contribute nothing, so left-pad each string to a multiple of the block size.
        padded = b"".join(
            part
            for s in strings
            for part in (bytes(_BLOCK_BYTES - len(s) % _BLOCK_BYTES), s)
        )
        blocks = np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES)
        registers = np.zeros(len(blocks), np.uint32)
        for table, column in zip(self._in_block, blocks.T):
            registers ^= table.take(column)
        registers = self._advance(
            registers, _BLOCK_BYTES * segment_positions(block_counts[::-1])[::-1]
        )
        initial = self._advance(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
        return ~(
            np.bitwise_xor.reduceat(registers, sizes_to_offsets(block_counts)[:-1])
            ^ initial
        )

    def masked(self, strings: Sequence[bytes]) -> list[int]:
        """Return TFRecord-masked checksums, which remain reliable for data with embedded CRCs."""
        crcs = self.plain(strings)
        return (((crcs >> 15) | (crcs << 17)) + _MASK_DELTA).tolist()

    def _advance(self, registers: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Advance each register in place by the number of zero bytes given in ``distances``."""
        for bit in range(int(distances.max(initial=0)).bit_length()):
            indices = np.flatnonzero(distances >> bit & 1)
            registers[indices] = _look_up(self._skips[bit], registers[indices])
        return registers


def _look_up(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    result = np.zeros_like(registers)
    for byte_idx, table in enumerate(tables):
        result ^= table.take(registers >> 8 * byte_idx & 255)
    return result
