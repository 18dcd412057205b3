"""CRC-32 of many spans of a byte array at once.

CRC-32 is linear: each byte adds a fixed value that depends only on the byte
and on its distance from the span's end. These values come from a table and are
combined by exclusive or; the length adds a constant. Spans longer than the
table are cut into blocks whose values are moved to their distance and combined.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 128  # bytes that the table covers
BLOCKS_AT_ONCE = 1 << 14


class SpanChecksums:
    """Tables for CRC-32; made once by each task."""

    def __init__(self) -> None:
        single = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
        rows = [single ^ single[0]]
        while len(rows) < BLOCK:
            rows.append((rows[-1] >> np.uint32(8)) ^ rows[0][rows[-1] & np.uint32(255)])
        self.by_distance = np.concatenate(rows)  # 256 values for each distance from the end
        self.of_length = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
        # How four bytes of a block's value change if another block follows.
        self.move = np.stack([rows[BLOCK - 1 - byte] for byte in range(4)])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The checksums of the byte strings between starts and ends, none of them empty."""
        lengths = ends - starts
        blocks = -(-lengths // BLOCK)
        firsts = np.cumsum(blocks) - blocks
        behind = np.repeat(firsts + blocks, blocks) - 1 - np.arange(blocks.sum())  # blocks that follow in the span
        block_ends = np.repeat(ends, blocks) - behind * BLOCK
        values = self._blocks(data, np.maximum(np.repeat(starts, blocks), block_ends - BLOCK), block_ends)
        if len(values) == len(starts):
            return values ^ self.of_length[lengths]
        constants = self.of_length[np.minimum(lengths, BLOCK)]
        for length in np.unique(lengths[lengths > BLOCK]):
            constants[lengths == length] = zlib.crc32(bytes(int(length)))
        return np.bitwise_xor.reduceat(self._moved(values, behind), firsts) ^ constants

    def _blocks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = np.zeros(len(starts), np.uint32)
        for first in range(0, len(starts), BLOCKS_AT_ONCE):
            part = slice(first, first + BLOCKS_AT_ONCE)
            sizes = ends[part] - starts[part]
            offsets = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(starts[part] - offsets, sizes)
            distances = np.repeat(ends[part] - 1, sizes) - at
            values[part] = np.bitwise_xor.reduceat(self.by_distance[distances * 256 + data[at]], offsets)
        return values

    def _moved(self, values: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Each block's value after the blocks that follow it, doubling the step from one binary digit to the next."""
        def step(move: np.ndarray, value: np.ndarray) -> np.ndarray:
            return np.bitwise_xor.reduce([move[byte][(value >> np.uint32(8 * byte)) & np.uint32(255)] for byte in range(4)])

        move = self.move
        for digit in range(int(behind.max()).bit_length()):
            chosen = (behind >> digit) & 1 == 1
            values[chosen] = step(move, values[chosen])
            move = step(move, move)
        return values
