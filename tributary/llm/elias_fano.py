"""Elias-Fano encoding of a non-decreasing sequence, with random access through select."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

HEADER_FORMAT = "<qIIB"
BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """Stores ``count`` integers spanning a range ``u`` in about ``2 + log2(u / count)`` bits each.

    After subtracting ``base``, the lowest ``low_bits`` bits of each value are packed into ``lows``.
    The value at index ``i`` with high part ``h`` sets bit ``h + i`` of ``highs``, so locating the
    i-th set bit recovers ``h``. ``ranks`` holds the number of set bits before each 512-bit block of
    ``highs``, so a select only needs to scan one block.
    """

    base: int
    count: int
    low_bits: int
    ranks: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode signed 64-bit integers sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano needs values in ascending order")
        count = len(values)
        base = int(values[0]) if count else 0
        value_range = int(values[-1]) - base if count else 0
        low_bits = max(0, (value_range // max(count, 1)).bit_length() - 1)
        relative = (values - base).view(np.uint64)

        num_blocks = ((value_range >> low_bits) + count) // (8 * BLOCK_BYTES) + 1
        unary = np.zeros(num_blocks * 8 * BLOCK_BYTES, bool)
        unary[(relative >> low_bits).astype(np.int64) + np.arange(count)] = True
        highs = np.packbits(unary, bitorder="little").reshape(num_blocks, BLOCK_BYTES)
        popcounts = np.bitwise_count(highs).sum(axis=1)
        value_bytes = relative.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            base, count, low_bits, ranks, highs, np.packbits(lows, bitorder="little")
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        high = (self._set_bit(indices) - indices).astype(np.uint64)
        shifts = np.arange(self.low_bits)
        bit_idx = indices[:, None] * self.low_bits + shifts
        low = (
            ((self.lows[bit_idx >> 3] >> (bit_idx & 7) & 1) << shifts)
            .sum(axis=1)
            .astype(np.uint64)
        )
        return (high << self.low_bits | low).view(np.int64) + self.base

    def _set_bit(self, indices: np.ndarray) -> np.ndarray:
        """Locate the i-th set bit of ``highs`` for each index, searching by block, byte, then bit."""
        rows = np.arange(len(indices))
        block = np.searchsorted(self.ranks, indices, "right") - 1
        remaining = (indices - self.ranks[block])[:, None]
        popcounts = np.bitwise_count(self.highs[block])
        prefix_sums = np.cumsum(popcounts, axis=1, dtype=np.int16)
        byte = (prefix_sums <= remaining).sum(axis=1)
        remaining -= (prefix_sums - popcounts)[rows, byte, None]
        bits = np.unpackbits(self.highs[block, byte, None], axis=1, bitorder="little")
        bit = (np.cumsum(bits, axis=1, dtype=np.int16) <= remaining).sum(axis=1)
        return (block * BLOCK_BYTES + byte) * 8 + bit

    def to_bytes(self) -> bytes:
        header = struct.pack(
            HEADER_FORMAT, self.base, self.count, len(self.ranks), self.low_bits
        )
        return (
            header + self.ranks.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        base, count, num_blocks, low_bits = struct.unpack_from(HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        ranks, highs, lows = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BYTES) * num_blocks]
        )
        if len(lows) != (count * low_bits + 7) // 8:
            raise ValueError(
                "The Elias-Fano sequence is cut short or has bytes after its end"
            )
        return cls(
            base,
            count,
            low_bits,
            ranks.view("<u4"),
            highs.reshape(-1, BLOCK_BYTES),
            lows,
        )
