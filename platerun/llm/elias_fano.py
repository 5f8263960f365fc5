"""Elias-Fano coding of a non-decreasing sequence, with constant-time access (Vigna, 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each are stored verbatim. The high
bits are unary coded: value ``i`` sets bit ``high + i``. This adds at most two bits per value to
the low part, and reading value ``i`` requires a select query for the ``i``-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# The select index stores the position of every Nth set bit, at a cost of 1/8 bit per value.
SELECT_STEP = 256

# Header fields: value count, low-part width in bits, and high-part size in bytes.
_HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of unsigned 64-bit integers, in little-endian bit order."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease.")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low = (values[:, None] >> np.arange(low_width, dtype=np.uint64) & 1).astype(
            np.uint8
        )
        set_bits = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(set_bits[-1] + 1 if count else 0, np.uint8)
        high[set_bits] = 1
        low, high = (
            np.packbits(bits, axis=None, bitorder="little") for bits in (low, high)
        )
        return cls(count, low_width, low, high, set_bits[::SELECT_STEP].astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low_bytes = (count * low_width + 7) // 8
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return b"".join([header, self.low, self.high, self.samples])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, scanning only the bits between two select samples."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        bit_offset = index * self.low_width
        low = int.from_bytes(self.low[bit_offset // 8 : bit_offset // 8 + 9], "little")
        low = low >> bit_offset % 8 & (1 << self.low_width) - 1
        return self._select(index) - index << self.low_width | low

    def decode(self) -> np.ndarray:
        """Decode the entire sequence."""
        set_bits = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(
            self.low, count=self.count * self.low_width, bitorder="little"
        )
        weights = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        low = bits.reshape(self.count, self.low_width) @ weights
        return (set_bits - np.arange(self.count)).astype(
            np.uint64
        ) << self.low_width | low

    def _select(self, index: int) -> int:
        block, rank_in_block = divmod(index, SELECT_STEP)
        start = int(self.samples[block])
        end = (
            int(self.samples[block + 1]) // 8 + 1
            if block + 1 < len(self.samples)
            else None
        )
        bits = np.unpackbits(self.high[start // 8 : end], bitorder="little")[
            start % 8 :
        ]
        return start + int(np.flatnonzero(bits)[rank_in_block])
