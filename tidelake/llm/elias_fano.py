"""Elias-Fano code of non-decreasing numbers, with constant-time access to any of them.

For n numbers up to u, each number's low log2(u / n) bits are stored as they
are, and the high bits as gaps in unary: about 2 + log2(u / n) bits a number.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

#: One in so many set bits has its position stored, from where a search starts.
SAMPLE = 256
HEADER = "<QQQQ"


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """The code of non-decreasing numbers of at least 0."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<i8"))

    def select(self, start: int, stop: int) -> np.ndarray:
        """Numbers ``start`` up to ``stop`` (not included), reading only their part of the code."""
        start, stop = max(start, 0), min(stop, self.count)
        if start >= stop:
            return np.empty(0, np.int64)
        block = start // SAMPLE
        first_byte = int(self.samples[block]) // 8
        after = -(-stop // SAMPLE)
        last_byte = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.high)
        bits = np.unpackbits(self.high[first_byte:last_byte], bitorder="little")
        bits[: int(self.samples[block]) - 8 * first_byte] = 0
        ones = np.flatnonzero(bits)[start - block * SAMPLE : stop - block * SAMPLE] + 8 * first_byte
        high = ones - np.arange(start, stop)
        if not self.low_bits:
            return high
        first_bit = start * self.low_bits
        low = np.unpackbits(self.low[first_bit // 8 : -(-stop * self.low_bits // 8)], bitorder="little")
        low = low[first_bit % 8 :][: (stop - start) * self.low_bits].reshape(-1, self.low_bits)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def to_bytes(self) -> bytes:
        return struct.pack(HEADER, self.count, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The code at the beginning of ``data``, and what follows it."""
        count, low_bits, low, high = struct.unpack_from(HEADER, data)
        at = np.cumsum([struct.calcsize(HEADER), low, high, 8 * -(-count // SAMPLE)])
        parts = [np.frombuffer(data[a:b], kind) for a, b, kind in zip(at, at[1:], (np.uint8, np.uint8, "<i8"))]
        return cls(count, low_bits, *parts), data[at[-1] :]
