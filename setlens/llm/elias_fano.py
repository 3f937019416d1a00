"""Elias-Fano coding of non-decreasing whole numbers, with select.

Each of ``n`` numbers up to ``u`` keeps its ``log2(u / n)`` low bits in a packed
array. The high parts are written in unary: number ``i`` sets bit ``high + i``.
That takes about ``2 + log2(u / n)`` bits a number, and the ``i``-th number is
found by selecting the ``i``-th set bit. The counts of set bits before each
block of 4,096 bits make a select one binary search and one block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK = 512  # bytes
_HEAD = struct.Struct("<QBQQ")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """``width`` bits of each value, lowest first."""
    parts = []
    for at in range(0, len(values), 1 << 16):  # a multiple of 8 values fills whole bytes
        bits = values[at : at + (1 << 16), None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
        parts.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"))
    return np.concatenate(parts) if parts else np.empty(0, np.uint8)


@dataclass(frozen=True)
class EliasFano:
    n: int
    width: int
    low: np.ndarray
    high: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Codes ``values``, whole numbers from 0 in non-decreasing order."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        low = _pack(values & np.uint64((1 << width) - 1), width) if width else np.empty(0, np.uint8)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(ones[-1]) // 8 + 1) if n else 0, np.uint8)
        np.bitwise_or.at(high, ones >> 3, (1 << (ones & 7)).astype(np.uint8))
        return cls._with_counts(n, width, low, high)

    @classmethod
    def _with_counts(cls, n: int, width: int, low: np.ndarray, high: np.ndarray) -> EliasFano:
        counts = np.add.reduceat(np.bitwise_count(high), np.arange(0, len(high), _BLOCK), dtype=np.int64) if len(high) else []
        return cls(n, width, low, high, np.concatenate(([0], np.cumsum(counts))).astype(np.int64))

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, by select."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * _BLOCK : (block + 1) * _BLOCK], bitorder="little")
        place = int(np.flatnonzero(bits)[i - self.before[block]]) + block * _BLOCK * 8
        first = i * self.width
        word = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return (place - i) << self.width | (word >> first % 8 & (1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All numbers at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.width)
        if self.width:
            for at in range(0, self.n, 1 << 16):
                some = self.low[at * self.width // 8 : (at + (1 << 16)) * self.width // 8 + 1]
                count = min(1 << 16, self.n - at) * self.width
                bits = np.unpackbits(some, bitorder="little")[:count].reshape(-1, self.width).astype(np.uint64)
                out[at : at + (1 << 16)] |= (bits << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return out.astype(np.int64)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.width, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The coded numbers at the start of ``data``, and what follows them."""
        n, width, low, high = _HEAD.unpack_from(data)
        at = _HEAD.size
        parts = np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low)
        return cls._with_counts(n, width, *parts), data[at + low + high :]
