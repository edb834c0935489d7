"""Elias-Fano code for ascending numbers: about 2 bits a number beyond the logarithm of their mean distance."""

from __future__ import annotations

import numpy as np

# One count of set bits is kept for so many bytes of the upper part.
COUNTED_BYTES = 64


class EliasFano:
    """Ascending numbers from 0 to ``most``, each found without reading those before it.

    The lower ``low_bits`` bits of the numbers are packed one after another. Of the
    rest, number ``i`` sets bit ``rest + i`` of ``high``. ``counts`` holds the set bits
    before each ``COUNTED_BYTES`` bytes of ``high``, to select the i-th set bit.
    """

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, counts: bytes):
        self.size, self.low_bits, self.low, self.high, self.counts = size, low_bits, low, high, counts

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        numbers = numbers.astype(np.int64)
        low_bits = max(0, (int(numbers[-1]) // n).bit_length() - 1) if n else 0
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(numbers[-1] >> low_bits) + n if n else 0, np.uint8)
        high[(numbers >> low_bits) + np.arange(n)] = 1
        packed = np.packbits(high, bitorder="little")
        ones = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1:COUNTED_BYTES]
        return cls(
            n,
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            packed.tobytes(),
            ones.astype("<u4").tobytes(),
        )

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """The i-th number, from one counted block of the upper part and the bits of one lower part."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        counts = np.frombuffer(self.counts, "<u4")
        block = int(np.searchsorted(counts, i, side="right")) - 1
        begin = block * COUNTED_BYTES
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[begin : begin + COUNTED_BYTES], bitorder="little")
        at = 8 * begin + int(np.flatnonzero(bits)[i - int(counts[block])])
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (at - i << self.low_bits) | (part >> first % 8 & (1 << self.low_bits) - 1)

    def numbers(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")) - np.arange(self.size)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_bits, bitorder="little")
        low = bits.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) | low
