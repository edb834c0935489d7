"""Words of many texts as flat arrays, so rules on word windows run over whole batches.

A batch of texts becomes one byte buffer in which all words follow each other,
separated by one space. A run of words is then a contiguous slice of that
buffer, and its hash can be taken without building a string for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Texts are handled in groups of about this many bytes, which bounds a task's memory.
BATCH_BYTES = 1 << 21
# Words are hashed in slices of about this many bytes, as hashing takes many times the memory of the text.
SLICE_BYTES = 1 << 20

SPACE = 0x20

# What each byte of a UTF-8 text becomes before it is split at spaces.
AS_WRITTEN = bytes(SPACE if 9 <= c <= 13 else c for c in range(256))
LOWER_CASE = AS_WRITTEN.lower()
LETTERS_AND_DIGITS = bytes(c if c >= 128 or chr(c).isalnum() else SPACE for c in range(256)).lower()

# Constants of the public XXH64 hash.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)

# Odd multiplier of the polynomial over word hashes, and its inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """All words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``buffer``; the words of text
    ``i`` are those numbered ``first[i]`` to ``first[i + 1] - 1``.
    """

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes | None], table: bytes = AS_WRITTEN) -> Words:
    """Words between ASCII white space, or between what ``table`` turns into spaces.

    A missing text has no words.
    """
    raw = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]).translate(table), np.uint8)
    space = raw == SPACE
    first = np.searchsorted(
        np.flatnonzero(space[:-1] & ~space[1:]), np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    )
    repeated = space[1:] & space[:-1]
    if repeated.any():
        raw = raw[np.append(~repeated, True)]
        space = raw == SPACE
    edges = np.flatnonzero(space)
    return Words(raw, edges[:-1] + 1, edges[1:], first)


def text_groups(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive texts of about ``most`` bytes together, as UTF-8, with the number of the first.

    A longer text comes alone and whole.
    """
    texts: list[bytes | None] = []
    begin = held = 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        value = text.as_py()
        if texts and held + len(value or b"") > most:
            yield begin, texts
            texts, begin, held = [], i, 0
        texts.append(value)
        held += len(value or b"")
    if texts:
        yield begin, texts


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(buffer: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each slice of the buffer, the same value as ``xxhash64`` gives for the text.

    Slices of equal length are hashed together. Those of 32 bytes and more are rare
    among words and short shingles and go through the xxhash package.
    """
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    length = end - start
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(buffer) + 1,), "<u8", padded.data, strides=(1,)).copy()
    order = np.argsort(np.minimum(length, 32).astype(np.uint8), kind="stable")
    bounds = np.searchsorted(np.minimum(length, 32)[order], np.arange(34))
    for size in range(32):
        own = order[bounds[size] : bounds[size + 1]]
        if not len(own):
            continue
        at = start[own]
        h = np.full(len(own), np.uint64((seed + int(PRIME_5) + size) % (1 << 64)))
        for k in range(size // 8):
            h ^= _rotated(lanes[at + 8 * k] * PRIME_2, 31) * PRIME_1
            h = _rotated(h, 27) * PRIME_1 + PRIME_4
        done = size // 8 * 8
        if size - done >= 4:
            h ^= (lanes[at + done] & np.uint64(0xFFFFFFFF)) * PRIME_1
            h = _rotated(h, 23) * PRIME_2 + PRIME_3
            done += 4
        for k in range(done, size):
            h ^= buffer[at + k] * PRIME_5
            h = _rotated(h, 11) * PRIME_1
        out[own] = mixed(h)
    long = order[bounds[32] :]
    if len(long):
        whole = buffer.data
        digest = xxhash.xxh64_intdigest
        out[long] = np.fromiter(
            (digest(whole[a:b], seed) for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True)),
            np.uint64,
            len(long),
        )
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """The final mixing step of XXH64: every bit of the result depends on every bit of ``h``."""
    h = (h ^ (h >> np.uint64(33))) * PRIME_2
    h = (h ^ (h >> np.uint64(29))) * PRIME_3
    return h ^ (h >> np.uint64(32))


class RunHashes:
    """Hashes of runs of consecutive values (bytes of words, or words' own hashes), from one pass over them."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(self._powers) <= n:
            size = max(1 << 16, 1 << (n + 1).bit_length())
            for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
                factors = np.full(size, np.uint64(base))
                factors[0] = 1
                setattr(RunHashes, name, np.multiply.accumulate(factors))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._powers[:n], out=self._sums[1:])

    def __call__(self, begin: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """The hash of the ``length`` values from each position in ``begin`` on."""
        total = self._sums[begin + length] - self._sums[begin]
        return mixed(total * self._inverses[begin] + np.asarray(length).astype(np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, cheaper than XXH64; equal words have equal hashes.

    Bytes count from 1, so that zero bytes are told apart too; UTF-8 has no byte 255.
    """
    hashes = np.empty(len(words), np.uint64)
    at = 0
    while at < len(words):
        first = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, first + SLICE_BYTES, side="right")))
        own = RunHashes(words.buffer[first : words.end[to - 1]] + np.uint8(1))
        hashes[at:to] = own(words.start[at:to] - first, words.end[at:to] - words.start[at:to])
        at = to
    return hashes
