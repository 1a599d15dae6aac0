"""Words and word-sequence hashes of many texts at once, for Arrow batches.

A word is a maximal run of characters other than space and the five ASCII
controls from tab to carriage return.  All functions work on the joined UTF-8
bytes of a batch, so their cost is a few passes of array arithmetic however
many texts or words the batch holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_WORD_BASE = 0x9E3779B97F4A7C15
#: Bases of two independent sequence hashes.
SEQUENCE_BASES = (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def _sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Per range, the polynomial in ``base`` whose coefficients are the range's
    values: equal ranges give equal sums wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    inverse = pow(base, -1, 1 << 64)
    return (total[ends] - total[starts]) * _powers_of(inverse, len(values) + 1)[starts]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """Words of a batch of texts, in order."""

    data: np.ndarray     #: UTF-8 bytes of all texts
    start: np.ndarray    #: first byte of each word
    end: np.ndarray      #: byte after each word
    first: np.ndarray    #: per text, index of its first word; one more entry at the end

    @property
    def text(self) -> np.ndarray:
        """Per word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return scramble(_sums_between(self.data.astype(U64) + U64(1), self.start, self.end, _WORD_BASE))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes of the texts and the offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` lower-cases A-Z first."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True          # a word ends where its text ends
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def sequence_hashes(words: Words, hashes: np.ndarray, size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of one text.

    Returns the index of each run's first word and the run's hash.
    """
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    text = words.text
    at = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
    return at, scramble(_sums_between(hashes, at, at + size, base))
