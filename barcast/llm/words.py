"""Words of whole texts as 64-bit hashes, computed with array operations on their bytes.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower case. Its hash
is a polynomial in its bytes: a running sum over the batch gives all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
LOW = 1 << 16
SECTION = 1 << 20  # bytes of which 64-bit values are held beside the running sum
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    """``base**i`` and, below it, ``base**(LOW*i)`` modulo 2**64, for i below LOW."""
    found = np.full((2, LOW), base, np.uint64)
    found[1] = pow(base, LOW, 1 << 64)
    found[:, 0] = 1
    return np.cumprod(found, axis=1, dtype=np.uint64)


def power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base**exponents`` modulo 2**64, for exponents below LOW squared."""
    low, high = _powers(base)
    return low[exponents % LOW] * high[exponents // LOW]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a batch of texts.

    ``bytes_`` are the raw bytes of all texts, ``text_ends`` where each text ends in them,
    ``begin`` and ``end`` where each word lies, ``ends`` how many words there are up to the
    end of each text.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes_ = raw[offsets[0]:offsets[-1]]
        self.text_ends = offsets[1:] - offsets[0]
        self.text_begins = offsets[:-1] - offsets[0]
        visible = np.zeros(len(self.bytes_) + 1, bool)
        visible[:-1] = ~_IS_SPACE[self.bytes_]
        edge = np.empty(len(self.bytes_) + 1, bool)  # a word begins here if it is visible
        edge[0] = True
        edge[1:] = ~visible[:-1]
        edge[self.text_begins] = True
        self.begin = np.flatnonzero(visible & edge)
        self.end = np.flatnonzero(visible[:-1] & (edge[1:] | ~visible[1:])) + 1
        self.ends = np.searchsorted(self.begin, self.text_ends)
        self._sums = np.zeros(len(self.bytes_) + 1, np.uint64)
        low, high = _powers(BASE)
        for k in range(0, len(self.bytes_), SECTION):
            lower = _LOWER[self.bytes_[k:k + SECTION]].astype(np.uint64) + np.uint64(1)
            lower *= np.multiply.outer(high[k // LOW:(k + SECTION) // LOW], low).ravel()[:len(lower)]
            lower[0] += self._sums[k]
            np.cumsum(lower, out=self._sums[k + 1:k + 1 + len(lower)])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.begin + longest)
        return mix((self._sums[end] - self._sums[self.begin]) * power(INVERSE, self.begin))


def _sections(texts: pa.Array, most: int) -> Iterator[tuple[int, pa.Array]]:
    """Texts of about ``most`` bytes together, and the number of the first; longer ones in parts cut at a space."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin, first = int(offsets[0]), 0
    while begin < offsets[-1]:
        last = int(np.searchsorted(offsets, begin + most, "right")) - 1  # whole texts up to here
        end = int(offsets[last])
        if last <= first:
            last, limit = first + 1, int(offsets[first + 1])
            end = begin + most
            while end < limit and not _IS_SPACE[raw[end]]:
                end += 1
            end = min(end, limit)
        cut = np.clip(offsets[first:last + 1], begin, end)
        yield first, pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(cut.tobytes()), data)
        begin, first = end, last if end == offsets[last] else last - 1


def word_hashes(texts: pa.Array, batch_bytes: int = 2 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    for first, part in _sections(texts, batch_bytes) if len(texts) else ():
        words = Words(part)
        hashes.append(words.hashes())
        counts[first:first + len(part)] += words.counts
    return np.concatenate(hashes), counts
