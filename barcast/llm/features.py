"""Sparse features of whole texts: hashed words, word beginnings and structure statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barcast.llm.words import Words

STEPS = 24  # steps of every structure statistic
STATISTICS = 14
RESERVED = STATISTICS * STEPS  # the first feature numbers belong to the statistics

_KIND = np.zeros(256, np.int64)  # 0 other, 1 letter, 2 capital, 3 digit, 4 sign, 5 line end
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = 4
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[10] = 3, 2, 1, 1, 5


@dataclass
class Sparse:
    """Rows of (feature, value) pairs; row ``i`` ends before ``ends[i]``."""

    ends: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @property
    def begins(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def take(self, rows: np.ndarray) -> Sparse:
        size = (self.ends - self.begins)[rows]
        ends = np.cumsum(size)
        at = np.repeat(self.begins[rows] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        return Sparse(ends, self.index[at], self.value[at])


def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different hash of each owner, cut to 40 bits, with how often the owner has it.

    Owners count from 0 within a batch, so both fit one number, and one sort is enough.
    """
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    keys_ = keys[at]
    return keys_ & np.uint64((1 << 40) - 1), (keys_ >> np.uint64(40)).astype(np.int64), np.diff(at, append=len(keys))


def _steps(words: Words, hashes: np.ndarray, owner: np.ndarray, metadata: np.ndarray | None) -> np.ndarray:
    """The step every text takes on each structure statistic."""
    n, count = len(words.counts), words.counts
    size = np.maximum(words.text_ends - words.text_begins, 1)
    text_of = np.repeat(np.arange(n), words.text_ends - words.text_begins)
    kinds = np.bincount(text_of * 6 + _KIND[words.bytes_], minlength=6 * n).reshape(n, 6)
    per_word = np.maximum(count, 1)
    _, owned, often = distinct(hashes, owner)
    most = np.zeros(n)
    np.maximum.at(most, owned, often)
    length = words.end - words.begin
    last = _KIND[words.bytes_[words.end - 1]] if len(words.end) else np.zeros(0, np.int64)
    repeats = np.zeros(len(hashes))
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    total = lambda x: np.bincount(owner, x, minlength=n)
    shares = [kinds[:, 1] / size, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size,
              np.minimum(kinds[:, 5] / per_word, 1), np.bincount(owned, minlength=n) / per_word, most / per_word,
              total(repeats) / per_word, total(last == 4) / per_word, total(length == 1) / per_word,
              np.minimum(total(length) / per_word / 32, 1)]
    sizes = [np.log2(1 + size), np.log2(1 + count)]
    if metadata is not None:
        sizes.append(np.where(np.isfinite(metadata), np.log2(2 + np.maximum(np.nan_to_num(metadata), 0)), 0))
    # Square roots give small shares, where most texts lie, finer steps.
    steps = [np.sqrt(s) * (STEPS - 1) for s in shares] + sizes
    return np.minimum(np.stack(steps, 1).astype(np.int64), STEPS - 1)


def extract(texts: pa.Array, bits: int = 16, beginnings: tuple[int, ...] = (),
            metadata: np.ndarray | None = None, unit: bool = True) -> Sparse:
    """Features of every text.

    Words, and their first bytes where ``beginnings`` names lengths, are hashed to
    ``2**bits`` numbers. Those of one text have length 1 together if ``unit``, else each
    counts the same in any text. Each structure statistic
    adds one feature of value 1/4, and ``metadata`` is a size given with the text.
    """
    words = Words(texts)
    n = len(words.counts)
    owner = np.repeat(np.arange(n), words.counts)
    hashes = words.hashes()
    every = [hashes] + [words.hashes(k) ^ np.uint64(k) for k in beginnings]
    found, text, often = distinct(np.concatenate(every), np.tile(owner, len(every)))
    index = RESERVED + (found % np.uint64((1 << bits) - RESERVED)).astype(np.int64)
    value = np.log2(1.0 + often)
    value *= 0.25 if not unit else 1 / np.sqrt(np.maximum(np.bincount(text, value * value, minlength=n), 1e-9))[text]
    steps = _steps(words, hashes, owner, metadata)
    k = steps.shape[1]
    index = np.concatenate([index, (steps + np.arange(k) * STEPS).reshape(-1)])
    value = np.concatenate([value, np.full(n * k, 0.25)])
    text = np.concatenate([text, np.repeat(np.arange(n), k)])
    order = np.argsort(text.astype(np.int32), kind="stable")
    return Sparse(np.cumsum(np.bincount(text, minlength=n)), index[order].astype(np.int32), value[order].astype(np.float32))
