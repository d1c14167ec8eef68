"""Adaptive range coder for arrays of token ids.

Three models predict each id: the id that last followed the two ids before (order 2), the
id that last followed the one before (order 1), and how often every id has occurred
(order 0). Their predictions are mixed into one distribution, with the trust in each
context model learned from how often it has been right, and the range coder spends on an
id as many bits as that distribution asks for.

A block holds up to ``BLOCK`` ids. It starts from empty models, so any block can be read
alone, and ends with a crc32. Within a block the ids are laid out in lanes that advance
together and share the models, so that each step is a handful of array operations. All
arithmetic is on integers, which makes encoder and decoder agree on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1 << 20
MOST_LANES = 4096
HEADER = struct.Struct("<4sIII")  # mark, ids, lanes, ids in the alphabet
MARK = b"TID2"
TOTAL = 1 << 30  # the whole of a distribution
SLOTS = 1 << 18  # remembered order-2 contexts
TRUST = 8  # levels of trust in a context's prediction
WORD = np.uint64(16)
LOW_RANGE = np.uint64(1 << 48)


# What one step tells about both context models, as a number: their levels of trust and
# whether they were right. From it follow, for orders 1 and 2, whether a wrong guess is kept
# and what to add to the entry.
_OUTCOMES = np.arange(4 * TRUST * TRUST)
_LEVELS = _OUTCOMES // 4 % TRUST, _OUTCOMES // 4 // TRUST
_RIGHT = _OUTCOMES % 2 == 1, _OUTCOMES // 2 % 2 == 1
_KEPT = [~r & (level > 1) for r, level in zip(_RIGHT, _LEVELS)]
_ADDED = [np.where(r, np.minimum(level + 1, TRUST - 1), np.where(level > 1, level // 2 - level, 0)) for r, level in zip(_RIGHT, _LEVELS)]


class Mixer:
    """The three models of one block, as encoder and decoder both keep them.

    A context's entry is its guessed id times ``TRUST`` plus the level of trust in it.
    """

    def __init__(self, alphabet: int, lanes: int):
        self.count = np.ones(alphabet, np.int64)
        self.outcomes = np.zeros(len(_OUTCOMES), np.int64)
        self.entries = [np.zeros(alphabet, np.int64), np.zeros(SLOTS, np.int64)]
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.recent: list[tuple[np.ndarray, np.ndarray]] = []  # ids and outcomes not yet counted
        self.step = 0
        self._learn()

    def _learn(self) -> None:
        """Count what is recent, then set the shares of all ids and of the context models."""
        if self.recent:
            ids, outcomes = (np.concatenate(x) for x in zip(*self.recent))
            self.count += np.bincount(ids, minlength=len(self.count))
            self.outcomes += np.bincount(outcomes, minlength=len(self.outcomes))
            self.recent = []
        sums = np.concatenate([[0], np.cumsum(self.count)])
        self.bounds = (sums << 32) // sums[-1]  # of order 0, scaled so that no step divides
        seen = self.outcomes.reshape(TRUST, TRUST, 2, 2)  # levels of orders 2 and 1, then whether they were right
        # Order 1 is asked where order 2 is wrong. Neither gets less than 1/4096 or more than 15/16 of what is left.
        two, one = (np.clip((n[:, 1] + 1 << 12) // (n.sum(1) + 4), 1, 3840) for n in (seen.sum((1, 3)), seen[:, :, 0].sum(0)))
        second = (TOTAL >> 12) * two[:, None]
        self.first = (second + ((TOTAL >> 12) * (4096 - two[:, None]) >> 12) * one).reshape(-1)
        self.second = np.repeat(second, TRUST)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Guessed ids of orders 2 and 1, and the upper ends of their shares of TOTAL."""
        self.slot = (self.last * 40503 + self.before * 10007) & (SLOTS - 1)
        self.one, self.two = self.entries[0][self.last], self.entries[1][self.slot]
        self.levels = (self.two & (TRUST - 1)) * TRUST + (self.one & (TRUST - 1))
        return self.two >> 3, self.one >> 3, self.second[self.levels], self.first[self.levels]

    def update(self, ids: np.ndarray, is1: np.ndarray, is2: np.ndarray) -> None:
        """``is1`` and ``is2``: whether the guesses of orders 1 and 2 were right."""
        outcome = self.levels * 4 + is2 * 2 + is1
        fresh = ids * TRUST
        self.entries[0][self.last] = np.where(_KEPT[0][outcome], self.one, fresh) + _ADDED[0][outcome]
        self.entries[1][self.slot] = np.where(_KEPT[1][outcome], self.two, fresh) + _ADDED[1][outcome]
        self.recent.append((ids, outcome))
        self.step += 1
        if self.step < 16 or self.step % 16 == 0:
            self._learn()
        self.before, self.last = self.last, ids


def _layout(n: int) -> tuple[int, int]:
    lanes = min(MOST_LANES, max(1, n // 64))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids below 2**21."""
    n = len(ids)
    alphabet = int(ids.max(initial=0)) + 1
    if n > BLOCK or alphabet > 1 << 21:
        raise ValueError("a block takes up to 2**20 ids below 2**21")
    lanes, steps = _layout(n)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    mixer = Mixer(alphabet, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    # Word j of every lane, then word j + 1, and so on; a carry may lift a word over 16 bits.
    words = np.zeros((2 * steps + 2) * lanes, np.int32)
    at = np.arange(lanes)

    for x in grid:
        guess2, guess1, second, first = mixer.predict()
        is1, is2 = guess1 == x, guess2 == x
        rest = TOTAL - first
        begin = first + (rest * mixer.bounds[x] >> 32)
        end = first + (rest * mixer.bounds[x + 1] >> 32)
        hit = np.flatnonzero(is1 | is2)
        by2, inner = is2[hit], second[hit]
        begin[hit] = np.where(by2, 0, inner)
        end[hit] = np.where(by2, inner, first[hit])
        unit = span >> np.uint64(30)
        moved = low + unit * begin.view(np.uint64)
        words[at[np.flatnonzero(moved < low)] - lanes] += 1
        low, span = moved, unit * (end - begin).view(np.uint64)
        while (small := np.flatnonzero(span < LOW_RANGE)).size:
            bottom, place = low[small], at[small]
            words[place] = bottom >> np.uint64(48)
            at[small] = place + lanes
            low[small] = bottom << WORD
            span[small] = span[small] << WORD
        mixer.update(x, is1, is2)
    last = low + (LOW_RANGE - np.uint64(1))  # inside the final range, so its top word is enough
    words[at[last < low] - lanes] += 1
    words[at] = last >> np.uint64(48)
    filled = at // lanes + 1
    words = words.reshape(-1, lanes)[:filled.max()]
    for j in range(len(words) - 1, 0, -1):
        words[j - 1] += words[j] >> 16
    body = words.astype("<u2")[np.arange(len(words))[:, None] < filled].tobytes()
    data = HEADER.pack(MARK, n, lanes, alphabet) + filled.astype("<u4").tobytes() + body
    return data + struct.pack("<I", zlib.crc32(data))


def decode_block(data: bytes) -> np.ndarray:
    """The ids of one block; ValueError where its checksum does not hold."""
    mark, n, lanes, alphabet = HEADER.unpack_from(data)
    if mark != MARK or struct.unpack("<I", data[-4:])[0] != zlib.crc32(data[:-4]):
        raise ValueError("damaged block of token ids")
    steps = -(-n // lanes)
    filled = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
    body = np.zeros((filled.max() + 4, lanes), np.uint64)
    body[np.arange(len(body))[:, None] < filled] = np.frombuffer(data[HEADER.size + 4 * lanes:-4], "<u2")
    body = body.reshape(-1)
    at = np.arange(lanes)
    value, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)

    def pull(who: np.ndarray) -> None:
        place = at[who]
        value[who] = (value[who] << WORD) | body.take(place, mode="clip")
        at[who] = place + lanes

    for _ in range(4):
        pull(np.arange(lanes))
    mixer = Mixer(alphabet, lanes)
    grid = np.zeros((steps, lanes), np.int64)
    for t in range(steps):
        guess2, guess1, second, first = mixer.predict()
        unit = span >> np.uint64(30)
        target = (value // unit).view(np.int64)
        by2 = target < second
        x = np.where(by2, guess2, guess1)
        begin, end = np.where(by2, 0, second), np.where(by2, second, first)
        miss = np.flatnonzero(target >= first)
        outer = first[miss]
        rest = TOTAL - outer
        # The largest id whose share begins at or before the target.
        reach = ((target[miss] - outer + 1 << 32) - 1).view(np.uint64) // rest.view(np.uint64)
        found = np.searchsorted(mixer.bounds, reach.view(np.int64), "right") - 1
        x[miss] = found
        begin[miss] = outer + (rest * mixer.bounds[found] >> 32)
        end[miss] = outer + (rest * mixer.bounds[found + 1] >> 32)
        value -= unit * begin.view(np.uint64)
        span = unit * (end - begin).view(np.uint64)
        while (small := np.flatnonzero(span < LOW_RANGE)).size:
            pull(small)
            span[small] <<= WORD
        grid[t] = x
        mixer.update(x, guess1 == x, guess2 == x)
    return grid.T.reshape(-1)[:n].astype(np.uint32)


def encode(ids: np.ndarray) -> list[bytes]:
    """Blocks holding ``ids`` in order."""
    return [encode_block(ids[k:k + BLOCK]) for k in range(0, len(ids), BLOCK)]


def decode(blocks: list[bytes]) -> np.ndarray:
    return np.concatenate([decode_block(b) for b in blocks]) if blocks else np.zeros(0, np.uint32)
