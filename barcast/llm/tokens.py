"""Tokenising whole texts with a vocabulary file of the ``tokenizers`` library.

Most words of a corpus occur many times, so each task encodes every distinct piece
(a word with the white space before it) once and looks the rest up. Cutting before white
space that follows a visible character never changes the result for pre-tokenizers that
do not join text across such a place, which holds for byte-level and word-end BPE files.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from barcast.llm.frames import SPACE, stretches_of

PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Distinct pieces after which a Python worker starts its memory afresh.
REMEMBERED = 500_000
# A word of its own for vocabularies that drop white space; parts pieces encoded together.
MARK = "\n\x01\n"
TOGETHER = 1000


def read_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class Numbers(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []  # pieces not yet encoded

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def look_up(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces one after another, and where each list of them ends."""
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(pieces)), np.int64, int(ends[-1]) if len(ends) else 0), ends


class PieceTokenizer:
    """Encodes texts to flat id arrays, remembering the ids of pieces it has seen.

    The ids are those that the library gives with its default settings and without added tokens,
    so a special token written out in a text becomes its own id.
    """

    def __init__(self, path: str):
        self.tokenizer = read_tokenizer(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = [m for m in (MARK, *special) if len(self._ids([m])[0]) == 1]
        self.mark = marks[0] if marks else None
        self.mark_id = self._ids([self.mark])[0][0] if marks else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of ids of each piece. One call of the library costs as much as
        many pieces, so they go together, parted by a mark that has an id of its own."""
        if self.mark is None or any(self.mark.strip() in p for p in pieces):
            ids = self._ids(pieces)
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.array(self._ids([self.mark.join([*pieces, ""])])[0], np.uint32)
        at = flat == self.mark_id
        return flat[~at], np.diff(np.flatnonzero(at), prepend=-1) - 1

    def _learn(self, pieces: list[str]) -> None:
        found = [self._encode_pieces(pieces[k:k + TOGETHER]) for k in range(0, len(pieces), TOGETHER)]
        size = np.concatenate([s for _, s in found])
        self.begin = np.concatenate([self.begin, len(self.pool) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.pool = np.concatenate([self.pool, *(ids for ids, _ in found)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and the number of ids of each text."""
        ids, sizes = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for numbers, parts in stretches_of(texts):
            if len(self.numbers) > REMEMBERED:
                self._forget()
            which, ends = self.numbers.look_up([PIECE.findall(part) for part in parts])
            if self.numbers.new:
                self._learn(self.numbers.new)
                self.numbers.new = []
            size = self.size[which]
            before = np.concatenate([[0], np.cumsum(size)])
            ids.append(self.pool[np.repeat(self.begin[which] - before[:-1], size) + np.arange(before[-1])])
            np.add.at(sizes, numbers, np.diff(before[ends], prepend=0))
        return np.concatenate(ids), sizes


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer a Python worker; its memory lasts over the tasks the worker runs."""
    return PieceTokenizer(path)


def with_end(flat: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document of a flat id array."""
    return np.insert(flat, np.cumsum(sizes), end_id).astype(np.uint32), sizes + 1
