"""Token counts of whole texts by merging ragged arrays, without building the tokens.

A byte-pair vocabulary joins, in every word, the neighbouring symbols whose rule has the lowest
rank, until no rule applies. Here all words of a batch lie in one array and take each step
together: every word's lowest-ranked pair is merged at once, and words to which no rule applies
any more leave the array. What is left of a word is its number of tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import rebatch, stretches_of
from barcast.llm.tokens import MARK, PIECE, REMEMBERED, Numbers, read_tokenizer

BATCH_BYTES = 4 << 20
NONE = np.iinfo(np.int32).max  # rank of a pair without a rule


class MergeRules:
    """The merge rules of a vocabulary file, as arrays ordered by the pair that they join."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        unsupported = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(k) for k in unsupported):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        vocab, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, joined = (np.array([vocab[s] for s in symbols], np.int64) for symbols in
                               ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        rank = np.arange(len(pairs))
        self.joined = joined
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys, self.ranks = (left * self.size + right)[order], rank[order].astype(np.int32)
        # A rule may be applied all over a word at once if its result starts no rule of lower rank.
        lowest = np.full(self.size, len(pairs))
        np.minimum.at(lowest, np.concatenate([left, right]), np.concatenate([rank, rank]))
        self.everywhere = lowest[joined] > rank
        single = {ord(s): i for s, i in vocab.items() if len(s) == 1}
        ends = {ord(s[0]): i for s, i in vocab.items() if len(s) == 1 + len(ending) and s.endswith(ending)}
        self.inner, self.last = (np.full(0x110001, -1, np.int32) for _ in range(2))
        for table, known in ((self.inner, single), (self.last, ends)):
            table[list(known)] = list(known.values())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of every word; characters outside the vocabulary have none."""
        left = np.zeros(len(words), np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), size)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.inner[codes].astype(np.int64)
        ends = np.cumsum(size)[size > 0] - 1
        symbols[ends] = self.last[codes[ends]]
        symbols, owner = symbols[symbols >= 0], owner[symbols >= 0]
        rank = np.full(len(symbols), NONE)
        self._renew(symbols, owner, rank, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(first, append=len(owner))
            lowest = np.minimum.reduceat(rank, first)
            going = lowest < NONE
            left[owner[first[~going]]] = size[~going]
            if not going.all():
                stay = np.repeat(going, size)
                symbols, owner, rank, lowest, size = symbols[stay], owner[stay], rank[stay], lowest[going], size[going]
            at = self._merges(owner, rank, np.flatnonzero(rank == np.repeat(lowest, size)))
            symbols[at] = self.joined[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            at -= np.arange(len(at))
            self._renew(symbols, owner, rank, np.concatenate([at, at[at > 0] - 1]))
        return left

    def _merges(self, owner: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which of the places ``at``, where a word's lowest rank stands, merge in this step."""
        number = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
        at = at[(number - run) % 2 == 0]  # in a row of one symbol, every second pair
        first = np.diff(owner[at], prepend=-1) != 0
        return at[first | self.everywhere[rank[at]]]

    def _renew(self, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, at: np.ndarray) -> None:
        """Look up the rank of the pairs that begin at ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        same = (after > at) & (owner[after] == owner[at])
        rank[at] = np.where(same, self._rank(symbols[at], symbols[after]), NONE)


class TokenCounter:
    """Counts tokens of texts, remembering the count of every piece it has seen."""

    def __init__(self, path: str):
        self.rules, self.tokenizer = MergeRules(path), read_tokenizer(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.drops_space = not self._words("\n")
        self.numbers, self.known = Numbers(), np.zeros(0, np.int64)

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each new piece."""
        plain = [not self.special.search(p) and "\x01" not in p for p in pieces]
        words: list[list[str]] = []
        if self.drops_space:
            mark = self._words(MARK)[0]
            found = self._words(MARK.join(p for p, ok in zip(pieces, plain) if ok))
            ends = [k for k, word in enumerate(found) if word == mark] + [len(found)]
            words = [found[a:b] for a, b in zip([0, *(e + 1 for e in ends)], ends)]
        else:
            words = [self._words(p) for p, ok in zip(pieces, plain) if ok]
        together, extra, rest = [], np.zeros(len(pieces), np.int64), iter(words)
        for k, ok in enumerate(plain):
            if ok:
                together.append(next(rest))
            else:  # a special token counts once and parts what lies beside it
                extra[k] = len(self.special.findall(pieces[k]))
                together.append([w for part in self.special.split(pieces[k]) for w in self._words(part)])
        ends = np.cumsum(np.fromiter(map(len, together), np.int64, len(together)))
        sums = np.concatenate([[0], np.cumsum(self._distinct(list(chain.from_iterable(together))))])
        return np.diff(sums[ends], prepend=0) + extra

    def _distinct(self, words: list[str]) -> np.ndarray:
        number = Numbers()
        which = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        return self.rules.count(number.new)[which]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        total = np.zeros(len(texts), np.int64)
        for numbers, parts in stretches_of(texts):
            if len(self.numbers) > REMEMBERED:
                self.numbers, self.known = Numbers(), np.zeros(0, np.int64)
            which, ends = self.numbers.look_up([PIECE.findall(part) for part in parts])
            if self.numbers.new:
                self.known = np.concatenate([self.known, self._learn(self.numbers.new)])
                self.numbers.new = []
            sums = np.concatenate([[0], np.cumsum(self.known[which])])
            np.add.at(total, numbers, np.diff(sums[ends], prepend=0))
        return total


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    ``tokenizer`` is a byte-pair vocabulary file of the ``tokenizers`` library; the counts are those
    of its ids without begin, end or other added tokens, while a special token written out in a
    text counts as one, as the library has it. ``n_bytes`` is the length in UTF-8. A null text is
    empty and has no tokens. Repeated rows are counted each for itself, an empty table gives no
    rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in rebatch(batches, "text", BATCH_BYTES):
            tokens = pa.array(counter.count(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
