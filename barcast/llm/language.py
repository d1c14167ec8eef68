"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter has one bit slice for each language: the words at a slot, one for every 64
languages, hold a bit for every language that put an n-gram there. The words at an n-gram's slots, combined with *and*,
are at once the set of all languages that contain it. A text belongs to the language that
contains most of its n-grams, after taking off the hits that the fill of each slice would
give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import STRETCH, bounded_sample, rebatch, stretches_of
from barcast.llm.words import mix

UNKNOWN = "und"
SIZES = (3, 4)  # letters of an n-gram, a word's edge counting as one
PROBES = 2
BATCH_BYTES = 1 << 18  # an n-gram takes many times the memory of a character


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower case of every letter, 0 for every other character."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngrams(values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, and the text each belongs to."""
    joined = " ".join(["", *(v or "" for v in values), "  "])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    ends = np.cumsum([len(v or "") + 1 for v in values])
    middle = np.flatnonzero(codes[1:-2]) + 1  # the second character is a letter
    owner = np.searchsorted(ends, middle - 1, "right")
    grams = []
    for size in SIZES:
        gram = np.full(len(middle), size, np.uint64)
        for k in range(size):
            # What lies behind the end of the word does not count.
            here = codes[middle + k - 1] if k < 2 else np.where(gram_open, codes[middle + k - 1], np.uint64(0))
            gram_open = here > 0 if k else None
            gram = gram * np.uint64(0x100000001B3) + here
        grams.append(mix(gram))
    return np.concatenate(grams), np.tile(owner, len(SIZES))


@dataclass
class LanguageFilter:
    """Language names and the filter's words: a row for every 64 languages, a column for each slot."""

    languages: list[str]
    words: np.ndarray

    @cached_property
    def chance(self) -> np.ndarray:
        """How often each language would seem to contain an n-gram that no language has."""
        fill = [float(((self.words[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()) for k in range(len(self.languages))]
        return np.array(fill) ** PROBES

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        slots = 1 << max(12, int(8 * PROBES * len(grams) / max(1, len(languages))).bit_length())
        words = np.zeros((-(-len(languages) // 64), slots), np.uint64)
        row, bit = owners.astype(np.int64) // 64, owners.astype(np.uint64) % np.uint64(64)
        for slot in cls._slots(grams, slots):
            np.bitwise_or.at(words, (row, slot), np.uint64(1) << bit)
        return cls(languages, words)

    @staticmethod
    def _slots(grams: np.ndarray, slots: int) -> list[np.ndarray]:
        return [((grams >> np.uint64(31 * k)) & np.uint64(slots - 1)).astype(np.int64) for k in range(PROBES)]

    def identify(self, values: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and share of n-grams it explains, for every text."""
        n, k = len(values), len(self.languages)
        if not k:
            return [UNKNOWN] * n, np.zeros(n)
        hits, total = np.zeros((k, n)), np.zeros(n)
        for numbers, parts in stretches_of([v or "" for v in values], BATCH_BYTES):
            grams, owner = ngrams(parts)
            owner = np.array(numbers)[owner]
            total += np.bincount(owner, minlength=n)
            slots = self._slots(grams, self.words.shape[1])
            for language in range(k):
                words, bit = self.words[language // 64], language % 64
                if not bit:
                    found = np.full(len(grams), np.iinfo(np.uint64).max)
                    for slot in slots:
                        found &= words[slot]
                hits[language] += np.bincount(owner, (found >> np.uint64(bit)) & np.uint64(1), minlength=n)
        chance = self.chance[:, None]
        share = np.where(chance < 1, (hits - chance * total) / np.maximum(1 - chance, 1e-9) / np.maximum(total, 1), 0)
        best = share.argmax(0)
        names = [self.languages[b] if t else UNKNOWN for b, t in zip(best, total)]
        return names, np.where(total > 0, np.clip(share[best, np.arange(n)], 0, 1), 0.0)


def learn_languages(labelled: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                    per_language: int = 3000, least_share: float = 0.02) -> LanguageFilter:
    """Fit the filter on up to ``per_language`` whole texts of every language.

    An n-gram counts as contained in a language when ``least_share`` of its texts have it,
    so that names, quotes and a few wrong labels do not enter. Rows without text or label
    are left out; with no labelled row the filter knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = bounded_sample(rows, "doc_id", "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", BATCH_BYTES):
            names, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            grams, owner = ngrams(batch.column("text").to_pylist())
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            new = np.ones(len(grams), bool)  # once for each text
            new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
            grams, of = grams[new], lang[owner[new]]
            for k, name in enumerate(names):
                gram, having = np.unique(grams[of == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                                  pa.array(having)], names=["lang", "gram", "texts"])

    counts = rows.mapInArrow(count, "lang string, gram long, texts long").groupBy("lang", "gram").agg(
        F.sum("texts").alias("texts"))
    texts_of = rows.groupBy("lang").agg(F.count("*").alias("all"))
    # At most (n-grams of a text) / least_share rows of each language remain.
    found = (counts.join(F.broadcast(texts_of), "lang").where(F.col("texts") >= least_share * F.col("all"))
             .select("lang", "gram").toPandas())
    languages = sorted(found["lang"].unique())
    owners = np.searchsorted(np.array(languages, dtype=str), found["lang"].to_numpy().astype(str)) if languages else np.zeros(0)
    return LanguageFilter.build(languages, found["gram"].to_numpy(np.int64).view(np.uint64), owners)


def language_column(model: LanguageFilter, text: Column) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for whole texts.

    A null text, or one without a letter, gets ``und`` and 0; ties go to the language first in
    the alphabet.
    """
    @F.arrow_udf("language string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only a few texts at a time become Python strings.
            parts = [model.identify(b.column("text").to_pylist()) for b in rebatch([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", STRETCH)]
            names, scores = [n for part, _ in parts for n in part], [s for _, part in parts for s in part]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["language", "score"])

    return identify(F.coalesce(text, F.lit("")))
