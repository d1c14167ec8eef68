"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its relative frequency after the word before it
and its frequency in the whole corpus. How much the context is trusted depends on how
often it was seen: contexts fall into buckets by frequency, and each bucket's weight is
found by expectation maximisation on counts of texts held back from the estimates.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.exchange import answers_of, ask_counts, store_blocks, with_answers
from barcast.llm.words import mix, word_hashes
from barcast.session import new_work_dir

END = np.uint64(0x5851F42D4C957F2C)  # stands for the end of a text, and so for the start of the next
BUCKETS = 40  # context seen once, 2-3 times, 4-7 times, ...
BINS_PER_OCTAVE = 16
BINS = 80 * BINS_PER_OCTAVE
BLOCK_BYTES = 8 << 20  # every word gives two keys, so blocks are smaller than for shingles
TYPE, ASIDE = np.uint64(1), np.uint64(2)  # key bits: set for bigrams; set while counting texts not learned from
END_KEY = END & ~(TYPE | ASIDE)


def _keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Even keys of all words and ends, odd keys of the bigrams they close, tokens of each text.

    The bit ``ASIDE`` is clear in all of them.
    """
    words, counts = word_hashes(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()))
    words = np.insert(words, np.cumsum(counts), END) & ~(TYPE | ASIDE)
    before = np.concatenate([[END_KEY], words[:-1]])  # a text begins behind an end
    return words, mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~ASIDE | TYPE, counts + 1


def _block_counts(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys of a block, and how often texts to learn from and texts held back have them.

    A block holds either only texts held back for the weights or none of them.
    """
    words, pairs, sizes = _keys(table)
    aside = np.repeat(np.where(table.column("learn").to_numpy(), np.uint64(0), ASIDE), sizes)
    words |= aside
    pairs |= aside
    keys = np.concatenate([words, pairs])
    del words, pairs, aside
    keys.sort()
    learned = keys & ASIDE == 0
    keys &= ~ASIDE
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.add.reduceat(learned, begin, dtype=np.int64)
    return keys[begin], [counts, counts if table.column("tune")[0].as_py() else np.zeros_like(counts)]


def _spread(words: np.ndarray, pairs: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of every word, of the word before it and of the bigram they form.

    ``totals`` belong to the block's distinct keys in ascending order.
    """
    keys = np.concatenate([words, pairs])
    order = np.argsort(keys)
    keys = keys[order]
    place = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]), dtype=np.int32)
    count = np.empty(len(keys), np.int64)
    count[order] = totals[place]
    word = count[:len(words)]
    end = word[np.argmax(words == END_KEY)]  # every text has an end
    return word, np.concatenate([[end], word[:-1]]), count[len(words):]


def _base(count: np.ndarray, tokens: int, types: int) -> np.ndarray:
    return (count + 0.5) / (tokens + 0.5 * (types + 1))


def learn_weights(ratios: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the context model for every bucket, by expectation maximisation.

    ``ratios[b, i]`` counts held-back words of bucket ``b`` for which the context model gives
    ``r`` times the probability of the base; bin 0 means 0, the others are a log scale. Two
    counts for each side keep buckets with few words away from 0 and 1.
    """
    r = np.exp2((np.arange(BINS) - BINS // 2) / BINS_PER_OCTAVE)
    r[0] = 0
    total = ratios.sum(1)
    weight = np.full(len(ratios), 0.5)
    for _ in range(rounds):
        context = weight[:, None] * r
        weight = ((ratios * context / (context + 1 - weight[:, None])).sum(1) + 1) / (total + 2)
    return weight


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts not ``held_out``.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. A text's
    tokens are its words and one end; a null text is an end alone. Without a text to learn
    from, every token has the probability of an unseen one. One text in ten of those learned
    from is held back while the mixture weights are found; the final counts include it.
    Only the counts for those weights, of fixed size, and four corpus totals reach the driver.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "bigrams")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(~held_out, F.lit(False)).alias("learn"))
    rows = rows.withColumn("tune", F.col("learn") & (F.pmod(F.xxhash64("doc_id", F.lit("tune")), F.lit(10)) == 0))
    blocks = store_blocks(rows, f"{path}/blocks", apart="tune", block_bytes=BLOCK_BYTES)
    answers = ask_counts(blocks, _block_counts, 2, f"{path}/counts")
    sums = answers.where("sums is not null").select(*[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(3)]).first()
    types, tokens, tuned = sums

    def observe(table: pa.Table, answer: pa.Table) -> pa.Table:
        words, pairs, _ = _keys(table)
        all_, held = answers_of(answer, 2)
        word, context, pair = _spread(words, pairs, all_ - held)
        seen = context > 0
        ratio = pair[seen] / context[seen] / _base(word[seen], tokens - tuned, types)
        step = np.rint(np.log2(np.maximum(ratio, 1e-30)) * BINS_PER_OCTAVE).astype(int) + BINS // 2
        cell = np.log2(context[seen]).astype(int) * BINS + np.where(ratio > 0, np.clip(step, 1, BINS - 1), 0)
        counts = np.bincount(cell)
        cell = np.flatnonzero(counts)
        return pa.table({"cell": cell, "n": counts[cell]})

    seen = with_answers(blocks.where("apart"), answers.join(blocks.where("apart").select("block"), "block", "left_semi"),
                        observe, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    ratios = np.zeros(BUCKETS * BINS)
    for cell, n in seen:
        ratios[cell] = n
    weights = learn_weights(ratios.reshape(BUCKETS, BINS))

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        words, pairs, sizes = _keys(table)
        word, context, pair = _spread(words, pairs, answers_of(answer, 1)[0])
        base = _base(word, tokens, types)
        trust = np.where(context > 0, weights[np.log2(np.maximum(context, 1)).astype(int)], 0.0)
        mixed = trust * pair / np.maximum(context, 1) + (1 - trust) * base
        begin = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, begin)
        return pa.table({"doc_id": table.column("doc_id"), "held_out": pc.invert(table.column("learn")), "n_tokens": sizes,
                         "n_known": total((word > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), tokens, np.int64),
                         "base_score": total(np.log10(base)), "score": total(np.log10(mixed))})

    return with_answers(blocks, answers, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                                "base_score double, score double")
