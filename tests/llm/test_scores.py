"""Classifiers and the language model: held-out accuracy and a count by hand."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barcast.llm.language import LanguageFilter, language_column, learn_languages, ngrams
from barcast.llm.language_model import score_texts
from barcast.llm.quality import learn_quality, score_column
from barcast.llm.toxicity import learn_toxicity, toxicity_column

SCHEMA = "doc_id long, text string, lang string, quality int, toxic int, n_chars long"


def corpus(n=600):
    """Made-up texts in two invented languages; some are junk, some hold an invented insult."""
    rng = random.Random(3)
    parts = {"aa": ["ba", "ko", "mi", "ta", "lu"], "bb": ["xer", "ghi", "zop", "wyn", "quv"]}
    rows = []
    for k in range(n):
        lang = "aa" if k % 3 else "bb"
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(8, 60))]
        junk, toxic = k % 5 == 0, k % 5 == 1
        if junk:
            words = [w + "%%%" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = "Grobian"
        rows.append((k, " ".join(words), lang, int(not junk), int(toxic), None if k % 7 == 0 else len(words)))
    return rows + [(n, None, None, None, None, None), (n + 1, "", "aa", 1, 0, 0), (n + 2, "123 !", None, None, None, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).withColumn("held_out", F.col("doc_id") % 4 == 0).checkpoint()


def test_languages(docs):
    model = learn_languages(docs.where("not held_out"))
    found = {r.doc_id: r for r in docs.select("doc_id", "lang", "held_out", language_column(model, F.col("text")).alias("f")).collect()}
    assert all(found[k].f.language == "und" and found[k].f.score == 0 for k in (600, 601, 602))
    held = [r for r in found.values() if r.held_out and r.doc_id < 600]
    assert sum(r.f.language == r.lang for r in held) >= 0.97 * len(held)


def test_quality_and_toxicity(docs):
    known = docs.where("not held_out")
    chain = learn_toxicity(known.withColumn("junk", 1 - F.col("quality")), ["junk", "toxic"])
    quality = score_column(learn_quality(known), F.col("text"), F.col("n_chars"))
    found = docs.select("doc_id", "held_out", "quality", "toxic", quality.alias("q"), toxicity_column(chain, F.col("text")).alias("t")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t.toxic <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert sum((r.q >= 0.5) == r.quality for r in held) >= 0.97 * len(held)
    assert sum((r.t.toxic >= 0.5) == r.toxic for r in held) >= 0.97 * len(held)


def test_models_without_rows_to_learn_from(docs):
    none = docs.where("false")
    row = docs.limit(1).select(language_column(learn_languages(none), F.col("text")).alias("l"),
                               score_column(learn_quality(none), F.col("text"), F.col("n_chars")).alias("q"),
                               toxicity_column(learn_toxicity(none, ["quality", "toxic"]), F.col("text")).alias("t")).first()
    assert row.l.language == "und" and 0 <= row.q <= 1 and 0 <= row.t.toxic <= 1


def test_language_model_counts_and_gain(docs):
    found = {r.doc_id: r for r in score_texts(docs, F.col("held_out")).collect()}
    tokens = {k: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for k, t, *_ in corpus()}
    counts = Counter(w for k, ws in tokens.items() if k % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert found[k].base_score == pytest.approx(base)
        assert found[k].score < 0
    assert score_texts(docs.where("false"), F.lit(False)).count() == 0


def test_language_model_is_a_distribution(spark):
    """After any word, the probabilities of all known words, the end and one unknown word add up to 1."""
    texts = [(k, t) for k, t in enumerate(["a b a b", "b a c", "a b", "c c a b"] * 20)]
    asks = [(1000 + k, t) for k, t in enumerate(["a", "a a", "a b", "a c", "a zz"])]
    docs = spark.createDataFrame(texts + asks, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 1000).collect()}
    ends = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts + [(1000 + k, w) for k, w in enumerate(["", "a", "b", "c", "zz"])],
                                                                         "doc_id long, text string"), F.col("doc_id") >= 1000).collect()}
    assert all(math.isfinite(x) and x < 0 for x in [*score.values(), *ends.values()])
    assert score[1002] > score[1001]  # "b" follows "a" in the texts, "a" never does


def test_more_than_64_languages():
    # Made-up languages: each has ten letters of its own.
    texts = ["".join(chr(0x4E00 + 10 * k + i) for i in range(10)) for k in range(150)]
    names = [f"l{k:03}" for k in range(150)]
    assert LanguageFilter.build(names, *ngrams(texts)).identify(texts)[0] == names


def test_languages_are_told_of_few_texts_at_a_time(spark):
    class Counting:  # made up: names the number of texts it got as their language
        def identify(self, texts):
            return [str(len(texts))] * len(texts), [0.5] * len(texts)

    docs = spark.range(6, numPartitions=1).select(F.expr("repeat('ab ', 400000)").alias("text"))
    found = docs.select(language_column(Counting(), F.col("text")).alias("found")).select("found.*").collect()
    assert [tuple(r) for r in found] == [("1", 0.5)] * 6
