"""Runnable corpus jobs: each takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import fold_of, with_sampled_labels
from barcast.llm.language import language_column, learn_languages
from barcast.llm.language_model import score_texts
from barcast.llm.mixing import mix_sources
from barcast.llm.near_duplicates import near_duplicates
from barcast.llm.packing import pack_documents
from barcast.llm.quality import learn_quality, score_column
from barcast.llm.subspaces import near_vectors
from barcast.llm.token_counts import count_tokens
from barcast.llm.token_store import read_tokens, write_tokens
from barcast.llm.toxicity import learn_toxicity, toxicity_column
from barcast.llm.whitening import whiten
from barcast.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and report what reading them back gives."""
    path = new_work_dir(spark, "tokens") + "/store"
    write_tokens(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"))
    return read_tokens(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in as few sequences of 1024 tokens as best fit manages."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document, learning from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (fold_of("doc_id", 4) == 2).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, learning from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars", (fold_of("doc_id", 3) == 1).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = learn_quality(with_sampled_labels(docs.where(~F.col("held_out")), labels.where(fold_of("doc_id", 3) != 1), ["quality"]))
    scored = docs.select("doc_id", "held_out", score_column(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Find toxic documents, learning from two thirds of the labelled ones.

    The chain first judges whether a text is junk, which is hardly ever labelled toxic, and
    then whether it is toxic.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold_of("doc_id", 3) == 1).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = learn_toxicity(with_sampled_labels(docs.where(~F.col("held_out")), labels.where(fold_of("doc_id", 3) != 1), ["junk", "toxic"]),
                           ["junk", "toxic"])
    scored = docs.select("doc_id", "held_out", toxicity_column(chain, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.toxic").alias("score"),
                         (F.col("found.toxic") >= 0.5).cast("int").alias("predicted"), F.col("found.junk").alias("junk_score"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave the sources of all documents, small ones lifted."""
    return mix_sources(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a bigram model of four fifths of them."""
    return score_texts(_table(spark, folder, "documents"), fold_of("doc_id", 5) == 1)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 80 % or more."""
    return near_duplicates(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.93 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those that exceed a context of 2048."""
    return count_tokens(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all, each with unit variance."""
    whitened = whiten(_table(spark, folder, "embeddings"))
    # Beyond some hundred million vectors a deviation may exceed a long; it is null then.
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
