"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns a DataFrame. Its result is written and read again before the next stage, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import with_sampled_labels
from barcast.llm.language import UNKNOWN, language_column, learn_languages
from barcast.llm.mixing import mix_sources
from barcast.llm.near_duplicates import near_duplicates
from barcast.llm.packing import pack_documents
from barcast.llm.quality import learn_quality, score_column
from barcast.session import new_work_dir

LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY = 0.5
MIX = ("mix_slot", "mix_place")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus' languages."""
    found = language_column(learn_languages(docs), F.col("text"))
    return docs.where((found["language"] != UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(with_sampled_labels(docs.select("doc_id", "text", "n_chars"), labels, ["quality"]))
    return docs.where(score_column(model, F.col("text"), F.col("n_chars")) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources by their weights.

    The columns ``mix_slot`` and ``mix_place`` keep that order for the next stage.
    """
    docs = docs.drop(*MIX)
    turns = mix_sources(docs).groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("_turn"))
    turns = turns.select("doc_id", F.col("_turn.slot").alias(MIX[0]), F.col("_turn.place").alias(MIX[1]))
    return docs.join(turns, "doc_id", "left").orderBy(*MIX).select(*docs.columns, *MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens, in the order of the mix."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order=MIX)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("mixing", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
