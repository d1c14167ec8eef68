"""Toxicity with a chain of linear classifiers.

The chain predicts its categories one after another. Every model sees the words of the
text, their beginnings (which compounds and inflected forms share) and the probabilities
of all earlier categories. For training, those probabilities come from models that have
not seen the row, so that later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.factorisation import FactorisationMachine, fit
from barcast.llm.features import STEPS, Sparse, extract
from barcast.llm.frames import bounded_sample, rebatch
from barcast.llm.quality import features_of, fit_in_task

BITS = 20
BEGINNINGS = (5, 6, 8)
FOLDS = 3
LEAST_Z = 4.5  # standard errors by which a feature's rates must differ between the two labels
BATCH_BYTES = 2 << 20


def _extended(rows: Sparse, earlier: np.ndarray) -> Sparse:
    """``rows`` with the log-odds of earlier categories as features behind the hashed ones."""
    n, k = earlier.shape
    if not k:
        return rows
    odds = np.log(np.clip(earlier, 1e-4, 1 - 1e-4) / np.clip(1 - earlier, 1e-4, 1)) / 4
    size = np.diff(rows.ends, prepend=0)
    at = np.repeat(rows.ends, k)
    index = np.insert(rows.index, at, np.tile((1 << BITS) + np.arange(k), n))
    return Sparse(np.cumsum(size + k), index.astype(np.int32), np.insert(rows.value, at, odds.reshape(-1)))


@dataclass
class Chain:
    """One linear model for each category, in the order they are predicted."""

    categories: list[str]
    models: list[FactorisationMachine]

    def predict(self, rows: Sparse) -> np.ndarray:
        """Probability of every category for every text."""
        found = np.zeros((len(rows.ends), 0))
        for model in self.models:
            found = np.concatenate([found, model.predict(_extended(rows, found))[:, None]], 1)
        return found


def _fit_linear(rows: Sparse, y: np.ndarray, features: int) -> FactorisationMachine:
    """A linear model over the features that tell the two labels apart; the others weigh nothing."""
    owner = np.repeat(np.arange(len(y)), np.diff(rows.ends, prepend=0))
    all_, marked = np.bincount(rows.index, minlength=features), np.bincount(rows.index, y[owner], minlength=features)
    positive, negative = max(y.sum(), 1), max(len(y) - y.sum(), 1)
    rate = np.clip(all_ / max(len(y), 1), 1e-9, 1 - 1e-9)
    z = (marked / positive - (all_ - marked) / negative) / np.sqrt(rate * (1 - rate) * (1 / positive + 1 / negative))
    # Odds of earlier categories stand behind the hashed features; one statistic keeps every row filled.
    kept = (np.abs(z) >= LEAST_Z) | (np.arange(features) >= 1 << BITS) | (np.arange(features) < STEPS)
    kept = kept[rows.index]
    chosen = Sparse(np.cumsum(np.bincount(owner[kept], minlength=len(y))), rows.index[kept], rows.value[kept])
    return fit(chosen, y, features, rank=0, rate=0.05)


def _fit_chain(rows: Sparse, labels: np.ndarray, keys: np.ndarray) -> list[bytes]:
    fold = keys % FOLDS
    unseen = np.zeros((len(labels), 0))  # predictions by models that have not seen the row
    parts = []
    for k in range(labels.shape[1]):
        features = (1 << BITS) + k
        known, y = _extended(rows, unseen), labels[:, k]
        model = _fit_linear(known, y, features)
        parts += [np.float64(model.bias).tobytes(), model.weights.tobytes()]
        if k + 1 < labels.shape[1]:
            out = np.zeros(len(y))
            for f in range(FOLDS):
                here, others = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
                out[here] = _fit_linear(known.take(others), y[others], features).predict(known.take(here))
            unseen = np.concatenate([unseen, out[:, None]], 1)
    return parts


def learn_toxicity(labelled: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
                   per_group: int = 4000) -> Chain:
    """Fit the chain on up to ``per_group`` whole texts of every combination of categories.

    ``categories`` name columns of ``labelled`` with 0 or 1, in the order of prediction.
    Rows with a null among them are left out; a null text counts as empty.
    """
    marks = [(F.col(c) > 0).cast("int").alias(f"_{k}") for k, c in enumerate(categories)]
    names = [f"_{k}" for k in range(len(categories))]
    rows = labelled.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.lit(None).cast("double").alias("size"), *marks).dropna(subset=names)
    rows = bounded_sample(rows.withColumn("group", F.concat_ws(",", *names)), "doc_id", "group", per_group)
    parts = fit_in_task(features_of(rows, names, bits=BITS, beginnings=BEGINNINGS, unit=False), _fit_chain, len(names))
    models = [FactorisationMachine(float(np.frombuffer(parts[k])[0]), np.frombuffer(parts[k + 1], np.float32).reshape(-1, 1))
              for k in range(0, len(parts), 2)]
    return Chain(list(categories), models)


def toxicity_column(chain: Chain, text: Column) -> Column:
    """A struct with the probability of every category, for whole texts; null counts as empty."""
    fields = ", ".join(f"`{c}` double" for c in chain.categories)

    @F.pandas_udf(fields)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
            parts = [chain.predict(extract(b.column("text"), BITS, BEGINNINGS, unit=False)) for b in rebatch([batch], "text", BATCH_BYTES)]
            yield pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(chain.categories))), columns=chain.categories)

    return score(F.coalesce(text, F.lit("")))
