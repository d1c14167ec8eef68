"""Text quality classifier: a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.factorisation import FactorisationMachine, fit
from barcast.llm.features import Sparse, extract
from barcast.llm.frames import bounded_sample, rebatch

BITS = 16
BATCH_BYTES = 2 << 20


def fit_in_task(rows: DataFrame, train, kinds: int = 1) -> list[bytes]:
    """Extracted features of a bounded set of rows go to one task, which returns ``train``'s parts.

    ``rows`` has ``ends``, ``index``, ``value`` as binary columns (one row per batch) and
    ``labels``, of which there are ``kinds`` for each text. ``train(sparse, labels, keys)`` returns
    byte strings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted((tuple(r.values()) for b in batches for r in b.to_pylist()), key=lambda r: r[0])
        read = lambda k, kind: [np.frombuffer(p[k], kind) for p in parts]
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        sizes, keys = join(read(1, np.int64), np.int64), join(read(0, np.int64), np.int64)
        labels = join(read(4, np.float64), np.float64).reshape(len(sizes), kinds)
        sparse = Sparse(np.cumsum(sizes), join(read(2, np.int32), np.int32), join(read(3, np.float32), np.float32))
        order = np.argsort(keys, kind="stable")  # the same model whatever the partitioning
        yield pa.RecordBatch.from_arrays([pa.array(train(sparse.take(order), labels[order], keys[order]), pa.binary())],
                                         names=["part"])

    found = [bytes(r.part) for r in rows.repartition(1).mapInArrow(run, "part binary").collect()]
    nothing = Sparse(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))
    return found or train(nothing, np.zeros((0, kinds)), np.zeros(0, np.int64))


def features_of(rows: DataFrame, labels: list[str], **options) -> DataFrame:
    """Features of ``doc_id, text, size`` and the ``labels`` columns, packed by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", BATCH_BYTES):
            size = batch.column("size").to_numpy(zero_copy_only=False).astype(float)
            found = extract(batch.column("text"), metadata=size if "metadata" in options else None,
                            **{k: v for k, v in options.items() if k != "metadata"})
            marks = np.stack([batch.column(x).to_numpy(zero_copy_only=False).astype(float) for x in labels], 1)
            columns = [batch.column("doc_id").fill_null(-1).to_numpy(), np.diff(found.ends, prepend=0), found.index, found.value, marks]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns],
                                             names=["keys", "sizes", "index", "value", "labels"])

    return rows.mapInArrow(run, "keys binary, sizes binary, index binary, value binary, labels binary")


def learn_quality(labelled: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                  size_col: str = "n_chars", per_label: int = 3000, rank: int = 8) -> FactorisationMachine:
    """Fit on up to ``per_label`` whole texts of either label (1 good, 0 bad).

    Rows without a label are left out, a null text counts as empty. With one label only, or
    no row at all, the model gives every text the same score.
    """
    rows = labelled.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.col(size_col).cast("double").alias("size"), (F.col(label_col) > 0).cast("int").alias("label"))
    rows = bounded_sample(rows.where("label is not null"), "doc_id", "label", per_label)
    packed = features_of(rows, ["label"], bits=BITS, metadata=True)

    def train(sparse: Sparse, labels: np.ndarray, keys: np.ndarray) -> list[bytes]:
        model = fit(sparse, labels[:, 0], 1 << BITS, rank)
        return [np.float64(model.bias).tobytes(), model.weights.tobytes()]

    bias, weights = fit_in_task(packed, train)
    return FactorisationMachine(float(np.frombuffer(bias)[0]), np.frombuffer(weights, np.float32).reshape(1 << BITS, -1))


def score_column(model: FactorisationMachine, text: Column, size: Column) -> Column:
    """Score of whole texts between 0 and 1; a null or empty text is scored by its structure."""
    @F.arrow_udf("double")  # texts stay in the buffers they came in
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sizes in batches:
            batch = pa.RecordBatch.from_arrays([texts, sizes], names=["text", "size"])
            parts = [model.predict(extract(b.column("text"), BITS, metadata=b.column("size").to_numpy(zero_copy_only=False)))
                     for b in rebatch([batch], "text", BATCH_BYTES)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.coalesce(text, F.lit("")), size.cast("double"))
