"""Preparing embeddings: which take part, and equal ones as one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of float64 from equally long binary float32 vectors."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1).astype(np.float64)


def usable(df: DataFrame, id_col: str, vector_col: str, group_col: str | None = None) -> DataFrame:
    """``vec_id, part, vector`` of the rows that can be compared.

    Vectors that are null, empty, zero or hold a null or non-finite component are left out, as
    are rows with a null id or group. ``vector`` holds the components as binary float32;
    ``part`` joins the group with the number of dimensions, as only vectors of one length
    compare.
    """
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), group.alias("part"), F.col(vector_col).cast("array<double>").alias("vector"))
    limit = float(np.finfo(np.float32).max)
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= limit)) & F.exists("vector", lambda x: x != 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.float32).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("part"), pa.array(packed, pa.binary())],
                                             names=["vec_id", "part", "vector"])

    rows = rows.where(good & F.col("vec_id").isNotNull() & F.col("part").isNotNull())
    return rows.withColumn("part", F.concat_ws(":", F.size("vector"), "part")).mapInArrow(pack, "vec_id long, part string, vector binary")


def quantised(df: DataFrame, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """``df`` with ``x`` in place of the vector, and how many entries each ``x`` has.

    Every component ``c`` becomes the whole number ``floor(scale*c)``; shorter vectors go on with
    zeros. Rows whose vector is null or holds a null or non-finite component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = df.where(finite)
    dimensions = good.agg(F.max(F.size(vector_col))).first()[0] or 0
    x = F.transform(vector, lambda c: F.floor(c * scale))
    padded = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size(x)))
    return good.withColumn("x", padded).drop(vector_col), dimensions


def whole_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of int64 from equally long lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), dimensions)
