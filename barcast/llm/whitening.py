"""Whitening embeddings: projections on their leading components, each with unit variance.

Tasks add up exact integer sums of the distinct vectors and of their products, so one row for
each pair of dimensions reaches the driver, however many vectors there are. The components come
from ``spectrum``; every vector is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.spectrum import leading_eigenpairs
from barcast.llm.vectors import quantised, whole_matrix
from barcast.session import cut_lineage

EXACT = float(1 << 53)  # doubles hold whole numbers up to here
OUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def products(x: np.ndarray) -> np.ndarray:
    """``xᵀx`` as Python integers, without rounding."""
    largest = float(np.abs(x).max(initial=0))
    if largest * largest * len(x) < EXACT:
        return (x.astype(np.float64).T @ x.astype(np.float64)).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The sum over all dimensions of ``(n*x - sums)**2`` for every row, without rounding."""
    reach = float(np.abs(x).max(initial=0)) * n + max(map(abs, sums), default=0)
    if reach * reach * x.shape[1] < 2.0 ** 62:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
    return ((n * x.astype(object) - sums) ** 2).sum(1).tolist()


def _moments(fit: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums and the sums of their products, as whole numbers."""
    # One more dimension, always 1, makes the plain sums and the number part of the products.
    right, below = np.triu_indices(dimensions + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            x = whole_matrix(batch.column("x"), dimensions)
            total += products(np.column_stack([x, np.ones(len(x), np.int64)]))
        values = pa.array([Decimal(v) for v in total[right, below].tolist()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(right, pa.int32()), pa.array(below, pa.int32()), values], names=["i", "j", "value"])

    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for i, j, value in fit.mapInArrow(add, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = int(value)
    return total[-1, -1], total[-1, :-1], total[:-1, :-1]


def _identity_error(fit: DataFrame, project, dimensions: int, used: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, as measured on them."""
    width = used + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            w = project(whole_matrix(batch.column("x"), dimensions))[:, :used]
            w = np.column_stack([w, np.ones(len(w))])
            total += w.T @ w
        at = pa.array(np.arange(width * width), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel())], names=["at", "value"])

    total = np.zeros(width * width)
    for at, value in fit.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    total = total.reshape(width, width) / total[-1]
    mean = total[-1, :-1]  # zero but for rounding
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(used)).max(initial=0))


def whiten(df: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: one row for each vector and component.

    Vectors that are null or hold a null or non-finite entry are left out. Each entry ``c`` counts
    as the whole number ``x = floor(scale*c)``, and a shorter vector as if it went on with zeros.
    The components are the unit eigenvectors of the covariance of the *distinct* ``x`` vectors,
    numbered from 1 by falling eigenvalue ``e``:

    ``n`` how many distinct vectors there are; ``deviation`` the squared length of ``n*x - sum``,
    exact; ``whitened`` the projection of ``x - mean`` over ``sqrt(e)``; ``explained`` the share
    of ``e`` in the whole variance; ``identity_error`` the largest entry of the whitened vectors'
    covariance minus the identity, the same in every row.

    There are no more components than dimensions. Along a component without any variance
    ``whitened`` is null and ``explained`` 0. An empty table gives no rows; a repeated row gives its own.
    """
    rows, dimensions = quantised(df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")), "vector", scale)
    fit = cut_lineage(rows.select("x").distinct())
    n, sums, squares = _moments(fit, dimensions)
    if not n or not dimensions:
        return df.sparkSession.createDataFrame([], OUT)
    spread = n * squares - np.outer(sums, sums)  # n**2 times the covariance, still exact
    covariance = np.array([[v / n ** 2 for v in row] for row in spread.tolist()])
    values, vectors = leading_eigenpairs(covariance, components)
    whole = float(covariance.trace())
    used = int((values > 1e-12 * whole).sum())
    mean = np.array([s / n for s in sums.tolist()])
    explained = [float(v) / whole if k < used else 0.0 for k, v in enumerate(values)]

    def project(x: np.ndarray) -> np.ndarray:
        found = np.full((len(x), len(values)), np.nan)
        found[:, :used] = (x - mean) @ vectors[:used].T / np.sqrt(values[:used])
        return found

    error = _identity_error(fit, project, dimensions, used)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_matrix(batch.column("x"), dimensions)
            whitened = project(x).ravel()
            number = np.tile(np.arange(len(values)), len(x))
            deviation = pa.array([Decimal(v) for v in squared_deviations(x, n, sums)], pa.decimal128(38, 0))
            of = pa.array(np.repeat(np.arange(len(x)), len(values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(of), pa.array(number + 1, pa.int32()), pa.array(np.full(len(number), n)), deviation.take(of),
                 pa.array(whitened, mask=np.isnan(whitened)), pa.array(np.array(explained)[number]), pa.array(np.full(len(number), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, OUT)
