"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Vectors of length one whose cosine is at least ``t`` are at most ``2 - 2t`` apart in squared
distance. Rotated and cut into blocks of dimensions, two such vectors must stay within a
block's proportional part of that distance in at least one block. Each block is range-joined
on a grid over its first two dimensions, then by its own distance; what remains is compared
exactly. A pair counts in the first block that brings it together, hence once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.vectors import as_matrix, usable
from barcast.session import cut_lineage

BLOCKS = 8
CHUNK = 1500  # vectors of a grid cell compared in one task, on either side
# A cell meets itself and half of its neighbours; the other half meet it.
AHEAD = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _turned(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation(vectors.shape[1])


def _bounds(dimensions: int, threshold: float) -> list[tuple[int, int, float]]:
    """First and last dimension of every block, and its part of the squared distance."""
    cuts = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int).tolist()
    whole = max(2 - 2 * threshold, 0) * (1 + 1e-9) + 1e-12
    return [(a, b, whole * (b - a) / dimensions) for a, b in zip(cuts, cuts[1:])]


def compare_cell(ids: np.ndarray, weight: np.ndarray, home: np.ndarray, side: np.ndarray, vectors: np.ndarray, block: int,
                 threshold: float, across: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors in a cell: id, weight of the partners found here, smallest id joined here.

    Only pairs with a vector at home in the cell count, and with ``across`` only those of two
    different sides.
    """
    turned, norms = _turned(vectors), np.linalg.norm(vectors, axis=1)
    bounds = _bounds(vectors.shape[1], threshold)
    first, last, budget = bounds[block]
    x = turned[:, first:last]
    squares = (x * x).sum(1)
    close = squares[:, None] + squares - 2 * x @ x.T <= budget + 1e-9
    close &= home[:, None] | home
    close &= (side[:, None] != side) if across else np.triu(np.ones_like(close), 1)
    a, b = np.nonzero(np.triu(close | close.T, 1))
    near = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= threshold
    a, b = a[near], b[near]
    for k, (first, last, budget) in enumerate(bounds[:block + 1]):
        within = ((turned[a, first:last] - turned[b, first:last]) ** 2).sum(1) <= budget
        keep = within if k == block else ~within
        a, b = a[keep], b[keep]
    partners = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    root = ids.copy()
    while True:  # the smallest id spreads along the pairs
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    touched = np.unique(np.concatenate([a, b]))
    return ids[touched], partners[touched].astype(np.int64), root[touched]


def near_vectors(df: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Two vectors of the same label are linked when their cosine is at least ``threshold``, taken in
    double precision. ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row that has it. Rows without a label
    and vectors that are null, zero or hold null or non-finite components link with nothing.
    Equal vectors are compared once and counted by their number.
    """
    rows = cut_lineage(usable(df, id_col, vector_col, label_col))
    equal = rows.groupBy("part", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(v.as_py()) for v in batch.column("vector")])
            for length in np.unique(size):
                part = batch.filter(pa.array(size == length))
                turned = _turned(as_matrix(part.column("vector")))
                for block, (first, last, budget) in enumerate(_bounds(turned.shape[1], threshold)):
                    at = np.floor(turned[:, [first, min(first + 1, last - 1)]] / (budget ** 0.5 * 1.000001)).astype(np.int64)
                    for right, down in AHEAD:
                        cell = pa.array([f"{block},{i + right},{j + down}" for i, j in at.tolist()])
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, cell, pa.array(np.full(len(at), block, np.int32)), pa.array(np.full(len(at), right == down == 0))],
                            names=[*part.schema.names, "cell", "block", "home"])

    schema = "part string, vector binary, first long, n long, cell string, block int, home boolean"
    dealt = equal.mapInArrow(deal, schema)
    # Large cells are cut into chunks, of which two meet at a time.
    chunks = dealt.groupBy("part", "cell").agg(F.count("*").alias("all"), F.sum(F.col("home").cast("int")).alias("homes")).where(
        "homes > 0 and all > 1").select("part", "cell", F.ceil(F.col("all") / CHUNK).cast("int").alias("chunks"))
    dealt = dealt.join(chunks, ["part", "cell"]).withColumn("mine", F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumns(
        {"one": F.least("mine", "other"), "two": F.greatest("mine", "other")}).drop("other", "chunks")

    def compare(table: pa.Table) -> pa.Table:
        get = lambda c: table.column(c).to_numpy()
        found = compare_cell(get("first"), get("n"), get("home"), get("mine"), as_matrix(table.column("vector")), int(get("block")[0]),
                             threshold, get("one")[0] != get("two")[0])
        return pa.table(dict(zip(("first", "partners", "root"), found)))

    found = cut_lineage(dealt.groupBy("part", "cell", "one", "two").applyInArrow(compare, "first long, partners long, root long"))
    joined = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    partners = found.groupBy("first").agg(F.sum("partners").alias("partners"))
    groups = equal.join(partners, "first", "left").join(joined.withColumnRenamed("node", "first"), "first", "left")
    result = rows.join(groups, ["part", "vector"]).select(
        "vec_id", (F.col("n") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    every = df.select(F.col(id_col).cast("long").alias("vec_id"))
    return every.join(result.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
