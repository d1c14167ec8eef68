"""Hard negatives by an inverted multi-index.

Every vector is cut in two halves, each with a codebook of its own; a pair of codes is a cell. No
row of a cell can score higher with an anchor than the sum, over both halves, of the anchor's product
with the code and of its length times the code's radius. Each anchor therefore visits the cells by
falling sums, taken from a heap, and stops as soon as the next sum is below the lowest score that
could still change its result. The result is exact: where codes tell little about the scores, more
cells are visited.

The visits are made in a few waves, as joins of anchors with the rows of the cells they visit next.
Large cells and frequently visited ones are cut into blocks, so no task holds more than
``BLOCK`` rows and ``BLOCK`` anchors, and only the best few of a block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.vectors import quantised, whole_matrix
from barcast.session import cut_lineage

BLOCK = 2000
FITTED = 20_000  # vectors that the codebooks are fitted on
IN_CELL = 500  # rows a cell should have; there are at most MOST_CODES codes for each half
MOST_CODES = 512
FIRST_WAVE, GROWTH = 4000, 16  # rows visited by an anchor in the first wave, and up to each later one
LEAST = -(1 << 62)
ASKS = "anchor_id long, label string, x array<long>, same boolean, asks array<struct<ask:long,low:long,high:long,floor:long>>"
FOUND = "anchor_id long, ask long, vec_id long, score long"
OUT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
CELL = ["left", "right"]


def scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as long as they fit 64 bits."""
    reach = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    if reach < float(1 << 53):
        return (x.astype(np.float64) @ y.astype(np.float64).T).astype(np.int64)
    return x @ y.T


@dataclass
class Half:
    """The codebook of some dimensions: the codes, and how far their rows lie from them at most."""

    codes: np.ndarray
    radii: np.ndarray

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest code of every vector and the distance to it."""
        squares = (self.codes ** 2).sum(1) - 2 * x @ self.codes.T
        code = squares.argmin(1)
        return code, np.linalg.norm(x - self.codes[code], axis=1)

    def bounds(self, anchor: np.ndarray) -> np.ndarray:
        """The highest score that a row of each code can have with ``anchor`` on these dimensions."""
        return self.codes @ anchor + np.linalg.norm(anchor) * self.radii


@dataclass
class MultiIndex:
    halves: tuple[Half, Half]
    rows_in: dict[tuple[int, int], int]  # rows in every cell that has any

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """All cells with rows, by falling bound of their scores with ``anchor``."""
        middle = self.halves[0].codes.shape[1]
        left, right = self.halves[0].bounds(anchor[:middle]), self.halves[1].bounds(anchor[middle:])
        by_left, by_right = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
        slack = 1e-9 * (1 + float(np.abs(left).max() + np.abs(right).max()))  # for rounding
        left, right = left[by_left].tolist(), right[by_right].tolist()
        by_left, by_right = by_left.tolist(), by_right.tolist()
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if (by_left[i], by_right[j]) in self.rows_in:
                yield slack - bound, (by_left[i], by_right[j])
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))


def codebook(x: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``codes`` groups of the vectors, by Lloyd's rounds from a seeded choice."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]]
    for _ in range(rounds):
        near, _ = Half(centres, np.zeros(0)).nearest(x)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def build_index(rows: DataFrame, dimensions: int) -> tuple[MultiIndex, DataFrame]:
    """Fit both codebooks on a sample, then put every row in its cell.

    The sample are the ``FITTED`` rows of lowest hash. What reaches the driver grows with the number
    of codes, not of rows.
    """
    total = rows.count()
    codes = int(min(MOST_CODES, max(2, (total / IN_CELL) ** 0.5)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("x").toArrow()
    sample = whole_matrix(sample.column("x").combine_chunks(), dimensions).astype(np.float64)
    middle = dimensions // 2
    halves = tuple(Half(codebook(part, codes), np.zeros(0)) for part in (sample[:, :middle], sample[:, middle:]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_matrix(batch.column("x"), dimensions).astype(np.float64)
            (left, near), (right, close) = halves[0].nearest(x[:, :middle]), halves[1].nearest(x[:, middle:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left), pa.array(right), pa.array(near), pa.array(close)],
                                             names=[*batch.schema.names, "left", "right", "near", "close"])

    placed = cut_lineage(rows.mapInArrow(place, "vec_id long, label string, x array<long>, left long, right long, near double, close double"))
    cells = placed.groupBy("left", "right").agg(F.count("*"), F.max("near"), F.max("close")).collect()
    for half, code, far in ((halves[0], 0, 3), (halves[1], 1, 4)):
        half.radii = np.zeros(len(half.codes))
        for cell in cells:
            half.radii[cell[code]] = max(half.radii[cell[code]], cell[far])
    return MultiIndex(halves, {(c[0], c[1]): c[2] for c in cells}), placed.drop("near", "close")


def _best(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def search(index: MultiIndex, placed: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows for every ask, by falling score and then rising id.

    An anchor has one or more asks, each for scores from ``low`` to ``high``, among rows of its own
    label (``same``) or of all others. ``floor`` is the score below which a row can't matter any more.
    Returns ``anchor_id, ask, vec_id, score, rank``.
    """
    total, dimensions = sum(index.rows_in.values()), index.halves[0].codes.shape[1] + index.halves[1].codes.shape[1]
    spark = placed.sparkSession
    found = spark.createDataFrame([], FOUND + ", rank int")
    begin, end = 0, FIRST_WAVE

    def visit(begin: int, end: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                of, left, right = [], [], []
                vectors = whole_matrix(batch.column("x"), dimensions).astype(np.float64)
                for k, asks in enumerate(batch.column("asks").to_pylist()):
                    lowest, highest, passed = min(a["floor"] for a in asks), max(a["high"] for a in asks), 0
                    for bound, cell in index.visits(vectors[k]):
                        if bound < lowest or passed >= end or highest < lowest:
                            break
                        if passed >= begin:
                            of.append(k)
                            left.append(cell[0])
                            right.append(cell[1])
                        passed += index.rows_in[cell]
                for k in range(0, len(of), 1000):
                    part = batch.take(pa.array(of[k:k + 1000], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(left[k:k + 1000], pa.int64()), pa.array(right[k:k + 1000], pa.int64())],
                                                     names=[*part.schema.names, "left", "right"])
        return run

    def compare(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in ("anchor_id", "ask", "vec_id", "score")}
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("vec_id")  # of equal scores, the smaller id comes first
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            score = scores(whole_matrix(anchors.column("x").combine_chunks(), dimensions), whole_matrix(rows.column("x").combine_chunks(), dimensions))
            for k, anchor in enumerate(anchors.select(["anchor_id", "label", "same", "asks"]).to_pylist()):
                fits = (labels == anchor["label"]) == anchor["same"]
                fits &= ids != anchor["anchor_id"]
                for ask in anchor["asks"]:
                    at = np.flatnonzero(fits & (score[k] >= ask["floor"]) & (score[k] <= ask["high"]))
                    at = at[np.argsort(-score[k][at], kind="stable")[:count]]
                    for name, values in (("anchor_id", np.full(len(at), anchor["anchor_id"])), ("ask", np.full(len(at), ask["ask"])),
                                         ("vec_id", ids[at]), ("score", score[k][at])):
                        out[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in out.items()})

    while begin < total:
        visits = cut_lineage(asked.mapInArrow(visit(begin, end), ASKS + ", left long, right long"))
        parts = visits.groupBy(*CELL).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        shape = parts.join(placed.groupBy(*CELL).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), CELL)
        shape = cut_lineage(shape)  # one row a cell, for either side of the meeting
        rows = placed.join(shape.toDF(*shape.columns), CELL).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        anchors = visits.join(shape.toDF(*shape.columns), CELL).withColumn("part", F.pmod(F.xxhash64("anchor_id"), "parts"))
        anchors = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        meeting = [*CELL, "block", "part"]
        new = rows.groupBy(*meeting).cogroup(anchors.groupBy(*meeting)).applyInArrow(compare, FOUND)
        found = cut_lineage(_best(found.drop("rank").unionByName(new), count))
        asked = _raise_floors(asked, found, count)
        begin, end = end, end * GROWTH
    return found


def _raise_floors(asked: DataFrame, found: DataFrame, count: int) -> DataFrame:
    """An ask that has all its rows only takes scores as high as the lowest of them."""
    full = found.groupBy("anchor_id", "ask").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == count)
    floors = full.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("ask", "floor"))).alias("floors"))
    asks = F.transform("asks", lambda a: F.struct(a["ask"].alias("ask"), a["low"].alias("low"), a["high"].alias("high"),
                                                  F.coalesce(F.try_element_at("floors", a["ask"]), a["low"]).alias("floor")))
    return asked.join(floors, "anchor_id", "left").withColumn("asks", asks).drop("floors")


def _percent(score: Column, percent: int, up: bool) -> Column:
    """``percent`` hundredths of a whole score, rounded up or down without leaving whole numbers."""
    part = score * percent
    rest = F.pmod(-part if up else part, F.lit(100))
    return F.call_function("div", part + rest if up else part - rest, F.lit(100))


def hard_negatives(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90),
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its own positives do.

    ``anchor`` is a condition on ``df``. Each component ``c`` counts as the whole number
    ``floor(scale*c)``, a row's score is its inner product with the anchor, and equal scores are
    taken by rising id. An anchor's positives are its first ``positives`` other rows of the same label.
    For each of them come the first ``negatives`` rows of other labels whose score lies between
    the two ``percents`` of the positive's score, all where there are fewer, none where the
    positive's score is negative: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Shorter
    vectors count as going on with zeros. Of rows with the same id one counts, that of the
    smallest label and vector. An empty table gives no rows; other columns are ignored.
    """
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                     F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_col).alias("vector")).dropna(subset=["vec_id", "label"])
    rows, dimensions = quantised(rows, "vector", scale)
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("vec_id", "row.*"))
    if not dimensions or rows.isEmpty():
        return df.sparkSession.createDataFrame([], OUT)
    index, placed = build_index(rows.drop("anchor"), dimensions)
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "x")

    def asks(low: Column, high: Column, ask: Column) -> Column:
        return F.struct(ask.cast("long").alias("ask"), low.cast("long").alias("low"), high.cast("long").alias("high"), low.cast("long").alias("floor"))

    every = F.array(asks(F.lit(LEAST), F.lit(-LEAST), F.lit(0)))
    same = search(index, placed, anchors.select("*", F.lit(True).alias("same"), every.alias("asks")), positives)
    low, high = (_percent(F.col("score"), p, up) for p, up in zip(percents, (True, False)))
    windows = same.where(low <= high).groupBy("anchor_id").agg(F.collect_list(asks(low, high, F.col("vec_id"))).alias("asks"))
    other = search(index, placed, anchors.withColumn("same", F.lit(False)).join(windows, "anchor_id"), negatives)
    return other.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "ask": "positive_id"}).join(
        same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "positive_id"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
