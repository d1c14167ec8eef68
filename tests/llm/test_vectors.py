"""Whitening and hard negatives of embeddings against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import hard_negatives as hn
from barcast.llm.spectrum import count_above, leading_eigenpairs
from barcast.llm.whitening import products, squared_deviations, whiten

NAN = float("nan")
SCHEMA = "vec_id long, embedding array<double>, label int, score string, x int"


def turned(eigenvalues):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2))[0]
    matrix = basis @ np.diag(np.array(eigenvalues, float)) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("eigenvalues", [[7], [3, 1], [9, 4, 2, 1, .5], [5, 5, 5, 3] + [1] * 12, [5, 5 - 1e-9, 4, 1, 1], [2, 0, 0, 0, 0], [0] * 4, [1, -1, -3]])
def test_leading_eigenpairs(eigenvalues):
    matrix = turned(eigenvalues)
    values, vectors = leading_eigenpairs(matrix, 4)
    assert values == pytest.approx(sorted(eigenvalues, reverse=True)[:4], abs=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-12
    for shift in (-2.5, 0.7, 3.5):
        assert count_above(matrix, shift) == sum(e > shift for e in eigenvalues)


def odd_vectors(size, seed=0):
    """Made-up vectors with ties, copies, repeated rows and unusable ones."""
    random = np.random.default_rng(seed)
    some = random.normal(size=(size, 6)) * np.arange(6, 0, -1) / 8
    rows = [(k, v.tolist(), int(random.integers(3)), "s", 1) for k, v in enumerate(some)]
    rows += [(size + k, rows[k][1], k % 3, None, None) for k in range(30)] + rows[5:8]
    return rows + [(900_001, None, 1, "", 1), (900_002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "", 1), (900_003, [NAN] * 6, 1, "", 1),
                   (900_004, [float("inf")] * 6, 1, "", 1), (900_005, [0.25, 0.5], 1, "", 1), (900_006, [], 2, "", 1)]


def usable(rows):
    good = [r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    return good, np.array([[int(np.floor(c * 256)) for c in r[1]] + [0] * (6 - len(r[1])) for r in good])


def test_whitened_vectors_match_numpy(spark):
    rows = odd_vectors(200)
    good, x = usable(rows)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert len(got) == 4 * len(good)
    assert set(got.n) == {len(fit)} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    deviation = {r[0]: int(((len(fit) * v - fit.sum(0)) ** 2).sum()) for r, v in zip(good, x)}
    for component, part in got.groupby("component"):
        assert part.explained.values == pytest.approx(values[-component] / values.sum())
        wanted = dict(zip([r[0] for r in good], (x - fit.mean(0)) @ vectors[:, -component] / values[-component] ** 0.5))
        wanted = np.array([wanted[i] for i in part.vec_id])
        assert min(np.abs(part.whitened - wanted).max(), np.abs(part.whitened + wanted).max()) < 1e-9
        assert [int(d) for d in part.deviation] == [deviation[i] for i in part.vec_id]


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    got = whiten(one).toPandas()
    assert len(got) == 4 and got.whitened.isna().all() and set(got.explained) == {0.0} and set(got.n) == {1}
    assert whiten(one.limit(0)).count() == 0


def test_sums_stay_exact_beyond_doubles():
    x = np.array([[1 << 40, 3], [5, 7]])
    assert products(x).tolist() == [[(1 << 80) + 25, (3 << 40) + 35], [(3 << 40) + 35, 58]]
    assert squared_deviations(x, 1 << 30, np.array([1, 2], object)) == [((1 << 70) - 1) ** 2 + ((3 << 30) - 2) ** 2, ((5 << 30) - 1) ** 2 + ((7 << 30) - 2) ** 2]


def wanted_negatives(rows, every, positives, negatives):
    unique = {}
    for r in rows:
        unique.setdefault(r[0], r)
    good, x = usable([r for r in unique.values() if r[2] is not None])
    ids, labels, out = np.array([r[0] for r in good]), np.array([r[2] for r in good]), set()
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:positives]:
            near = [k for k in order if labels[k] != labels[a] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out |= {(int(ids[a]), int(ids[p]), r, int(ids[k]), int(score[p]), int(score[k])) for r, k in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("block, first", [(2000, 4000), (40, 30)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, first):
    monkeypatch.setattr(hn, "BLOCK", block)  # small ones cut cells, and stop searches after several waves
    monkeypatch.setattr(hn, "FIRST_WAVE", first)
    monkeypatch.setattr(hn, "IN_CELL", 20)
    rows = odd_vectors(300, 3) + [(900_010, [0.1] * 6, None, "", 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5, 10)
    assert set(map(tuple, got.collect())) == wanted_negatives(rows, 10, 5, 10)


def test_cells_are_visited_by_falling_bounds_that_hold():
    random = np.random.default_rng(2)
    x, anchor = random.normal(size=(400, 6)), random.normal(size=6)
    halves = []
    for part in (x[:, :3], x[:, 3:]):
        half = hn.Half(hn.codebook(part, 5), np.zeros(5))
        code, far = half.nearest(part)
        np.maximum.at(half.radii, code, far)
        halves.append((half, code))
    (left, i), (right, j) = halves
    cells = {(a, b): int(((i == a) & (j == b)).sum()) for a, b in set(zip(i.tolist(), j.tolist()))}
    visits = list(hn.MultiIndex((left, right), cells).visits(anchor))
    bounds = [bound for bound, _ in visits]
    assert bounds == sorted(bounds, reverse=True) and {cell for _, cell in visits} == set(cells)
    for bound, (a, b) in visits:
        assert (x[(i == a) & (j == b)] @ anchor).max() <= bound


def test_hard_negatives_of_an_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(rows, F.col("vec_id") % 10 == 0).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
