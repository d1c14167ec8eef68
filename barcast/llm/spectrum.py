"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

Factoring ``A - s*I`` as LDLᵀ tells how many eigenvalues of ``A`` lie above ``s``: as many as D has
positive ones. Halving intervals by such counts isolates one eigenvalue after another, Rayleigh
quotient iteration then converges cubically to it, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17 ** 0.5) / 8  # keeps the factors of single and double pivots equally small
CLOSEST = 1e-13  # part of the largest eigenvalue below which two count as one


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        k = int(diagonal.argmax())
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0)
        i, j = divmod(int(beside.argmax()), len(rest))
        if diagonal[k] == beside[i, j] == 0:
            break
        if diagonal[k] >= PIVOT * beside[i, j]:
            pivots = [k]
            positive += int(rest[k, k] > 0)
        else:
            pivots = [i, j]  # such a pair has one eigenvalue of either sign
            positive += 1
        others = np.setdiff1d(np.arange(len(rest)), pivots)
        side = rest[np.ix_(pivots, others)]
        rest = rest[np.ix_(others, others)] - side.T @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side)
        rest = (rest + rest.T) / 2
    return positive


def _refine(matrix: np.ndarray, start: float, found: list[np.ndarray], scale: float, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its vector, orthogonal to those in ``found``."""
    size = len(matrix)
    known = np.array(found).reshape(-1, size)

    def cleaned(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known.T @ (known @ x)
        return x / np.linalg.norm(x)

    vector = cleaned(np.random.default_rng(seed).normal(size=size))
    value, best, step = start, None, 0
    while step < 60:
        step += 1
        try:
            vector = cleaned(np.linalg.solve(matrix - value * np.eye(size), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            value += scale * 1e-15
            continue
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if best is not None and error >= best[0] / 2 and best[0] <= 1e-10 * scale:
            break
        if best is None or error < best[0]:
            best = (error, quotient, vector)
        if step > 2:  # the first steps keep the shift, which draws the vector to the nearest value
            value = quotient
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows.

    There are fewer where the matrix is smaller. Of equal eigenvalues, the vectors are any
    orthogonal ones of their space. A vector's largest component is positive.
    """
    size = len(matrix)
    count = min(count, size)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if reach == 0:
        return np.zeros(count), np.eye(size)[:count]
    edges = {-1.01 * reach: size, 1.01 * reach: 0}  # shift: number of eigenvalues above it

    def above(shift: float) -> int:
        if shift not in edges:
            edges[shift] = count_above(matrix, shift)
        return edges[shift]

    values: list[float] = []
    vectors: list[np.ndarray] = []
    while len(values) < count:
        number = len(values) + 1
        low = max(s for s, n in edges.items() if n >= number)
        high = min(s for s, n in edges.items() if n < number)
        while True:
            alone = edges[low] - edges[high] == 1
            tight = high - low <= 4 * CLOSEST * reach
            if alone or tight:
                value, vector = _refine(matrix, (low + high) / 2, vectors, reach, number)
                margin = CLOSEST * reach * size
                certified = above(value + margin) < number <= above(value - margin)
                if certified or tight:
                    break
            middle = (low + high) / 2
            if above(middle) >= number:
                low = middle
            else:
                high = middle
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors)
