"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The LDL^T factors of ``A - shift * I`` have as many positive pivots as ``A`` has eigenvalues
above the shift. Halving intervals by such counts isolates each leading eigenvalue; Rayleigh
quotient iteration then converges cubically inside its interval, and two more counts just
below and above the result certify its number. Eigenvalues too close to be told apart form a
cluster, whose vectors are found together and kept orthogonal.
"""

from __future__ import annotations

import numpy as np


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``, from LDL^T pivots with symmetric pivoting."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        best = int(np.argmax(diagonal))
        row, column = np.unravel_index(np.argmax(np.abs(a)), a.shape)
        largest = abs(a[row, column])
        if largest == 0:
            break
        if diagonal[best] >= 0.6404 * largest:
            chosen = [best]
            positive += a[best, best] > 0
        else:  # a 2x2 pivot of this kind has one positive and one negative eigenvalue
            chosen = [row, column]
            positive += 1
        kept = np.delete(np.arange(len(a)), chosen)
        side = a[np.ix_(kept, chosen)]
        a = a[np.ix_(kept, kept)] - side @ np.linalg.solve(a[np.ix_(chosen, chosen)], side.T)
        a = (a + a.T) / 2
    return int(positive)


def leading_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues above rounding error, falling, and unit vectors as columns."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    precision = 8 * size * np.finfo(float).eps * scale
    bounds = {0: scale * 1.001, size: -scale * 1.001}  # count -> a shift that has it
    number = min(number, count_above(matrix, precision)) if scale else 0
    values, vectors = np.empty(0), np.empty((size, 0))
    while len(values) < number:
        found = len(values)
        high = bounds[found]
        low = bounds[min(count for count in bounds if count > found)]
        members = min(count for count in bounds if count > found) - found
        while members > 1 and high - low > 4 * precision:
            middle = (low + high) / 2
            count = count_above(matrix, middle)
            if count > found:
                low, members = middle, count - found
                bounds[count] = max(middle, bounds.get(count, middle))
            else:
                high = middle
        values_, vectors_ = refine(matrix, low, high, members, vectors, precision)
        values, vectors = np.append(values, values_), np.hstack([vectors, vectors_])
        bounds[len(values)] = min(low, bounds.get(len(values), low))
    return values[:number], vectors[:, :number]


def refine(matrix: np.ndarray, low: float, high: float, members: int, known: np.ndarray,
           precision: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of the ``members`` eigenvalues between ``low`` and ``high``."""
    size, found = len(matrix), len(known.T)
    while True:
        start = np.random.default_rng(found).standard_normal((size, members))
        shift = (low + high) / 2
        for _ in range(4):
            start = orthonormal(solve_shifted(matrix, shift, start, precision), known)
        inner, turn = np.linalg.eigh(start.T @ matrix @ start)
        block, inner = start @ turn[:, ::-1], inner[::-1]
        if members > 1:
            return inner, block
        vector, value = block[:, 0], float(inner[0])
        for _ in range(8):
            if np.linalg.norm(matrix @ vector - value * vector) <= precision / 8:
                break
            vector = orthonormal(solve_shifted(matrix, value, vector[:, None], precision), known)[:, 0]
            value = float(vector @ matrix @ vector)
        if (count_above(matrix, value + 2 * precision) == found and count_above(matrix, value - 2 * precision) == found + 1
                or high - low <= 4 * precision):
            return np.array([value]), vector[:, None]
        # The iteration went to a neighbour: halve the interval and start closer.
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) > found else (low, middle)


def solve_shifted(matrix: np.ndarray, shift: float, right: np.ndarray, precision: float) -> np.ndarray:
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        solved = np.linalg.solve(shifted, right)
    except np.linalg.LinAlgError:
        solved = np.linalg.solve(shifted + precision * np.eye(len(matrix)), right)
    return solved / np.linalg.norm(solved, axis=0)


def orthonormal(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    for _ in range(2):
        block = np.linalg.qr(block - known @ (known.T @ block))[0]
    return block
