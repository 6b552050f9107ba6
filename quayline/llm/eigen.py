"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory.

The matrix is reduced to tridiagonal form by Householder reflections. Sturm counts tell
how many eigenvalues lie below a value, so bisection pins down each wanted one. Inverse
iteration gives their vectors, which are kept orthogonal inside clusters of close values.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-3  # eigenvalues nearer than this share of the matrix norm form a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with ``matrix = Q T Q'``."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0 or not np.any(v[1:]):
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value."""
    tiny = np.finfo(float).tiny
    squares = np.concatenate(([0.0], off * off))
    pivot = np.ones(len(values))
    below = np.zeros(len(values), dtype=int)
    for d, square in zip(diagonal, squares):
        pivot = d - values - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first, by bisection."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low = np.full(count, np.min(diagonal - reach))
    high = np.full(count, np.max(diagonal + reach))
    wanted = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the one searched
    high += 1e-12 * np.maximum(np.abs(low), np.abs(high))
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        over = count_below(diagonal, off, middle) > wanted
        high, low = np.where(over, middle, high), np.where(over, low, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; pivots below
    ``least`` are raised to it, so that a shift on an eigenvalue still gives its vector."""
    size = len(diagonal)
    d, b = (diagonal - shift).tolist(), right.tolist()
    up, lower, up2 = [*off.tolist(), 0.0], off.tolist(), [0.0] * size
    for k in range(size - 1):
        if abs(lower[k]) > abs(d[k]):
            d[k], lower[k] = lower[k], d[k]
            up[k], d[k + 1] = d[k + 1], up[k]
            up2[k], up[k + 1] = up[k + 1], 0.0
            b[k], b[k + 1] = b[k + 1], b[k]
        if abs(d[k]) < least:
            d[k] = least
        factor = lower[k] / d[k]
        d[k + 1] -= factor * up[k]
        up[k + 1] -= factor * up2[k]
        b[k + 1] -= factor * b[k]
    if abs(d[-1]) < least:
        d[-1] = least
    x = [0.0] * (size + 2)
    for k in range(size - 1, -1, -1):
        x[k] = (b[k] - up[k] * x[k + 1] - up2[k] * x[k + 2]) / d[k]
    return np.array(x[:size])


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and, as columns, their unit eigenvectors."""
    size = len(matrix)
    count = min(count, size)
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, count)
    norm = max(float(np.max(np.abs(diagonal)) + 2 * np.max(np.abs(off), initial=0.0)), np.finfo(float).tiny)
    random = np.random.default_rng(7)
    vectors = np.zeros((size, count))
    first = 0  # of the cluster
    for k in range(count):
        if k and values[k - 1] - values[k] > CLOSE * norm:
            first = k
        x = random.standard_normal(size)
        for _ in range(4):
            x = solve_shifted(diagonal, off, values[k], x / np.linalg.norm(x), np.finfo(float).eps * norm)
            x /= np.linalg.norm(x)
            for _ in range(2):  # the second time removes what rounding left of the first
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values, q @ vectors
