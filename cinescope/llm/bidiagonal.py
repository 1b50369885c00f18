"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections bring the matrix into bidiagonal form.  The differential qd algorithm
with shifts (dqds) finds the squared singular values without subtracting like numbers, and a
twisted factorisation at each of them gives its vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
# Squared singular values closer than this part of themselves get their vectors made orthogonal to each other.
CLOSE = 1e-3


def _reflector(column: np.ndarray) -> np.ndarray | None:
    """The unit vector whose reflection maps ``column`` onto its first axis."""
    length = np.linalg.norm(column)
    if length == 0:
        return None
    axis = column.copy()
    axis[0] += np.copysign(length, column[0])
    return axis / np.linalg.norm(axis)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and superdiagonal of B and the orthogonal V in ``matrix`` = U B V', for at least as many rows as columns."""
    work, size = np.array(matrix, np.float64), matrix.shape[1]
    right = np.eye(size)
    for k in range(size):
        left = _reflector(work[k:, k])
        if left is not None:
            work[k:, k:] -= 2 * np.outer(left, left @ work[k:, k:])
        across = _reflector(work[k, k + 1:]) if k + 2 < size else None
        if across is not None:
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ across, across)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ across, across)
    return work.diagonal().copy(), work.diagonal(1)[:size - 1].copy(), right


def _least_bound(q: list[float], e: list[float]) -> float:
    """A bound below the least eigenvalue: one over the sum of all their inverses."""
    row = total = 1 / q[-1]
    for k in range(len(e) - 1, -1, -1):
        row = (1 + e[k] * row) / q[k]
        total += row
    return 1 / total


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of dqds; None if the shift passed the least eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, between in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(between * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    least = (EPS * max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0), 1e-100)) ** 2
    blocks, found = [(np.maximum(diagonal**2, least).tolist(), (above**2).tolist(), 0.0)], []
    while blocks:
        q, e, total = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= (10 * EPS) ** 2 * (total + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _least_bound(q, e) * (1 - 8 * len(q) * EPS)
            while (step := _shifted(q, e, shift)) is None:
                shift = shift / 2 if shift > EPS * total else 0.0
            q, e, total = [max(value, least * EPS) for value in step[0]], step[1], total + shift
        found.append(total + q[0])
    return np.sort(found)[::-1]


def _twisted_vector(q: list[float], ratio: list[float], value: float) -> np.ndarray:
    """The eigenvector at ``value``, from factorisations that start at both ends and meet where the remainder is least.

    The matrix is L D L' with D = ``q`` and ``ratio`` below the diagonal of L.
    """
    size, tiny = len(q), 1e-300
    down, up, from_top, from_bottom = [0.0] * size, [0.0] * size, [-value] * size, [q[-1] - value] * size
    for k in range(size - 1):
        down[k] = q[k] * ratio[k] / ((from_top[k] + q[k]) or tiny)
        from_top[k + 1] = down[k] * ratio[k] * from_top[k] - value
    for k in range(size - 2, -1, -1):
        part = q[k] / ((q[k] * ratio[k] ** 2 + from_bottom[k + 1]) or tiny)
        up[k] = ratio[k] * part
        from_bottom[k] = from_bottom[k + 1] * part - value
    twist = int(np.argmin(np.abs(np.array(from_top) + np.array(from_bottom) + value)))
    vector = np.zeros(size)
    vector[twist] = 1
    for k in range(twist - 1, -1, -1):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -up[k] * vector[k]
    return vector / np.linalg.norm(vector)


def _beside(vector: np.ndarray, others: np.ndarray, square: np.ndarray, value: float) -> np.ndarray:
    """``vector`` made orthogonal to those of close values; where little is left of it, another one of the same value."""
    some = np.random.default_rng(len(others))
    for _ in range(20):
        left = vector - others.T @ (others @ vector)
        length = np.linalg.norm(left)
        if length > 0.5:
            left -= others.T @ (others @ left)
            return left / np.linalg.norm(left)
        start = some.normal(size=len(vector))
        start -= others.T @ (others @ start)
        off = np.abs(square).max() * EPS * 4
        vector = np.linalg.solve(square - (value + off) * np.eye(len(start)), start)
        vector -= others.T @ (others @ vector)
        vector /= np.linalg.norm(vector)
    raise ArithmeticError("no further vector of a repeated singular value was found")


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a matrix, largest first, and the right singular vectors of the first ``count``, one a row.

    Values that are zero but for rounding have no vectors.
    """
    rows, size = matrix.shape
    diagonal, above, right = bidiagonal(np.vstack([matrix, np.zeros((max(0, size - rows), size))]))
    values = squared_singular_values(diagonal, above)
    scale = max(np.abs(diagonal).max(), 1e-100)
    diagonal = np.where(np.abs(diagonal) < EPS * scale, np.copysign(EPS * scale, diagonal), diagonal)
    upper = np.diag(diagonal) + np.diag(above, 1)
    vectors: list[np.ndarray] = []
    real = int(np.sum(values > (size * EPS) ** 2 * values[0])) if np.any(matrix) else 0
    for k, value in enumerate(values[:min(count, real)].tolist()):
        vector = _twisted_vector((diagonal**2).tolist(), (above / diagonal[:-1]).tolist(), value)
        first = next(j for j in range(k + 1) if values[j] - value <= CLOSE * values[j])
        vectors.append(_beside(vector, np.array(vectors[first:]), upper.T @ upper, value) if first < k else vector)
    return values, np.array(vectors).reshape(-1, size) @ right.T
