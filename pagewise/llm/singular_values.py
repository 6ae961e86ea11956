"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to two diagonals. The differential qd algorithm (dqds) finds the squared singular
values with high relative accuracy, because it only adds, multiplies and divides positive numbers. A twisted factorisation
for each value gives its vector by multiplications alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Values closer than this share of the largest one form a cluster, whose vectors are made orthogonal to each other.
CLUSTER = 1e-3
#: Squares below this share of the largest one count as zero.
NOTHING = 1e-40
#: What is left of a vector that its cluster's earlier ones almost contain; it is then searched anew.
LOST = 1e-3


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v x) is zero but for its first entry; zero if x already is."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size and x[1:].any() else np.zeros_like(x)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal (both >= 0) and right factor W, with ``matrix`` = U B W^T."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)
    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    main, upper = np.diag(a).copy(), np.diag(a, 1).copy()
    # turning columns around makes all products of neighbours positive
    signs = np.cumprod(np.concatenate([[1.0], np.where(main[:-1] * upper < 0, -1.0, 1.0)]))
    return np.abs(main), np.abs(upper), right * signs


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform: the new q and e, whose values are smaller by ``shift``, and the pivots d on the way."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for k, off in enumerate(e):
        total = d + off
        ratio = q[k + 1] / total
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def squared_singular_values(main: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of the matrix with these two diagonals, largest first."""
    least = float(max(np.max(main, initial=0), np.max(upper, initial=0))) ** 2 * NOTHING
    if not least:
        return np.zeros(len(main))
    found = []
    blocks = [([max(x, least) for x in (main**2).tolist()], (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((k for k, off in enumerate(e) if off <= max(least, EPS * EPS * (moved + min(q[k], q[k + 1])))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            # the pivots without a shift are one over the diagonal of the inverse, so this never exceeds the smallest value
            q, e, pivots = qd_step(q, e, 0.0)
            q = [max(x, least) for x in q]
            shift = (1 - 8 * len(q) * EPS) / sum(1 / max(d, least) for d in pivots)
            if shift > EPS * moved:
                new_q, new_e, pivots = qd_step(q, e, shift)
                if min(pivots) > 0:
                    q, e, moved = new_q, new_e, moved + shift
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


class Twisted:
    """Factorisations of B^T B - value from the top and from the bottom; they meet at the row with the smallest pivot."""

    def __init__(self, main: np.ndarray, upper: np.ndarray, value: float):
        size, tiny = len(main), EPS * max(value, float(np.max(main)) ** 2) * EPS
        squares = np.maximum(main**2, tiny)
        down, up = np.zeros(size - 1), np.zeros(size - 1)
        self.pivots, s = np.zeros(size), np.zeros(size)
        factor = main[:-1] * upper / squares[:-1]
        s[0] = -value
        for k in range(size):
            pivot = squares[k] + s[k]
            self.pivots[k] = pivot if abs(pivot) > tiny else -tiny
            if k + 1 < size:
                down[k] = factor[k] * squares[k] / self.pivots[k]
                s[k + 1] = down[k] * factor[k] * s[k] - value
        p = np.zeros(size)
        p[-1] = squares[-1] - value
        for k in range(size - 2, -1, -1):
            pivot = squares[k] * factor[k]**2 + p[k + 1]
            ratio = squares[k] / (pivot if abs(pivot) > tiny else -tiny)
            up[k] = factor[k] * ratio
            p[k] = p[k + 1] * ratio - value
        self.down, self.up, self.twist = down, up, int(np.argmin(np.abs(s + p + value)))

    def vector(self) -> np.ndarray:
        z = np.zeros(len(self.pivots))
        z[self.twist] = 1
        for k in range(self.twist - 1, -1, -1):
            z[k] = -self.down[k] * z[k + 1]
        for k in range(self.twist, len(z) - 1):
            z[k + 1] = -self.up[k] * z[k]
        return z / np.linalg.norm(z)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """One step of inverse iteration, with the factors from the top."""
        x = x.copy()
        for k in range(1, len(x)):
            x[k] -= self.down[k - 1] * x[k - 1]
        x /= self.pivots
        for k in range(len(x) - 2, -1, -1):
            x[k] -= self.down[k] * x[k + 1]
        return x / np.linalg.norm(x)


def right_singular_vectors(main: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal vectors (as columns) for squared singular values that are sorted, largest first."""
    found = np.zeros((len(main), len(values)))
    rng = np.random.default_rng(0)
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * values[0]:
            first = i
        near = found[:, first:i]
        apart = lambda x: x - near @ (near.T @ x)
        factors = Twisted(main, upper, value)
        z = apart(factors.vector())
        if np.linalg.norm(z) < LOST:
            z = apart(rng.standard_normal(len(main)))
            for _ in range(3):
                z = apart(apart(factors.solve(z / np.linalg.norm(z))))
        z = apart(z / np.linalg.norm(z))
        found[:, i] = z / np.linalg.norm(z)
    return found


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, and their unit right singular vectors as columns.

    The largest entry of each vector is positive, so equal input gives equal signs.
    """
    main, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(main, upper)
    if not values.any():
        return values[:count], np.eye(len(main))[:, :count]
    vectors = right @ right_singular_vectors(main, upper, values[:count])
    top = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return values[:count], vectors * np.where(top < 0, -1.0, 1.0)
