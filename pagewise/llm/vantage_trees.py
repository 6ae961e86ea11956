"""Vantage-point trees over blocks of vectors, searched for many queries at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Vectors in a leaf; they are compared without further branching.
LEAF = 512
#: Vectors tried as the vantage point of a branch, and vectors their distances are spread over.
TRIALS, SPREAD = 6, 64
#: Inner products by matrix multiplication may differ from exact ones by this share of the vectors' lengths.
ROUNDING = 1e-12


def distances(points: np.ndarray, squares: np.ndarray, to: np.ndarray, to_squares: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares[:, None] + to_squares - 2 * (points @ to.T), 0))


@dataclass
class VantageTree:
    """A balanced tree kept as an order of the vectors: a branch is a range that starts with its vantage point, then has the
    nearer half of the others, then the farther half.

    All vectors get one more coordinate that brings them to the same length ``reach``; the nearest vector to a query then has
    the largest inner product with it. ``radii`` has the distance that divides the halves, at the vantage point's place.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    reach: float

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, reach: float) -> VantageTree:
        values = vectors.astype(float)
        lift = np.sqrt(np.maximum(reach**2 - (values * values).sum(axis=1), 0))
        points, order, radii = np.column_stack([values, lift]), np.arange(len(ids)), np.zeros(len(ids))
        rng = np.random.default_rng(0)
        far = lambda to, rows: np.sqrt(np.maximum(2 * reach**2 - 2 * (points[rows] @ points[to].T), 0))
        open_ = [(0, len(ids))]
        while open_:
            low, high = open_.pop()
            if high - low <= LEAF:
                continue
            rows = order[low:high]
            trials, sample = rng.choice(rows, TRIALS, replace=False), rng.choice(rows, SPREAD, replace=False)
            best = trials[far(trials, sample).std(axis=0).argmax()]
            rest = rows[rows != best]
            away, half = far(best, rest), len(rest) // 2
            split = np.argpartition(away, half)
            order[low], order[low + 1:high], radii[low] = best, rest[split], away[split[half]]
            open_ += [(low + 1, low + 1 + half), (low + 1 + half, high)]
        return VantageTree(ids[order], vectors[order], radii, reach)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` best vectors for each query, best first, ties to the smaller id.

        A query's own id is no result. Free places have a score of minus infinity. The half across a border is searched if
        the border is at most 1 / ``factor`` of the distance to the worst result so far away; with 1, nothing is missed.
        """
        values = self.vectors.astype(float)
        lengths = np.sqrt((queries * queries).sum(axis=1))
        slack = ROUNDING * lengths * self.reach
        scores = np.full((len(queries), count), -np.inf)
        found = np.full((len(queries), count), np.iinfo(np.int64).max)

        def offer(low: int, high: int, who: np.ndarray) -> None:
            near = queries[who] @ values[low:high].T
            q, p = np.nonzero((near >= (scores[who, -1] - slack[who])[:, None]) & (query_ids[who, None] != self.ids[low:high]))
            q, p = who[q], p + low
            # products of single pairs do not depend on what else is compared, so equal vectors tie
            exact = (queries[q] * values[p]).sum(axis=1)
            touched = np.unique(q)
            q = np.concatenate([q, np.repeat(touched, count)])
            exact = np.concatenate([exact, scores[touched].ravel()])
            ids = np.concatenate([self.ids[p], found[touched].ravel()])
            order = np.lexsort((ids, -exact, q))
            starts = np.searchsorted(q[order], touched)
            best = order[starts[:, None] + np.arange(count)]
            scores[touched], found[touched] = exact[best], ids[best]

        def visit(low: int, high: int, who: np.ndarray) -> None:
            if not len(who) or low == high:
                return
            if high - low <= LEAF:
                offer(low, high, who)
                return
            offer(low, low + 1, who)
            middle = low + 1 + (high - low - 1) // 2
            to_vantage = np.sqrt(np.maximum(lengths[who]**2 + self.reach**2 - 2 * (queries[who] @ values[low]), 0))
            border = to_vantage - self.radii[low]
            halves = ((low + 1, middle), (middle, high))
            for (own, other), side in ((halves, border < 0), (halves[::-1], border >= 0)):
                visit(*own, who[side])
                worst = np.sqrt(np.maximum(lengths[who[side]]**2 + self.reach**2 - 2 * scores[who[side], -1], 0))
                visit(*other, who[side][np.abs(border[side]) * factor <= worst + ROUNDING * self.reach])

        visit(0, len(self.ids), np.arange(len(queries)))
        return found, scores
