"""Merge two sorted lists of end positions in independent pieces of equal work."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Merge steps in a piece.
PIECE = 64


@dataclass
class Overlaps:
    """Index pairs of tokens whose ranges overlap, in order, and for each group the number of tokens up to its end."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many entries of ``a`` are among the first so many of the merged list, for each diagonal; ties take ``a`` first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        early = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(early, middle + 1, low), np.where(early | ~open_, high, middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Overlaps:
    """Overlaps of two lists of tokens that cover the same range, given by their ascending ends; the last ends are equal.

    The merged list is cut into pieces where diagonals cross it, found by binary search. All pieces take their steps side by
    side; groups that reach over several pieces are put together at the end.
    """
    total = len(a) + len(b)
    if not total:
        return Overlaps(*(np.zeros(0, np.int64) for _ in range(4)))
    starts = np.arange(0, total, piece)
    i = splits(a, b, starts)
    j = starts - i
    # one more entry on both sides stands for the start before the first token and for the end after the last one
    ends_a, ends_b = np.concatenate([[0], a, a[-1:] + 1]), np.concatenate([[0], b, b[-1:] + 1])
    at_a, at_b = np.empty((2, piece, len(starts)), np.int64)
    linked, closed = np.empty((2, piece, len(starts)), bool)
    start_a, end_a, start_b, end_b = ends_a[i], ends_a[i + 1], ends_b[j], ends_b[j + 1]
    for step in range(piece):
        at_a[step], at_b[step] = i, j
        # between equal ends one list is a token ahead; that token starts where the other one ends
        np.logical_and(start_a < end_b, start_b < end_a, out=linked[step])
        np.equal(end_a, end_b, out=closed[step])
        take_a = end_a <= end_b
        start_a, start_b = np.where(take_a, end_a, start_a), np.where(take_a, start_b, end_b)
        i, j = np.minimum(i + take_a, len(a)), np.minimum(j + ~take_a, len(b))
        end_a, end_b = ends_a[i + 1], ends_b[j + 1]
    linked[total - starts[-1]:, -1] = False
    closed &= linked
    at_a, at_b, linked, closed = (np.ascontiguousarray(x.T).ravel() for x in (at_a, at_b, linked, closed))
    groups = np.flatnonzero(closed)
    links = np.flatnonzero(linked)
    return Overlaps(at_a[links], at_b[links], at_a[groups] + 1, at_b[groups] + 1)
