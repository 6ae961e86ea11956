"""Whiten embeddings: uncorrelated components with unit variance, the one that explains most first.

Entries are counted in steps of 1/STEPS. Each partition reduces its centred rows to one triangular matrix by QR
decompositions of its blocks. These matrices merge the same way into one, whose singular vectors are the components.
No covariance matrix is formed to find them, so small components keep their precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pagewise.llm.arrow_text import map_batches
from pagewise.llm.singular_values import principal_directions
from pagewise.llm.vectors import dense, gather

STEPS = 64
#: Added to each count, so that it is positive.
OFFSET = 1_000_000
COMPONENTS = 32
#: Components with a smaller share of the variance are rounding errors.
NO_VARIANCE = 1e-20


def counted(values: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """Fitted state: number of rows, sum of counts per dimension, directions (columns) scaled to unit variance, shares."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Counts minus their mean. The mean's whole part is taken off first, so nothing is rounded but the result."""
        return counted(values) - self.sums // self.n - self.sums % self.n / self.n

    def deviations(self, values: np.ndarray) -> np.ndarray:
        """Sums of squares of n * count - sum, exact; masked where they do not fit into 64 bits."""
        apart = self.n * (counted(values) - self.sums // self.n) - self.sums % self.n
        return np.ma.array((apart * apart).sum(axis=1), mask=(apart.astype(float)**2).sum(axis=1) >= 2.0**63)


def add_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of vectors of different length; the first entry is the number of rows, which entries that one side lacks count as zero."""
    width = max(a.shape[1], b.shape[1])
    full = lambda s: np.concatenate([s, np.full((1, width - s.shape[1]), s[0, 0] * OFFSET)], axis=1)
    return full(a) + full(b)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors of ``column``; null if there are none."""
    slim = vectors.select(column)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = counted(dense(batch.column(0))[1])
        return np.concatenate([[len(x)], x.sum(axis=0)])[None]

    total = gather(slim, sums, add_sums, np.int64)
    if total is None or not total[0, 0] or total.shape[1] == 1:
        return None
    width = total.shape[1] - 1
    fitted = Whitening(int(total[0, 0]), total[0, 1:], np.zeros((width, 0)), np.zeros(0))

    def triangle(batch: pa.RecordBatch) -> np.ndarray:
        return np.linalg.qr(fitted.centred(dense(batch.column(0), width)[1]), mode="r")

    root = gather(slim, triangle, lambda a, b: np.linalg.qr(np.concatenate([a, b]), mode="r"))
    square = np.zeros((width, width))
    square[:len(root)] = root
    values, directions = principal_directions(square, min(components, width))
    variance = (square**2).sum()
    shares = values / variance if variance else values
    real = shares > NO_VARIANCE
    scale = np.where(real, np.sqrt(np.where(real, values, 1) / fitted.n), np.nan)
    return Whitening(fitted.n, fitted.sums, directions / scale, np.where(real, shares, 0.0))


def whiten(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: the ``keep`` columns, component (from 1), n, deviation, whitened,
    explained and identity_error.

    n is the number of vectors in the fit; deviation is n squared times the squared distance from the mean, in steps, or null
    beyond 64 bits; explained is the component's share of the variance; identity_error is how far the covariance of the
    whitened values is from the identity matrix at most, measured over all rows.

    Vectors that are null or hold null or non-finite entries have no rows; shorter ones end in zeros. Repeated rows count
    each time. A component without variance has null as its whitened value, an explained share of 0, and no part in
    identity_error. Other columns of ``vectors`` are not read.
    """
    slim = vectors.select(*keep, column)
    schema = StructType([*(slim.schema[k] for k in keep), *StructType.fromDDL(
        "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")])
    fitted = fit_whitening(vectors, column, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = fitted.scaled.shape

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = fitted.centred(dense(batch.column(0), width)[1]) @ fitted.scaled
        return np.concatenate([white.T @ white, white.sum(axis=0)[None]])

    total = gather(slim.select(column), products, np.add) / fitted.n
    covariance = total[:-1] - np.outer(total[-1], total[-1])
    error = float(np.nanmax(np.abs(covariance - np.eye(count)), initial=0.0))

    def project(batches):
        for batch in batches:
            rows, values = dense(batch.column(column), width)
            white = (fitted.centred(values) @ fitted.scaled).ravel()
            deviations = fitted.deviations(values)
            each = np.repeat(rows, count)
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(k).take(pa.array(each)) for k in keep), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(size, fitted.n)), pa.array(np.repeat(deviations.data, count), mask=np.repeat(np.ma.getmaskarray(deviations), count)),
                pa.array(white, mask=np.isnan(white)), pa.array(np.tile(fitted.explained, len(rows))), pa.array(np.full(size, error))],
                schema.names)

    return map_batches(slim, project, schema)
