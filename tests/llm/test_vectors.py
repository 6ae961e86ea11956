"""Singular values, whitening and vector search against numpy and exhaustive search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pagewise.llm.singular_values import principal_directions
from pagewise.llm.vector_search import nearest_vectors
from pagewise.llm.whitening import whiten

RNG = np.random.default_rng(5)
SCHEMA = "vec_id bigint, embedding array<double>, rank string, n string, part string"


def made_vectors(count: int = 400, size: int = 12) -> list[tuple]:
    """Invented vectors with copies, ties, a common one, short, zero, null and broken ones."""
    values = np.random.default_rng(3).standard_normal((count, size)).round(2)
    values[::7] = values[1]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * size, [1.0, None, 2.0], [math.nan] * size, [math.inf, 1.0], [2.5, -1.0], [0.5] * size]
    return [(i, v, "x", None, "y") for i, v in rows + [(10_000 + 10 * i, v) for i, v in enumerate(odd)]]


def usable(rows: list[tuple], size: int) -> list[tuple[int, np.ndarray]]:
    return [(r[0], np.array([*r[1], *[0.0] * (size - len(r[1]))])) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(RNG.standard_normal((size, size)))[0]


@pytest.mark.parametrize("matrix", [
    RNG.standard_normal((30, 30)), np.eye(9), np.zeros((4, 4)), np.array([[-3.0]]),
    np.outer(RNG.standard_normal(12), RNG.standard_normal(12)), np.diag(np.repeat([4.0, 2.0, 1e-3], 6)) @ rotation(18),
    np.triu(RNG.standard_normal((20, 20))) * np.logspace(0, -9, 20)[:, None],
    np.diag(abs(np.arange(-10, 11)) + 12.0) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1),
], ids=["random", "equal values", "zero", "single", "rank one", "clusters", "graded", "close pairs"])
def test_principal_directions(matrix):
    values, vectors = principal_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, expected, rtol=1e-6, atol=1e-13 * expected[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() <= 1e-11 * expected[0]


def test_whitening_equals_eigenvectors(spark):
    rows = made_vectors()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=8).toPandas().sort_values(["vec_id", "component"])
    own = usable(rows, 12)
    x = np.array([np.floor(64 * v).astype(int) + 1_000_000 for _, v in own])
    n, sums = len(x), x.sum(axis=0)
    assert list(found.vec_id[::8]) == [i for i, _ in own] and set(found.n) == {n}
    assert list(found.deviation[::8]) == [int(((n * r - sums) ** 2).sum()) for r in x]
    values, vectors = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found.explained[:8], values[::-1][:8] / values.sum()) and found.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    made = lambda rows: whiten(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)).collect()
    assert made([]) == [] and made([(1, None), (2, [])]) == []
    assert [(r.component, r.whitened, r.explained) for r in made([(1, [1.0, 2.0]), (2, [1.0, 2.0])])] == [(1, None, 0), (2, None, 0)] * 2
    line = made([(1, [1.0, 2.0]), (2, [3.0, 2.0])])
    assert sorted((r.vec_id, r.component, r.whitened and round(abs(r.whitened), 9)) for r in line) == [
        (1, 1, 1), (1, 2, None), (2, 1, 1), (2, 2, None)]


@pytest.mark.parametrize("shard_rows, block_rows", [(10_000, 5_000), (90, 7)])
def test_exact_search_equals_all_pairs(spark, shard_rows, block_rows):
    rows = made_vectors(1500)
    vectors = spark.createDataFrame(rows + rows[-2:], SCHEMA).repartition(3)
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20, 1.0, shard_rows=shard_rows, block_rows=block_rows).collect()
    own = [(i, v) for i, v in usable(rows, 12) if v.any()]
    expected = set()
    for q, a in own:
        if q % 20 == 0:
            scores = sorted((-float((a * b).sum()), i) for i, b in own if i != q)[:20]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_default_search_recall(spark):
    values = np.random.default_rng(8).standard_normal((6000, 48))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id < 100"), 10).collect()
    values = values.astype(np.float32).astype(float)
    scores = values[:100] @ values.T
    scores[np.arange(100), np.arange(100)] = -np.inf
    best = {(q, int(i)) for q in range(100) for i in np.argsort(-scores[q])[:10]}
    assert len(found) == 1000 and len({(r.query_id, r.vec_id) for r in found} & best) >= 980


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(20, [1.0, 2.0], None, None, None)], SCHEMA)
    assert [nearest_vectors(a, b).count() for a, b in ((none, none), (some, none), (none, some), (some, some))] == [0, 0, 0, 0]
