"""Whitened embeddings against a direct computation, and eigenvectors of difficult matrices."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.whitening import refined_eigenvectors, usable, whitened_vectors


def test_whitened_embeddings(spark, text_tables):
    rows = spark.read.parquet(f"{text_tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    good = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in good], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(good, x)}
    centred = ((n * x - sums) / n).astype(float)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]

    got = queries.whitened_embeddings(spark, text_tables).toPandas()
    assert len(got) == 32 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert (got["deviation"] == got["vec_id"].map(deviation)).all()
    explained = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[:32] / values.sum(), rtol=1e-9)
    white = got.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    if len(set(deviation)) == n:
        # Rotating the components back gives the projection of the vectors on their subspace.
        order = np.argsort([i for i, _ in good])
        axes = np.linalg.eigh(centred.T @ centred / n)[1][:, ::-1][:, :32]
        assert np.allclose(np.abs(white), np.abs(centred[order] @ axes / np.sqrt(values[:32])), atol=1e-6)


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [1, 1, 1, 1, 1, 1], [3, 3, 3, 1, 1, 0], [1, 1 + 1e-9, 1 + 2e-9, 1 - 1e-10, 1e-3, 1e-3 + 1e-12], [0] * 6, [1e12, 1, 1, 1e-3, 0, 0],
])
def test_clustered_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(5).normal(size=(6, 6)))[0]
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, x = refined_eigenvectors(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * scale)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ x - x * found).max() < 1e-14 * scale


def test_eigenvectors_are_exact_beyond_single_precision():
    matrix = np.diag([2.0, 1.0, 0.5]) + 0.25 * np.ones((3, 3))
    value, x = refined_eigenvectors(matrix)
    for k in range(3):
        v = [Fraction(c) for c in x[:, k]]
        left = [sum(Fraction(matrix[i, j]) * v[j] for j in range(3)) - Fraction(value[k]) * v[i] for i in range(3)]
        assert max(map(abs, left)) < 1e-15


def test_odd_vectors(spark):
    # Made-up vectors: constant dimensions, missing entries, other lengths, repeated rows.
    rows = [(1, [1, 5]), (2, [3, 5]), (2, [3, 5]), (None, [9, 5]), (3, None), (4, []), (5, [1]), (6, [None, 2])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id int, embedding array<long>, n int")
    got = sorted(whitened_vectors(vectors).collect(), key=lambda r: r.deviation)
    assert [(r.vec_id, r.n, r.deviation) for r in got] == [(2, 4, 16), (2, 4, 16), (1, 4, 144), (None, 4, 400)]
    assert all(abs(abs(r.whitened[0]) - math.sqrt(r.deviation / 16 / 9)) < 1e-12 and r.whitened[1] is None for r in got)
    assert got[0].explained == [1.0, 0.0] and got[0].identity_error < 1e-12
    assert whitened_vectors(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [0]), (2, [2**33])], "vec_id int, embedding array<long>")
    assert {r.deviation for r in whitened_vectors(huge).collect()} == {None}
    floats = spark.createDataFrame([([1.0],), ([float("nan")],), ([float("inf")],), ([None],), ([],), (None,)], "v array<float>")
    assert [r[0] for r in floats.select(usable(F.col("v"))).collect()] == [True] + [False] * 5
