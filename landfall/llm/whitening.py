"""Whitened embeddings: uncorrelated components of unit variance, most variance first.

Three passes over the vectors, each reduced on the executors to sums no larger than the square
of the dimensions: sums, covariance, and a check of the result. The driver decomposes that one
small matrix: single-precision eigenvectors first, then corrections made of matrix products in
extended precision (Ogita and Aishima), which double the right digits each time. Eigenvalues too
close to tell apart are solved again within their own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components with a smaller share of all variance are rounding errors and can't be scaled to 1.
LEAST_SHARE = 1e-12


def on_grid(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole steps of 1 / ``scale``. Sums of integers don't depend on their order."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))


def usable(vector: Column) -> Column:
    """Is it a vector of finite numbers only?"""
    value = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(value & (F.size(vector) > 0), F.lit(False))


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, right to double precision."""
    size = np.abs(matrix).max() or 1.0
    a = (matrix / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # a small gap would blow up their difference
        values = np.diag(s) / (1 - np.diag(r))
        off = np.linalg.norm((s - np.diag(values)).astype(float))
        close = 2 * (off + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        if close < 1e-17 * len(a):
            break
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for group in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > close) + 1):
            if len(group) > 1:
                own = x[:, group]
                inner = own.T @ (a @ own - own * values[group].mean())
                inner = (inner + inner.T) / 2
                inner = inner / (np.abs(inner).max() or 1)
                x[:, group] = own @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``measure`` of all vectors: each task adds up its batches, Spark adds up the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    rows = vectors.select("v").mapInArrow(run, f"place int, value {kind}")
    return rows.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()


def whitened_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) per usable row of ``vectors``.

    Vectors hold integers (see ``on_grid``). ``n``: usable rows; ``deviation``: sum of
    (n * entry - sum of its dimension)^2, NULL beyond 64 bits; ``whitened``: the first
    ``components`` components; ``explained``: their shares of all variance;
    ``identity_error``: how far the covariance of all whitened rows is from the identity.

    Rows without a vector, with a NULL entry, or of another length than most rows are left
    out. Repeated rows count each time. Components without variance are NULL. Ids may be
    NULL or repeated, other columns are ignored, an empty table gives an empty result.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("v"))
    given = given.where(F.coalesce(F.forall("v", lambda c: c.isNotNull()) & (F.size("v") > 0), F.lit(False)))
    schema = f"id {given.schema['id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    lengths = given.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return given.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    width, n = lengths
    given = given.where(F.size("v") == width)
    sums = _summed(given, lambda m: m.sum(axis=0), "long")

    def centred(m: np.ndarray) -> np.ndarray:
        return (n * m - sums) / n

    products = _summed(given, lambda m: centred(m).T @ centred(m), "double").reshape(width, width) / n
    values, axes = refined_eigenvectors((products + products.T) / 2)
    total = float(np.trace(products))
    kept = int((values[:components] > LEAST_SHARE * total).sum())
    scaled, missing = axes[:, :kept] / np.sqrt(values[:kept]), min(components, width) - kept
    explained = [*(values[:kept] / (total or 1)), *[0.0] * missing]
    squares = _summed(given, lambda m: (centred(m) @ scaled).T @ (centred(m) @ scaled), "double") if kept else np.empty(0)
    error = float(np.abs(squares.reshape(kept, kept) / n - np.eye(kept)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if rows:
                apart = n * _matrix(batch) - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                white = np.hstack([apart / n @ scaled, np.full((rows, missing), np.nan)])
                lists = [
                    pa.FixedSizeListArray.from_arrays(pa.array(a.ravel(), from_pandas=True), kept + missing).cast(pa.list_(pa.float64()))
                    for a in (white, np.tile(explained, (rows, 1)))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"), pa.array(np.full(rows, n)), pa.array((apart**2).sum(axis=1), mask=~fits),
                        *lists, pa.array(np.full(rows, error)),
                    ],
                    ["id", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return given.mapInArrow(run, schema).withColumnRenamed("id", id_column)
