"""Whitening of embeddings from an exact covariance.

Vectors become whole numbers first, so every sum below is exact however the
rows are spread.  The covariance comes from variances alone (polarisation): the
variance of the sum of two dimensions exceeds the sum of their variances by
twice their covariance.  Tasks therefore only add up squares of centred values,
one total for each dimension and each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import map_partitions, saved

TOTAL = "decimal(38,0)"


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale))


def _finite(vector: Column) -> Column:
    infinite = F.lit(float("inf"))
    return F.forall(vector.cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != infinite))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as columns of whole numbers."""
    return np.asarray(column.flatten()).reshape(-1, size).T


def exact(values: np.ndarray, most: int) -> np.ndarray:
    """``values`` in a type that holds results up to ``most``: 64-bit numbers, or Python's of any size."""
    return np.ascontiguousarray(values) if most < 2**63 else values.astype(object)


def centred_squares(x: np.ndarray, centre: np.ndarray) -> list[int]:
    """Totals of squares of the centred dimensions, then of the sums of dimensions i < j, row by row."""
    widest = max(1, *(abs(int(e) - int(c)) for lowest, highest, c in zip(x.min(axis=1), x.max(axis=1), centre) for e in (lowest, highest)))
    x = exact(x, 4 * widest**2 * x.shape[1])
    z = x - centre.astype(x.dtype)[:, None]
    totals = [(z * z).sum(axis=1)]
    for i in range(len(z) - 1):
        pair = z[i] + z[i + 1 :]
        totals.append((pair * pair).sum(axis=1))
    return [int(t) for part in totals for t in part]


def _totals(vectors: DataFrame, size: int, count: int, make) -> list[int]:
    """``count`` exact totals over all rows of ``vectors(x)``; ``make`` gives those of one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * count
        for batch in batches:
            if batch.num_rows:
                sums = [a + b for a, b in zip(sums, make(_matrix(batch.column(0), size)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(count), pa.int32()), pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))], names=["k", "total"])

    rows = map_partitions(vectors.select("x"), run, f"k int, total {TOTAL}").groupBy("k").agg(F.sum("total").alias("total")).collect()
    found = {r.k: int(r.total) for r in rows}
    return [found.get(k, 0) for k in range(count)]


def covariance(n: int, sums: list[int], centre: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix (divisor ``n``) from the totals of :func:`centred_squares`.

    The centre is a whole number near the mean; what it misses is corrected
    here in exact arithmetic, and only the final division is rounded.
    """
    size = len(sums)
    missed = [s - n * c for s, c in zip(sums, centre)]
    spread = [n * q - m * m for q, m in zip(squares, missed)]
    matrix, rest = np.zeros((size, size)), iter(squares[size:])
    for i in range(size):
        matrix[i, i] = spread[i] / n**2
        for j in range(i + 1, size):
            both = n * next(rest) - (missed[i] + missed[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    return matrix


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance one.

    Entries are multiplied by ``scale`` and rounded down.  Mean and covariance
    are those of the distinct vectors, so copies do not weigh more.  Rows whose
    vector is null or empty or holds a null or non-finite entry are left out, as
    are those of another length than most (ties: the longer).

    Returns one row per remaining row and component, numbered from 1 by falling
    variance: the key, ``component``, ``n`` (distinct vectors), ``deviation``
    (exact sum of squares of ``n * x - sum``; null beyond 64 bits), ``whitened``
    (null for components without variance), ``explained`` (share of all
    variance) and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity.  An empty table gives no rows.
    """
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & _finite(F.col(vector)))
    lengths = usable.groupBy(F.size(vector).alias("size")).count().collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    size = max(lengths, key=lambda r: (r["count"], r["size"]))["size"]
    rows = usable.where(F.size(vector) == size).select(F.col(key).cast("long").alias(key), _whole(F.col(vector), scale).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _totals(distinct, size, size, lambda x: exact(x, int(np.abs(x.astype(float)).max() + 1) * x.shape[1]).sum(axis=1).tolist())
    centre = [s // n for s in sums]
    squares = _totals(distinct, size, size * (size + 1) // 2, lambda x: centred_squares(x, np.array(centre)))
    matrix = covariance(n, sums, centre, squares)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    real = values > trace * size * np.finfo(float).eps
    scaled = directions[:, real] / np.sqrt(values[real])

    def deviations(x: np.ndarray) -> np.ndarray:
        most = n * int(np.abs(x.astype(float)).max() + 1) + max(map(abs, sums))
        x = exact(x, most**2 * size)
        return x * n - np.array(sums, dtype=x.dtype)[:, None]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean = np.zeros((real.sum(), real.sum())), np.zeros(real.sum())
        for batch in batches:
            if batch.num_rows:
                white = (deviations(_matrix(batch.column(0), size)) / n).astype(float).T @ scaled
                total += white.T @ white
                mean += white.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([v.ravel().tolist()], pa.list_(pa.float64())) for v in (total, mean)], names=["total", "mean"])

    parts = map_partitions(distinct, products, "total array<double>, mean array<double>").collect()
    mean = np.sum([p["mean"] for p in parts], axis=0) / n
    found = np.sum([p["total"] for p in parts], axis=0).reshape(len(mean), len(mean)) / n - np.outer(mean, mean)
    error = float(np.abs(found - np.eye(len(mean))).max()) if real.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = deviations(_matrix(batch.column(1), size))
            white = np.full((batch.num_rows, len(values)), np.nan)
            white[:, real] = (y / n).astype(float).T @ scaled
            squares = [s if s < 2**63 else None for s in (y * y).sum(axis=0).tolist()]
            each = np.repeat(np.arange(batch.num_rows), len(values))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype="i4"), batch.num_rows)),
                pa.array(np.full(len(each), n)), pa.array(squares, pa.int64()).take(pa.array(each)),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(values / trace if trace else np.full(len(values), np.nan), batch.num_rows), from_pandas=True),
                pa.array([error] * len(each), pa.float64()),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_partitions(rows, run, schema)
