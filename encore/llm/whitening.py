"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors are rounded down to 64ths, so sums over them are exact.  Each distinct vector counts
once, however many copies it has.  Spark sums the covariance; its eigenvectors are found in
single precision and corrected by the iteration of Ogita and Aishima, which needs only
matrix products in higher precision.  That iteration cannot separate eigenvalues that lie
close together; their part of the matrix is solved by itself, which brings out their
differences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.vectors import matrix, usable
from encore.sources import store

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
STEPS = 12
SLICE_ROWS = 4096

WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Model:
    """``sums`` are those of the ``n`` fitted vectors; ``axes`` has a unit eigenvector per column."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the sums: its exact distance from the mean, ``n`` times as large."""
        return self.n * vectors.astype(np.int64) - np.array(self.sums, np.int64)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n) @ self.axes / np.sqrt(self.values)


def _sorted(x: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (x * (a @ x)).sum(axis=0) / (x * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return x[:, order], values[order]


def _correct(x: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``, the eigenvalues, and the gap below which
    eigenvalues are not separated."""
    r = np.eye(len(a), dtype=x.dtype) - x.T @ x
    s = x.T @ (a @ x)
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    gap = 2 * float(np.sqrt((off * off).sum()) + np.abs(values).max() * np.sqrt((r * r).sum()))
    apart = values[None, :] - values[:, None]
    far = np.abs(apart) > gap
    turn = np.where(far, (s + values[None, :] * r) / np.where(far, apart, 1), 0)
    # Only the difference between a pair's two corrections turns it; half of r makes it orthogonal again.
    return x + x @ (r + turn - turn.T) / 2, values, gap


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of falling eigenvalues whose neighbours lie within ``gap``."""
    cuts = np.flatnonzero(-np.diff(values) > gap) + 1
    for a, b in zip([0, *cuts], [*cuts, len(values)], strict=True):
        if b - a > 1:
            yield slice(a, b)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision."""
    scale = np.abs(a).max() or 1
    a = (a / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(STEPS):
        x, _, gap = _correct(x, a)
        x, values = _sorted(x, a)
        if gap < 1e-17 * len(a):
            break
        for own in _clusters(values, gap):
            part, middle = x[:, own], values[own].mean()
            # Less their common part, the differences between close eigenvalues keep all their digits.
            inner = part.T @ (a @ part) - middle * (part.T @ part)
            size = np.abs(inner).max() or 1
            x[:, own] = part @ np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1].astype(np.longdouble)
    x, values = _sorted(x / np.sqrt((x * x).sum(axis=0)), a)
    return (values * scale).astype(np.float64), x.astype(np.float64)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``vectors`` of the matrix that ``of`` makes of a slice of them.

    Each task adds up its own rows; Spark adds up the cells of the tasks' matrices, and only
    their sum, as large as one matrix, reaches the driver.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                total = total + of(matrix(batch.column(0).slice(start, SLICE_ROWS)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(parts, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def fit(rows: DataFrame, components: int = COMPONENTS) -> Model | None:
    """Learn the mean and the axes from the distinct vectors; None without any variance."""
    distinct = store.materialize(rows.select("embedding").distinct(), "vectors")
    n = distinct.count()
    if n < 2:
        return None
    sums = _summed(distinct, lambda x: (x - SHIFT).sum(axis=0))
    center = np.round(sums / n)
    size = len(sums)
    products = _summed(distinct, lambda x: (x - SHIFT - center).T @ (x - SHIFT - center)).reshape(size, size)
    # What the whole-numbered centre lies off the mean.
    rest = np.array([float(Fraction(int(s), n) - int(c)) for s, c in zip(sums, center, strict=True)], np.longdouble)
    covariance = products.astype(np.longdouble) / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = min(components, int((values > total * size * 1e-15).sum()))
    if not kept:
        return None
    sums = tuple(int(s) + n * SHIFT for s in sums)
    model = Model(n, sums, axes[:, :kept], values[:kept], values[:kept] / total)

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.whiten(model.deviations(x))
        return np.vstack([y.sum(axis=0), y.T @ y])

    found = _summed(distinct, moments).reshape(kept + 1, kept) / n
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(kept)).max()
    return Model(n, sums, model.axes, model.values, model.explained, float(error))


def _whitened(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    k = len(model.values)
    longest = math.isqrt((1 << 63) // max(len(model.sums), 1))
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            apart = model.deviations(matrix(part.column("embedding")))
            fits = np.abs(apart).max(axis=1, initial=0) < longest
            squares = np.where(fits, (apart * apart).sum(axis=1), 0)
            every = pa.array(np.repeat(np.arange(len(part)), k))
            kept = [c.take(every) for c in part.drop_columns(["embedding"]).columns]
            found = [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(every), model.n)),
                pa.array(squares, mask=~fits).take(every),
                pa.array(model.whiten(apart).ravel()),
                pa.array(np.tile(model.explained, len(part))),
                pa.array(np.full(len(every), model.identity_error)),
            ]
            names = [c.split()[0] for c in WHITENED.split(", ")]
            yield pa.RecordBatch.from_arrays([*kept, *found], [*part.drop_columns(["embedding"]).schema.names, *names])


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Replace ``embedding`` by its first ``components`` whitened values, one row for each.

    Rows whose vector ``vectors.usable`` refuses are dropped.  Components without variance
    are left out, so a table with one distinct vector or none gives no rows.  Columns of
    the same names as the new ones are replaced.  ``deviation`` is null where it does not
    fit a long.
    """
    new = [c.split()[0] for c in WHITENED.split(", ")]
    rows = usable(rows.drop(*new))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = rows.withColumn("embedding", whole)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "embedding")
    schema = ", ".join(filter(None, [own, WHITENED]))
    model = fit(rows, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    sent = rows.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(lambda b: _whitened(b, sent.value), schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
