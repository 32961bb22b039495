"""Whitening of vectors: principal components from a pivoted Cholesky factor and one-sided Jacobi rotations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a matrix that a task multiplies at a time.
ROWS = 4096


def fixed_point(vectors: DataFrame, vec_id: str, vector: str, scale: float, offset: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers ``floor(scale * entry) + offset``.

    Vectors that are null or empty or hold a null, NaN or infinite entry are left out.
    """
    entries = F.col(f"`{vector}`")
    valid = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.where(valid & (F.size(entries) > 0)).select(F.col(f"`{vec_id}`").alias("vec_id"), whole.alias("x"))


def matrices(batches):
    """The vectors of a partition as matrices of at most ``ROWS`` rows, each with its batch."""
    for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
        yield batch, batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum per dimension."""

    def partial(batches):
        n, total = 0, 0
        for _, x in matrices(batches):
            n, total = n + len(x), total + x.sum(0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": np.full(len(total), n), "place": np.arange(len(total)), "total": total})

    rows = vectors.mapInArrow(partial, "n long, place long, total long").groupBy("place").agg(F.sum("n"), F.sum("total"))
    found = sorted(rows.collect())
    return (found[0][1] if found else 0), np.array([r[2] for r in found], np.int64)


def scatter(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``c c'`` over all vectors, where ``centred`` makes the rows ``c`` of ``size`` entries.

    Every task adds up its own matrix.  Their rows are then added in parallel, so that only one matrix reaches the driver.
    """

    def partial(batches):
        total = np.zeros((size, size))
        for _, x in matrices(batches):
            c = centred(x)
            total += c.T @ c
        yield from as_rows(enumerate(total))

    def added(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, values in zip(batch.column("place").to_pylist(), batch.column("row")):
                total[place] = total.get(place, 0) + values.values.to_numpy()
        yield from as_rows(total.items())

    def as_rows(rows):
        places, values = zip(*rows) if (rows := list(rows)) else ((), ())
        yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64()), "row": pa.array(values, pa.list_(pa.float64()))})

    schema = "place long, row array<double>"
    rows = vectors.mapInArrow(partial, schema).repartition("place").mapInArrow(added, schema).collect()
    return np.array([r["row"] for r in sorted(rows)]).reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``g`` with ``g g' = matrix``, a symmetric one without negative eigenvalues, and as many columns as its rank.

    The largest remaining diagonal entry is eliminated next.  In the order of elimination ``g`` is lower triangular;
    its rows are returned in the order of the matrix.
    """
    left = matrix.diagonal().copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    factor, done = np.zeros(matrix.shape), np.zeros(len(left), bool)
    for k in range(len(left)):
        pivot = int(np.where(done, -1, left).argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[~done, k] = column[~done]
        done[pivot] = True
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: pairs of columns are rotated in their plane until all are orthogonal.

    ``factor factor'`` stays the same.  A sweep meets every pair once, half of all columns with the other half at a time.
    """
    g = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half, near = np.arange(g.shape[1]), g.shape[1] // 2, max(factor.shape) * np.finfo(float).eps
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(0, g.shape[1] - 1)):
            a, b = order[:half], order[half:][::-1]
            x, y = g[:, a], g[:, b]
            p, q, r = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            angle = np.abs(r) / np.maximum(np.sqrt(p * q), np.finfo(float).tiny)
            worst = max(worst, angle.max())
            turned = angle > near
            ratio = (q - p) / np.where(turned, 2 * r, 1)
            tangent = np.where(turned, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio**2)), 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            g[:, a], g[:, b] = cosine * x - cosine * tangent * y, cosine * tangent * x + cosine * y
            order[1:] = np.roll(order[1:], 1)
        if worst <= near:
            break
    return g[:, : factor.shape[1]] if not factor.shape[1] % 2 else g[:, (g != 0).any(0)]


@dataclass
class Whitening:
    """What whitening needs: the fitted vectors' number and sums, unit components as columns, and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sums) ** 2`` of every row; None where a 64-bit integer can't hold it."""
        away = self.n * x - self.sums
        if np.abs(away).max(initial=0) ** 2.0 * away.shape[1] < 2**62:
            return (away**2).sum(1).tolist()
        exact = [sum(v * v for v in row) for row in away.tolist()]
        return [v if v < 2**63 else None for v in exact]


def usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors whose length is the most common one, of equally common ones the largest."""
    counts = vectors.groupBy(F.size("x").alias("length")).count()
    first = counts.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("x") == (first["length"] if first else 0))


def fitted(vectors: DataFrame, components: int) -> Whitening:
    """The leading principal components of vectors ``x`` of whole numbers, at most so many and none without variance.

    Sums are exact and vectors are centred before they are multiplied, so a large common offset costs no digits.
    The driver holds one square matrix of the vectors' length, whatever their number.
    """
    n, total = sums(vectors)
    model = Whitening(n, total, np.zeros((len(total), 0)), np.zeros(0), np.zeros(0))
    if not n:
        return model
    covariance = scatter(vectors, model.centred, len(total)) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    leading = np.argsort(-variances, kind="stable")[:components]
    return Whitening(
        n, total, columns[:, leading] / np.sqrt(variances[leading]), variances[leading], variances[leading] / covariance.trace()
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)
    return float(np.abs(scatter(vectors, model.project, size) / model.n - np.eye(size)).max()) if size else 0.0


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: each vector's exact squared distance from the mean, times ``n * n``, and its projections."""

    def project(batches):
        for batch, x in matrices(batches):
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "deviation": pa.array(model.deviation(x), pa.int64()),
                    "whitened": pa.array(list(model.project(x)), pa.list_(pa.float64())),
                }
            )

    return vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def principal_components(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8, scale: float = 1024, offset: int = 0
) -> DataFrame:
    """One row per vector and component: ``vec_id, component`` (from 1), ``n, deviation, whitened, explained, identity_error``.

    All vectors are fitted, in fixed point, which makes their sums exact (see ``fixed_point``, which also says what
    is left out).  ``whitened`` is the centred vector's projection on the component, over its standard deviation;
    ``explained`` is the component's share of the whole variance.  Vectors of another length than most are left out.
    Rows that repeat an id are kept, each for itself.  There are fewer components if fewer have a variance, and no
    rows if none has.
    """
    whole = usual_length(fixed_point(vectors, vec_id, vector, scale, offset))
    model = fitted(whole, components)
    error = identity_error(whole, model)
    shares = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    rows = whitened(whole, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
