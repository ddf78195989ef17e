"""Whiten embeddings by shifted Cholesky QR and a singular value decomposition of the R factor."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.staging import written

#: Passes after which a direction that is still not orthonormal has no variance.
PASSES = 8
ROUNDING = np.finfo(np.float64).eps / 2


@dataclass
class Whitening:
    """Axes of a table of integer vectors, scaled to unit variance."""

    n: int  # distinct vectors it was fitted on
    mean: np.ndarray  # of each dimension, rounded down
    rest: np.ndarray  # n times what that leaves out
    axes: np.ndarray  # unit columns, by falling variance
    variances: np.ndarray
    total: float  # variance over all dimensions

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) - self.rest / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed squares of n times the difference from the mean, and where they fit 64 bits."""
        away = self.n * (vectors - self.mean) - self.rest
        return (away * away).sum(axis=1), (self.n * self.centred(vectors)) ** 2 @ np.ones(len(self.mean)) < 2.0**62


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def right_solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def gram(vectors: DataFrame, changed, width: int) -> np.ndarray:
    """Sum over all vectors of the outer product of ``changed(rows)`` with itself.

    Every task adds up its own rows; Spark adds up the tasks' matrices row by row.
    """

    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = changed(matrix(batch["x"]))
                total += rows.T @ rows
        yield pa.record_batch({"i": pa.array(range(width), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    partial = vectors.select("x").mapInArrow(multiply, "i int, row array<double>")
    sums = partial.groupBy("i").agg(*[F.sum(F.get("row", F.lit(j))).alias(f"c{j}") for j in range(width)]).orderBy("i")
    return np.array([list(r)[1:] for r in sums.collect()]).reshape(-1, width) if width else np.zeros((0, 0))


def fit(vectors: DataFrame, width: int, components: int = 16) -> Whitening:
    """Principal axes of a stored table of distinct integer vectors ``x`` of one width.

    The centred rows are multiplied with themselves, and solving by the Cholesky factor of
    that matrix makes them nearly orthonormal. A shift above the rounding errors keeps the
    factorisation possible however unequal the variances are, and further passes do the rest.
    The factors' product R, corrected by what the last pass still finds, has the singular values
    and axes of the centred rows without their being squared. Axes without variance are left out.
    """
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.get("x", F.lit(j)).cast("decimal(20,0)")) for j in range(width)]).first()
    parts = np.array([divmod(int(s), n) for s in sums] if n else [], np.int64).reshape(-1, 2)
    model = Whitening(n, parts[:, 0], parts[:, 1], np.zeros((width, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows)
        for factor in factors:
            rows = right_solved(rows, factor)
        return rows

    root = np.eye(width)
    while n:
        product = gram(vectors, orthogonalised, width)
        values, turned = np.linalg.eigh(product)
        if not factors:
            model.total = float(np.trace(product)) / n
        if values[-1] <= 0 or len(factors) == PASSES or factors and values[0] > values[-1] / 2:
            break
        shift = 11 * width * (n + width + 1) * ROUNDING * values[-1]
        factors.append(np.linalg.cholesky(product + shift * np.eye(width)).T)
        root = factors[-1] @ root
    if not n or not model.total:
        return model
    _, lengths, axes = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * turned.T @ root)
    found = min(components, int((lengths > lengths[0] * 32 * width * ROUNDING).sum()))
    axes = axes[:found].T
    model.axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(found)])
    model.variances = lengths[:found] ** 2 / n
    return model


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their principal axes and scale each to unit variance.

    Entries are first rounded down to multiples of 1/``steps`` and kept as integers from
    ``offset`` on, so that sums and differences from the mean are exact. Equal vectors count
    once in the fit; every row is projected.

    Returns a row for each input row and component: ``id_col``, ``component`` from 1, ``n``
    (distinct vectors), ``deviation`` (summed squares of n times the difference from the mean,
    exact; null beyond 64 bits), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error``, by how much the covariance of the whitened vectors misses the identity at
    most.

    Vectors that are null, empty or hold entries that are null, not finite or 2**53 and more are
    left out; so are those of another length than most (the longer one, if even). Repeated rows
    are repeated, rows without an id keep their null. Directions without variance are no
    components, so a table of equal vectors, or an empty one, gives no rows. Other columns are ignored.
    """
    fits = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**53))
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * steps) + offset)
    rows = vectors.select(F.col(id_col), F.col(vector_col).alias("vector")).where(fits & (F.size("vector") > 0))
    rows = rows.select(F.col(id_col), whole.alias("x"))
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    rows = rows.where(F.size("x") == width)
    distinct = written(rows.select("x").distinct(), "distinct_vectors")
    model = fit(distinct, width, components)
    found = len(model.variances)
    error = np.abs(gram(distinct, model.whitened, found) / model.n - np.eye(found)).max() if found else 0.0
    explained = model.variances / model.total if found else model.variances
    fields = vectors.select(id_col).schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")):
        fields = fields.add(name, kind)

    def project(batches):
        for batch in batches:
            if not len(batch) or not found:
                continue
            x = matrix(batch["x"])
            (away, fits), times = model.deviations(x), len(batch)
            columns = [
                batch[id_col].take(pa.array(np.repeat(np.arange(times), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), times)),
                pa.array(np.full(times * found, model.n)),
                pa.array(np.repeat(away, found), mask=np.repeat(~fits, found)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(explained, times)),
                pa.array(np.full(times * found, error)),
            ]
            yield pa.record_batch(columns, fields.names)

    return rows.mapInArrow(project, fields)
