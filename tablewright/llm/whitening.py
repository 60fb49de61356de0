"""Whitening of embeddings: uncorrelated components of unit variance.

Sums and the covariance are built by Spark over the distinct vectors; only matrices of the
vectors' width reach the driver.  There the covariance is split without a general
eigenvalue solver: the polar factor of the shifted covariance, found with dynamically
weighted Halley steps, tells the directions of larger variance from the others, and each of
the two subspaces is split in the same way until single components are left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.stored import stored

EPS = np.finfo(np.float64).eps
NEW_COLUMNS = "deviation decimal(38,0), whitened array<double>"


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned from ``n`` distinct vectors with the sums ``total``.

    ``components`` holds one unit vector per row, by falling ``variances``;
    ``identity_error`` is the largest entry by which the covariance of the whitened vectors
    misses the identity.
    """

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.variances / self.trace).tolist()


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which is its matrix sign.

    The weights of each Halley step follow from ``low``, a lower bound of the singular values
    that approaches 1; from the least bound of a double that takes at most seven steps.
    """
    x = a / np.linalg.norm(a, 1)
    low, same = EPS / 10, np.eye(len(a))
    for _ in range(30):
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        p = math.sqrt(1 + d) + math.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d)), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([math.sqrt(r) * x, same]))
        step = q / r * x + (p - q / r) / math.sqrt(r) * basis[: len(a)] @ basis[len(a) :].T
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def split_subspace(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the directions of ``a`` with eigenvalues
    above a shift near their mean, and the number of those columns."""
    size, mean = len(a), np.trace(a) / len(a)
    same = np.eye(size)
    spread = np.linalg.norm(a - mean * same) / math.sqrt(size)
    draw = np.random.default_rng(size)
    for step in range(40):  # a shift that equals an eigenvalue gives no projector
        shift = mean + spread * (-1) ** step * step / 100
        projector = (polar_factor(a - shift * same) + same) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = draw.normal(size=(size, above))
            for _ in range(3):
                basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
            return basis, above
    raise ArithmeticError("the covariance can't be split")


def leading_components(a: np.ndarray, count: int, scale: float | None = None) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` largest eigenvalues of a symmetric
    matrix, largest first.  Equal eigenvalues share their subspace in any orthogonal way."""
    size = len(a)
    scale = scale or np.linalg.norm(a)
    if size == 1 or np.linalg.norm(a - np.trace(a) / size * np.eye(size)) <= 4 * EPS * size * scale:
        return np.eye(size)[:, :count]
    basis, above = split_subspace(a)
    parts = []
    for part in (basis[:, :above], basis[:, above:]):
        missing = count - sum(p.shape[1] for p in parts)
        if missing > 0:
            inner = part.T @ a @ part
            parts.append(part @ leading_components((inner + inner.T) / 2, missing, scale))
    return np.hstack(parts)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``compute`` makes of blocks of ``rows``.

    A task sends one matrix, line by line, and each line is added up in a task of its own.
    """
    schema = f"line int, entries array<{kind}>"
    arrow = pa.list_(pa.int64() if kind == "long" else pa.float64())

    def lines(numbers, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(list(matrix), arrow)], names=["line", "entries"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = compute(_matrix(batch, "vector"))
                total = made if total is None else total + made
        if total is not None:
            yield lines(range(len(total)), total)

    def across(table: pa.Table) -> pa.Table:
        total = sum(_matrix(b, "entries").sum(axis=0) for b in table.to_batches() if b.num_rows)
        return pa.Table.from_batches([lines([table["line"][0].as_py()], total[None])])

    found = rows.mapInArrow(within, schema).groupBy("line").applyInArrow(across, schema).collect()
    return np.array([r.entries for r in sorted(found)])


def fit_whitening(df: DataFrame, components: int = 4, vector_col: str = "vector") -> Whitening | None:
    """Learn to whiten the integer vectors of ``df`` from each distinct one once.

    Vectors are null or of one length; of several lengths the most frequent counts (the
    larger one of equals).  Directions without variance can't be scaled to one and are left
    out, so there may be fewer than ``components``.  None without any vector.
    """
    vectors = df.select(F.col(vector_col).cast("array<long>").alias("vector")).filter("size(vector) > 0")
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    rows = stored(vectors.filter(F.size("vector") == widths.width).distinct())
    n = rows.count()
    total = _summed(rows, lambda x: x.sum(axis=0)[None], "long")[0]
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(rows, products, "double") / n
    found = leading_components(covariance, components).T
    variances = np.einsum("ij,jk,ik->i", found, covariance, found)
    varies = variances > EPS * len(mean) * np.trace(covariance)
    model = Whitening(n, total, found[varies], variances[varies], float(np.trace(covariance)))
    if len(model.components):
        scaled = model.components.T / np.sqrt(model.variances)
        # the whitened vectors have the mean zero but for rounding, which the second pass takes off
        centre = _summed(rows, lambda x: ((x - mean) @ scaled).sum(axis=0)[None], "double")[0] / n

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled - centre
            return white.T @ white

        model.identity_error = float(np.abs(_summed(rows, whitened_products, "double") / n - np.eye(len(centre))).max())
    return model


def whiten(df: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """``df`` with ``whitened``, the vector's position along each component in standard
    deviations, and ``deviation``, its exact squared distance from the mean times n squared
    (null from 10**38 on).

    Rows whose vector is null or of another length are left out.  Columns of ``df`` with the
    new names give way to them.
    """
    n, total, mean = model.n, model.total, model.total / model.n
    scaled = model.components.T / np.sqrt(model.variances)
    kept = df.drop("deviation", "whitened").filter(F.size(vector_col) == len(total))
    schema = StructType(kept.schema.fields + StructType.fromDDL(NEW_COLUMNS).fields)

    def deviations(x: np.ndarray) -> pa.Array:
        largest = n * int(np.abs(x).max()) + int(np.abs(total).max())
        if largest**2 * len(total) < 2**63:
            return pa.array(((n * x - total) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
        return pa.array([Decimal(int(v)) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, vector_col)
                white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviations(x), white], names=schema.names)

    return kept.mapInArrow(run, schema)
