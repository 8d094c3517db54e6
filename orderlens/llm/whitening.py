"""Whiten embeddings: principal components with unit variance, from contour integration.

Spark drops repeated vectors, sums them and their products, and projects every row.
Only the covariance, whose size is set by the number of dimensions, reaches the driver.
There the largest eigenvalues are found interval by interval: a quadrature of complex
shifted solves projects onto an interval's eigenvectors, Rayleigh-Ritz extracts them,
and the inertia of shifted matrices counts how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import Workspace, prepare_workers, read_table

POINTS = 8  # quadrature points on the upper half of a contour
MOST_IN_INTERVAL = 6  # intervals with more eigenvalues are halved
SLICE = 4096  # rows whose products are summed at once


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``: its inertia by elimination."""
    a = matrix - shift * np.eye(len(matrix))
    smallest = np.finfo(float).eps * max(1e-300, np.abs(a).max())
    negative = 0
    for k in range(len(a)):
        pivot = a[k, k] if abs(a[k, k]) > smallest else -smallest
        negative += pivot < 0
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :] / pivot)
    return negative


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues from ``low`` to ``high``, and their unit eigenvectors as columns."""
    size = len(matrix)
    width = min(size, count + max(4, count // 2))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    solves = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) * (radius * turn * w / 2) for turn, w in zip(turns, weights)]
    project = sum(solves).real
    basis = np.random.default_rng(0).standard_normal((size, width))
    for _ in range(50):
        basis, _ = np.linalg.qr(project @ basis)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = np.sort(np.argsort(np.maximum(low - values, values - high), kind="stable")[:count])
        found, vectors = values[inside], basis[:, inside]
        if np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * size * np.abs(matrix).max():
            break
    return found, vectors


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues above rounding error, falling, with unit eigenvectors as columns.

    A vector's largest component is positive.  Raises ArithmeticError if the pairs found do not
    match the counts of eigenvalues.
    """
    trace = float(np.trace(matrix))
    top, zero = trace * (1 + 1e-9), trace * 1e-13 * len(matrix)
    total = len(matrix) - eigenvalues_below(matrix, zero) if trace > 0 else 0
    values, vectors = [], []
    intervals = [(zero, top, total)] if total else []
    while intervals and len(values) < wanted:
        low, high, count = intervals.pop()
        if count > MOST_IN_INTERVAL and high - low > 1e-9 * top:
            middle = (low + high) / 2
            above = len(matrix) - eigenvalues_below(matrix, middle) - len(values)
            intervals += [(low, middle, count - above), (middle, high, above)]
        elif count:
            found, columns = eigenpairs_between(matrix, low, high, count)
            values += list(found[::-1])
            vectors += list(columns.T[::-1])
    values, vectors = np.array(values), np.array(vectors).reshape(len(values), len(matrix))
    slack = 1e-9 * top
    if len(values) < min(wanted, total) or any(len(matrix) - eigenvalues_below(matrix, v + slack) > k for k, v in enumerate(values)):
        raise ArithmeticError("an eigenvalue was missed")
    vectors *= np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None] if len(vectors) else 1
    return values[:wanted], vectors[:wanted].T


@dataclass
class Whitening:
    """``n`` fitted vectors with per-dimension ``sums``, and the components: variances and vectors as columns.

    ``base`` holds whole numbers near the mean; subtracting them first keeps all arithmetic exact or nearly so.
    """

    n: int
    sums: list[int]
    base: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of long vectors as components with mean 0 and variance 1."""
        rest = np.array([s - self.n * int(b) for s, b in zip(self.sums, self.base)], np.float64) / self.n
        return ((x - self.base) - rest) @ (self.vectors / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sums)**2 of each row; null where it does not fit a long."""
        rest = np.array([s - self.n * int(b) for s, b in zip(self.sums, self.base)], np.int64)
        exact = ((self.n * (x - self.base) - rest) ** 2).sum(axis=1)
        rough = ((float(self.n) * (x - self.base) - rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough >= 2.0**63)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _sum_over_rows(vectors: DataFrame, measure) -> np.ndarray:
    """``measure`` turns a matrix of some rows into numbers; their sums over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = measure(_matrix(batch.slice(first, SLICE).column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "part"])

    kind = "long" if measure is _column_sums else "double"
    sums = vectors.select("x").mapInArrow(partial, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    order = np.argsort(np.asarray(sums.column("place")))
    return np.asarray(sums.column("total"))[order]


def _column_sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0), len(x))


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Learn from a table with a column ``x`` of equally long vectors, each once; one row at least."""
    *sums, n = (int(v) for v in _sum_over_rows(distinct, _column_sums))
    base = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(b) for s, b in zip(sums, base)], np.float64) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - base).astype(np.float64)
        return centred.T @ centred

    covariance = _sum_over_rows(distinct, products).reshape(len(base), -1) / n - np.outer(rest, rest)
    variances, vectors = largest_eigenpairs(covariance, components)
    return Whitening(n, sums, base, variances, vectors, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry, without sign, of the whitened vectors' covariance minus the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([model.whiten(x), np.ones(len(x))])
        return w.T @ w

    k = len(model.variances)
    moments = _sum_over_rows(distinct, products).reshape(k + 1, k + 1) / model.n
    return float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max())


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of each row and component.

    ``rows`` has id (long) and x (array of long).  The model is fitted to each distinct vector
    once, so copies weigh nothing; ``n`` is their number, ``deviation`` the sum of
    (n * x - sum of x)**2 over the dimensions, ``explained`` the component's share of the variance.

    Rows with a null vector or component take no part, nor do vectors of another length than most
    (the longest, on a tie).  Dimensions without variance have no component; a table without any
    variance gives no rows.  Repeated rows are repeated in the result.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    rows = rows.where("x IS NOT NULL AND forall(x, v -> v IS NOT NULL)").select("id", "x")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None or not length["length"]:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["length"])
    distinct = Workspace(spark, "whitening").save(rows.select("x").distinct())
    model = fit(distinct, components)
    k = len(model.variances)
    if not k:
        return spark.createDataFrame([], schema)
    error, explained = identity_error(distinct, model), model.variances / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                model.deviations(x).take(pa.array(each)),
                pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sixteen main components of every embedding, fitted to vectors rounded down to 1/64 and moved above zero."""
    # A component that is not finite, or too large for a long, becomes null, which rules the row out.
    x = "transform(embedding, c -> CASE WHEN abs(c) < 1e17D THEN floor(64D * c) + 1000000 END) AS x"
    return whiten(read_table(spark, input_dir, "embeddings").selectExpr("vec_id AS id", x)).withColumnRenamed("id", "vec_id")
