"""Whitening of vectors: projections on the directions of largest variance, each of variance 1.

The covariance matrix is never formed, since squaring would lose half of the digits. Tasks
reduce their centred rows block by block to a small triangular matrix (QR), and these are
reduced further in groups until one is left, whose singular values and directions are those
of all rows. It has one row and column per dimension, so the rest is a small computation:
Householder reflections make it bidiagonal, the differential qd algorithm with shifts finds
its singular values to full relative precision, and twisted factorisations give a direction
for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.vector_search import is_complete
from dimhistory.llm.workers import list_array
from dimhistory.sources import workspace
from dimhistory.sources.tables import read_table

#: Triangular matrices that one task reduces to one.
GROUP = 16
EPSILON, TINY = np.finfo(float).eps, np.finfo(float).tiny
#: Directions of variances closer than this are made orthogonal explicitly.
CLOSE = 1e-6


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right rotation of an upper bidiagonal form of a square matrix."""
    b, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < size - 1:
            v = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential qd step; None if the shift exceeds the least value."""
    new_q, new_e, d, least = [], [], q[0] - shift, np.inf
    for k, ek in enumerate(e):
        if d < 0:
            return None
        least = min(least, d)
        new_q.append(d + ek)
        if new_q[-1] > 0:
            ratio = q[k + 1] / new_q[-1]
            new_e.append(ek * ratio)
            d = d * ratio - shift
        else:
            new_e.append(0.0)
            d = q[k + 1] - shift
    return None if d < 0 else (new_q + [d], new_e, min(least, d))


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, from the largest on."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper]
    values, moved, guess = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPSILON**2 * (moved + q[-1]):
            values.append(moved + q.pop())
            e = e[:-1]
            guess = 0.0
            continue
        if q[0] < q[-1]:  # the least value converges faster at the end
            q, e = q[::-1], e[::-1]
        step = _shifted(q, e, guess)
        while step is None:
            guess = guess / 4 if guess > EPSILON * moved else 0.0
            step = _shifted(q, e, guess)
        moved += guess
        q, e, least = step
        guess = least * (1 - 1e-3) if e[-1] < q[-1] else 0.0
    return np.sort(values)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top, multipliers from the end, and how badly each place closes the two."""
    size, q, e, both = len(diagonal), diagonal**2, upper**2, diagonal[:-1] * upper
    top, end, s, p = np.zeros(size - 1), np.zeros(size - 1), np.empty(size), np.empty(size)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = s[i] + q[i] or TINY
        top[i], s[i + 1] = both[i] / pivot, e[i] / pivot * s[i] - value
    for i in range(size - 2, -1, -1):
        pivot = e[i] + p[i + 1] or TINY
        end[i], p[i] = both[i] / pivot, (p[i + 1] / pivot if e[i] else 1) * q[i] - value
    return top, end, np.abs(s + p + value)


def directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit right singular vector (row) of a bidiagonal matrix for each squared singular value."""
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        close = [v for v, other in zip(found, values[:i]) if other - value <= CLOSE * other]
        top, end, misfit = _twisted(diagonal, upper, value)
        best, most = None, -1.0
        for twist in np.argsort(misfit, kind="stable"):
            z = np.zeros(len(diagonal))
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -top[k] * z[k + 1]
            for k in range(twist, len(z) - 1):
                z[k + 1] = -end[k] * z[k]
            z /= np.linalg.norm(z)
            left = z - sum(((v @ z) * v for v in close), np.zeros(len(z)))
            if np.linalg.norm(left) > most:
                best, most = left, np.linalg.norm(left)
            if most > 0.1 or not close:
                break
        best = best / most
        best -= sum(((v @ best) * v for v in close), np.zeros(len(best)))
        found.append(best / np.linalg.norm(best))
    return np.array(found).reshape(len(found), len(diagonal))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass(frozen=True)
class Whitening:
    """Means, directions (a row each) and variances learned from ``n`` different vectors.

    ``sums`` are the exact sums of the vectors' integer components, ``total`` the variance of
    all dimensions together.
    """

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The whitened values of integer vectors, a column for each direction."""
        means = np.array([s / self.n for s in self.sums])
        return (rows - means) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """``n**2`` times the squared distances from the mean, exact; None beyond 64 bits."""
        most = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        if len(self.sums) * most**2 >= 2**63:
            rows = rows.astype(object)
        found = ((self.n * rows - np.array(self.sums, rows.dtype)) ** 2).sum(axis=1).tolist()
        return [x if x < 2**63 else None for x in found]


def _sums(points: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sums = 0, np.zeros(size, object)
        for batch in batches:
            rows = _rows(batch.column(0), size)
            small = int(np.abs(rows).max(initial=0)) * len(rows) < 2**63
            number, sums = number + len(rows), sums + (rows if small else rows.astype(object)).sum(axis=0)
        totals = [Decimal(int(x)) for x in (number, *sums)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(totals, pa.decimal128(38, 0))],
                                         ["place", "total"])

    totals = points.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    found = {r.place: int(r.total) for r in totals.collect()}  # one number per dimension
    return found.get(0, 0), [found.get(i + 1, 0) for i in range(size)]


def _triangle(points: DataFrame, size: int, means: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, reduced by blocks, by tasks and by groups of tasks."""
    schema = "part long, r array<double>"

    def row(part: int, r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), list_array([r.ravel()], pa.float64())], ["part", "r"])

    def by_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, _rows(batch.column(0), size) - means]), mode="r")
        yield row(TaskContext.get().partitionId(), r)

    def stacked(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        r = np.linalg.qr(_rows(group.column("r").combine_chunks(), size), mode="r")
        return pa.Table.from_batches([row(key[0].as_py(), r)])

    parts = points.rdd.getNumPartitions()
    triangles = points.mapInArrow(by_blocks, schema)
    while parts > 1:
        triangles = triangles.groupBy(F.expr(f"part div {GROUP}")).applyInArrow(stacked, schema)
        parts = -(-parts // GROUP)
    r = np.array([x for found in triangles.collect() for x in found.r]).reshape(-1, size)
    return np.vstack([r, np.zeros((max(size - len(r), 0), size))])


def fit(points: DataFrame, most: int) -> Whitening:
    """Learn up to ``most`` directions from ``points``, a stored table of one ``array<long>`` column.

    Its vectors are complete and of one length. Directions in which they do not differ are left
    out, so there are none for fewer than two different vectors.
    """
    first = points.first()
    size = len(first[0]) if first else 0
    n, sums = _sums(points, size) if size else (0, [])
    if n < 2:
        return Whitening(n, tuple(sums), np.zeros((0, size)), np.zeros(0), 0.0)
    triangle = _triangle(points, size, np.array([s / n for s in sums]))
    diagonal, upper, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > values[0] * (size * EPSILON) ** 2]
    return Whitening(n, tuple(sums), directions(diagonal, upper, values) @ right.T, values / n, float((triangle**2).sum()) / n)


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``points`` is from the identity, at its worst entry."""
    @F.arrow_udf("array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        return list_array(model.project(_rows(column, len(model.sums))), pa.float64())

    count = len(model.variances)
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    values = points.select(whiten(points.columns[0]).alias("w"))
    found = values.agg(F.count("*"), *[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max((abs(found[1 + at] - (i == j)) for at, (i, j) in enumerate(pairs)), default=0.0)


def whiten_vectors(vectors: DataFrame, most: int = 4, scale: int = 256) -> DataFrame:
    """Whitened values of every vector: a row for each vector and component.

    ``vectors`` has ``id`` and ``vector`` (an array of numbers); other columns are not kept.
    Components are rounded down to multiples of ``1 / scale`` and counted in these. Vectors that
    are NULL or hold a NULL or non-finite component take no part, nor do those whose length is
    not the commonest (the smaller of equally common ones). The directions are learned from each
    different vector once.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n`` (different vectors),
    ``deviation`` (see :meth:`Whitening.deviations`), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error``. There are no rows if all vectors are equal.
    """
    kind, spark = dict(vectors.dtypes)["id"], vectors.sparkSession
    whole = vectors.where(is_complete(F.col("vector").cast("array<double>"))).select(
        "id", F.transform(F.col("vector").cast("array<double>"), lambda c: F.floor(c * scale).cast("long")).alias("x"))
    usual = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = whole.where(F.size("x") == (usual["size"] if usual else 0))
    path = workspace.new_dir(spark, "different-vectors")
    whole.select("x").distinct().write.parquet(path)
    points = spark.read.parquet(path)
    model = fit(points, most)
    error, count = identity_error(points, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), len(model.sums))
            each = np.repeat(np.arange(len(rows)), count)
            repeated = lambda values: np.tile(values, len(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(repeated(np.arange(1, count + 1)), pa.int32()),
                 pa.array(np.full(len(each), model.n), pa.int64()),
                 pa.array(model.deviations(rows), pa.int64()).take(pa.array(each)), pa.array(model.project(rows).ravel()),
                 pa.array(repeated(model.variances / model.total)), pa.array(np.full(len(each), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return (whole if count else whole.limit(0)).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    table = read_table(spark, tables_dir, "embeddings")
    return whiten_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).withColumnRenamed(
        "id", "vec_id")
