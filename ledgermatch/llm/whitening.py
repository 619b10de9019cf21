"""Whiten embeddings: decorrelated components of unit variance.

Spark adds up the mean and the covariance of all vectors. The eigenvectors of that small
matrix come from FEAST: solves with the shifted matrix at points of a complex contour
project onto the eigenvalues inside it, and a Rayleigh-Ritz step extracts them. Inertia
counts, the signs of a factorisation's pivots, say how many eigenvalues an interval holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers that stand for a vector's entries: SCALE times the entry, plus SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries of a size that no longer fits such a number.
TOO_LARGE = 2.0**53
#: Points on the upper half of the contour, eigenvalues sought at once, and most rounds.
POINTS, AT_ONCE, ROUNDS = 8, 12, 30
#: Eigenvalues below this share of the greatest count as zero.
RANK = 1e-12


def below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots
    of its symmetric elimination, with two-row pivots where one would be too small."""
    a = matrix - shift * np.eye(len(matrix))
    negative, growth = 0, (1 + 17**0.5) / 8
    while len(a):
        n = len(a)
        off = np.abs(a - np.diag(np.diag(a)))
        top, large = np.abs(np.diag(a)).max(), off.max()
        if top == 0 and large == 0:
            break
        if top >= growth * large:
            first = [int(np.abs(np.diag(a)).argmax())]
            negative += int(a[first[0], first[0]] < 0)
        else:
            first = list(map(int, np.unravel_index(off.argmax(), off.shape)))
            negative += 1  # such a pair of rows has one eigenvalue of each sign
        rest = np.setdiff1d(np.arange(n), first)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, first)] @ np.linalg.solve(a[np.ix_(first, first)], a[np.ix_(first, rest)])
    return negative


def _intervals(matrix: np.ndarray, low: float, high: float, at_once: int) -> list[tuple[float, float, int]]:
    """Cut [low, high) until each part holds at most ``at_once`` eigenvalues, or is too
    narrow to cut; parts without any are left out."""
    found, open_ = [], [(low, high, below(matrix, low), below(matrix, high))]
    while open_:
        a, b, under_a, under_b = open_.pop()
        if under_b - under_a <= at_once or b - a <= 1e-10 * high:
            if under_b > under_a:
                found.append((a, b, under_b - under_a))
            continue
        middle = (a + b) / 2
        under = below(matrix, middle)
        open_ += [(a, middle, under_a, under), (middle, b, under, under_b)]
    return found


def _feast(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """A basis of the eigenvectors whose ``count`` eigenvalues lie in [low, high)."""
    n, size = len(matrix), min(len(matrix), count + count // 2 + 2)
    centre, radius = (low + high) / 2, (high - low) / 2
    node, weight = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 - node))
    basis = np.random.default_rng(n).normal(size=(n, size))
    for _ in range(ROUNDS):
        projected = np.zeros((n, size))
        for w, t in zip(weight, turn):
            solved = np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, basis)
            projected += w / 2 * radius * (t * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.argsort(np.abs(values - centre))[:count]
        wrong = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if wrong.max() <= 1e-14 * n * max(abs(low), abs(high)):
            break
    return basis[:, inside]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``most`` eigenvalues above zero of a covariance matrix, falling, and
    their unit eigenvectors as columns."""
    high = np.abs(matrix).sum(1).max(initial=0) * (1 + 1e-9)
    if not high:
        return np.empty(0), np.empty((len(matrix), 0))
    low, top = high * RANK, high
    above = lambda shift: len(matrix) - below(matrix, shift)
    if above(low) > most:  # the lowest interval begins just under the last one wanted
        while top - low > 1e-3 * top and above(low) > most:
            middle = (low + top) / 2
            low, top = (middle, top) if above(middle) >= most else (low, middle)
    wanted = above(low)
    basis = [_feast(matrix, *part) for part in _intervals(matrix, low, high, AT_ONCE)]
    basis = np.linalg.qr(np.concatenate(basis, 1))[0] if basis else np.empty((len(matrix), 0))
    if basis.shape[1] != wanted:
        raise ArithmeticError(f"{wanted} eigenvalues counted, {basis.shape[1]} found")
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:most]
    return values[order], basis @ mix[:, order]


def _numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(column), -1) + SHIFT


def _sum_rows(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray], kind: type) -> np.ndarray | None:
    """The sum of an array per batch of vectors over all batches, added up within tasks,
    then in groups of tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = rows_of(batch.column("embedding"))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, kind) for x in table.column("part").to_pylist())
        return pa.table({"part": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.select("embedding").mapInArrow(add, "part binary").withColumn("share", F.pmod(F.spark_partition_id(), F.lit(64)))
    rows = parts.groupBy("share").applyInArrow(merge, "part binary").collect()
    return sum(np.frombuffer(r.part, kind) for r in rows) if rows else None


def _exact_squares(deviation: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers by row; null where one doesn't fit a long."""
    fits = (deviation.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
    return pa.array((deviation**2).sum(1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector on up to ``components`` principal components, scaled to unit variance.

    Entries c count as the whole number floor(64 c) + 1,000,000. Rows whose vector is null
    or empty, holds a null or non-finite entry or one of 2**53 or more are left out; so are
    vectors of another length than the greatest length found. Every other row is fitted on
    and returned once per component whose eigenvalue isn't zero, so equal vectors alone
    give no rows: ``vec_id``, ``component`` (1 has the greatest eigenvalue), ``n`` (vectors
    fitted on), ``deviation`` (the squared distance from the mean, times n squared, exact;
    null beyond a long), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the result, measured over all vectors,
    is from the identity matrix).

    The Spark driver holds matrices as wide as a vector, whatever the number of rows.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < TOO_LARGE))
    vectors = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & usable)
    length = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    vectors = vectors.where(F.size("embedding") == length)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

    totals = _sum_rows(vectors, lambda x: np.append(_numbers(x).sum(0), len(x)), np.int64)
    if totals is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sums, n = totals[:-1], int(totals[-1])

    def centred(column: pa.Array) -> np.ndarray:
        # n x - sum, through the distance from the rounded mean, which keeps numbers small
        return (_numbers(column) - sums // n) * n - sums % n

    def squares(column: pa.Array) -> np.ndarray:
        rows = centred(column) / n
        return (rows.T @ rows).ravel()

    covariance = _sum_rows(vectors, squares, float).reshape(length, length) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, min(components, length))
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)
    width = len(values)
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    def moments(column: pa.Array) -> np.ndarray:
        rows = centred(column) / n @ scaled
        return np.concatenate([rows.sum(0), (rows.T @ rows).ravel()])

    found = _sum_rows(vectors, moments, float) / n
    found = found[width:].reshape(width, width) - np.outer(found[:width], found[:width])
    error = float(np.abs(found - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                deviation, rows = centred(part.column("embedding")), len(part)
                each = pa.array(np.repeat(np.arange(rows), width))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").cast(pa.int64()).take(each),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * width, n)),
                    _exact_squares(deviation).take(each),
                    pa.array((deviation / n @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * width, error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
