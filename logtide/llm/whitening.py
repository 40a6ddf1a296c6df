"""Whitening of embeddings through singular values of their triangular factor.

The centred vectors are never multiplied with each other, which would square their
condition.  Instead

1. blocks of rows are reduced side by side to triangular factors, and these again,
   until one factor ``R`` of the whole table is left (``triangular_factor``);
2. Householder reflections make ``R`` bidiagonal (``bidiagonalise``);
3. the differential qd algorithm with shifts finds the squared singular values to high
   relative accuracy (``squared_singular_values``);
4. twisted factorisations give each value's direction (``directions``).

Entries are read as whole numbers of ``1 / SCALE``, so sums over the table are exact and
no result depends on how the rows are dealt.  Equal vectors count once in the fit.

Defined results: vectors that are null, hold a null, are not finite or reach ``LIMIT``
are left out, and so are vectors of another length than most (of two equally frequent
lengths, the greater counts); directions without variance are no components, so a
table of fewer than two different vectors has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize

SCALE = 64
OFFSET = 1_000_000
LIMIT = float(1 << 40)
COMPONENTS = 16
FAN_IN = 16  # triangular factors that one task reduces to one
EPS = float(np.finfo(float).eps)


def whole_numbers(vector: str) -> Column:
    """A vector's entries as whole numbers of ``1 / SCALE``, or null if the vector can't be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


# ------------------------------------------------------------ numbers of the fit


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector; ``total`` holds the exact sums over the fit list."""

    n: int
    total: list[int]
    axes: np.ndarray  # a column per component, divided by its standard deviation
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.total) @ self.axes


def _from_sum(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """``n * x - total``, exact: as long as 64 bits hold it and its square sum, else as Python integers."""
    span = n * int(np.abs(x).max(initial=0)) + max(map(abs, total), default=0)
    if span < 2**62:
        found = n * x - np.array(total, np.int64)
        if float(np.abs(found).max(initial=0)) ** 2 * len(total) < 2**62:
            return found
    return n * x.astype(object) - np.array(total, object)


def centred(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """``x`` less the mean, rounded once."""
    return (_from_sum(x, n, total) / n).astype(float)


def deviations(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """The exact square sums of ``n * x - total``; null where no 64-bit integer can hold them."""
    return [v if v < 2**63 else None for v in (_from_sum(x, n, total) ** 2).sum(axis=1).tolist()]


def exact_totals(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sums of their entries, added up exactly."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch, "x").astype(object).sum(axis=0).tolist()
                rows = [*enumerate(sums), (-1, batch.num_rows)]
                yield pa.RecordBatch.from_pydict(
                    {"place": pa.array([r[0] for r in rows], pa.int32()), "part": pa.array([str(r[1]) for r in rows])}
                )

    parts = fit.select("x").mapInArrow(summed, "place int, part string")
    sums = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    return (int(sums[0]["total"]), [int(r["total"]) for r in sums[1:]]) if sums else (0, [])


def triangular_factor(fit: DataFrame, n: int, total: list[int]) -> np.ndarray:
    """``R`` of the centred fit list: at most as many rows as a vector has entries."""
    width = len(total)

    def reduced(batches: Iterator[pa.RecordBatch], rows_of) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                factor = np.linalg.qr(np.concatenate([factor, rows_of(batch)]), mode="r")
        rows = pa.array(list(factor), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_pydict({"r": rows})

    first = fit.select("x").mapInArrow(lambda b: reduced(b, lambda x: centred(_matrix(x, "x"), n, total)), "r array<double>")
    parts, factors = fit.rdd.getNumPartitions(), materialize(first, "triangular-factors")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        fewer = factors.coalesce(parts).mapInArrow(lambda b: reduced(b, lambda x: _matrix(x, "r")), "r array<double>")
        factors = materialize(fewer, "triangular-factors")
    found = np.array([r["r"] for r in factors.collect()]).reshape(-1, width)  # one triangle
    return np.linalg.qr(np.concatenate([found, np.zeros((width, width))]), mode="r")


# -------------------------------------------------------- singular directions of R


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' matrix W``, and ``W``."""
    a, size = matrix.astype(float).copy(), len(matrix)
    w = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix without a zero on its diagonal, falling.

    Each step first makes a plain qd transform.  Its intermediate values are the
    inverse diagonal of the inverse product, whose trace bounds the smallest value
    from below; the next transform takes this bound off, so that no value turns
    negative and none loses digits.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shift = [], 0.0

    def transform(by: float) -> tuple[list[float], list[float], list[float]] | None:
        d, new_q, new_e, seen = q[0] - by, [], [], []
        for k in range(len(e)):
            seen.append(d)
            top = d + e[k]
            ratio = q[k + 1] / top
            new_q.append(top)
            new_e.append(e[k] * ratio)
            d = d * ratio - by
            if d <= 0:
                return None
        return [*new_q, d], new_e, [*seen, d]

    while q:
        if len(q) == 1 or e[-1] <= (10 * EPS) ** 2 * (shift + q[-1]):
            found.append(q.pop() + shift)
            del e[-1:]
            continue
        q, e, seen = transform(0.0)
        bound = (1 - 4 * EPS * len(q)) / sum(1 / d for d in seen)
        lower = transform(bound) if bound > EPS * shift else None
        if lower is not None:
            q, e, _ = lower
            shift += bound
    return np.sort(found)[::-1]


def directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for these squared singular values, one per column.

    The matrix less a value is factorised from above and from below; the two are
    joined where the remaining pivot is smallest, and from there the vector
    follows by multiplication alone.  Vectors of values too close to be told apart
    are made orthogonal; one that nearly vanishes by this is sought again by
    inverse iteration.
    """
    size = len(diagonal)
    pivots, lower = diagonal**2, np.append(above / diagonal[:-1], 0.0)
    tiny = EPS**2 * float(np.max(squares, initial=0.0)) + np.finfo(float).tiny
    product = np.diag(pivots + np.append(0.0, above**2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    found = np.zeros((size, len(squares)))
    for k, square in enumerate(squares):
        down, up = np.empty(size), np.empty(size)  # pivots from above and from below
        left, right = np.zeros(size), np.zeros(size)
        s, p = np.empty(size), np.empty(size)
        s[0] = -square
        for i in range(size - 1):
            down[i] = s[i] + pivots[i] or tiny
            left[i] = pivots[i] * lower[i] / down[i]
            s[i + 1] = left[i] * lower[i] * s[i] - square
        down[-1] = s[-1] + pivots[-1] or tiny
        p[-1] = pivots[-1] - square
        for i in range(size - 2, -1, -1):
            up[i + 1] = pivots[i] * lower[i] ** 2 + p[i + 1] or tiny
            ratio = pivots[i] / up[i + 1]
            right[i] = lower[i] * ratio
            p[i] = p[i + 1] * ratio - square
        gaps = s + p + square
        twist = int(np.argmin(np.abs(gaps)))
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -left[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -right[i] * z[i]
        z /= np.linalg.norm(z)
        found[:, k] = _apart(z, found[:, :k][:, np.abs(squares[:k] - square) <= 1e-3 * square], product, square)
    return found


def _apart(z: np.ndarray, near: np.ndarray, product: np.ndarray, square: float) -> np.ndarray:
    """``z`` made orthogonal to the columns of ``near``; where little is left of it, inverse iteration finds another."""
    random = np.random.default_rng(near.shape[1])
    for _ in range(20):
        rest = z - near @ (near.T @ z)
        if np.linalg.norm(rest) > 0.5:
            break
        start = random.standard_normal(len(z))
        shifted = product - square * (1 + 8 * EPS) * np.eye(len(z))
        for _ in range(3):
            start = np.linalg.solve(shifted, start - near @ (near.T @ start))
            start /= np.linalg.norm(start)
        z = start
    rest -= near @ (near.T @ rest)
    return rest / np.linalg.norm(rest)


def principal_axes(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest squared singular values of ``factor`` and their right singular vectors, as columns."""
    diagonal, above, w = bidiagonalise(factor)
    size = float(np.abs(factor).max(initial=0.0)) * len(factor)
    if not size:
        return np.zeros(0), np.zeros((len(factor), 0))
    floor = EPS * size  # what rounding leaves of a zero
    diagonal = np.where(np.abs(diagonal) < floor * EPS, floor * EPS, diagonal)
    squares = squared_singular_values(diagonal, above)
    squares = squares[squares > floor**2][:count]
    return squares, w @ directions(diagonal, above, squares)


# ------------------------------------------------------------------ the operator


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id, x`` of all vectors that can be used, entries as whole numbers."""
    read = vectors.select("vec_id", whole_numbers(vector).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    usual = read.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return read.where(F.size("x") == (0 if usual is None else usual["width"]))


def fit(x: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """The whitening of the distinct vectors ``x``, and how far their whitened covariance is from the identity."""
    distinct = materialize(x.select("x").groupBy("x").agg(F.lit(1).alias("one")).select("x"), "fit-list")
    n, total = exact_totals(distinct)
    if not n:
        return Whitening(0, total, np.zeros((0, 0)), np.zeros(0)), 0.0
    factor = triangular_factor(distinct, n, total)
    squares, axes = principal_axes(factor, components)
    found = Whitening(n, total, axes * np.sqrt(n / squares), squares / (factor**2).sum() if len(squares) else squares)
    count = len(squares)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = found.apply(_matrix(batch, "x")) if batch.num_rows else np.zeros((0, count))
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(count * count), pa.int32()), "part": pa.array((white.T @ white).ravel())})

    sums = distinct.mapInArrow(products, "place int, part double").groupBy("place").agg(F.sum("part").alias("sum")).orderBy("place").collect()
    covariance = np.array([r["sum"] for r in sums]).reshape(count, count) / n
    return found, float(np.abs(covariance - np.eye(count)).max(initial=0.0))


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector and component.

    ``deviation`` is the exact square sum of ``n`` times the vector less the sum of
    the fit list, ``explained`` the component's share of the whole variance.
    """
    x = usable_vectors(vectors, vector)
    model, error = fit(x, components)
    count = len(model.explained)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            rows, values = np.repeat(np.arange(batch.num_rows), count), _matrix(batch, "x")
            far = pa.array(deviations(values, model.n, model.total), pa.int64())
            columns = {
                "vec_id": batch["vec_id"].take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(rows), model.n, np.int64)),
                "deviation": far.take(pa.array(rows)),
                "whitened": pa.array(model.apply(values).ravel()),
                "explained": pa.array(np.tile(model.explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(rows), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(
        whitened,
        f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    )
