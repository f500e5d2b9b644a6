"""Whitened coordinates of vectors along the directions in which they vary most.

The directions are eigenvectors of the covariance, which is never built. A Jacobi-Davidson search asks
only for products of the covariance with a few columns, and each product is one pass over the stored
vectors: every task centres its rows, multiplies them out and returns one small matrix. The search
keeps the best approximations in a small subspace, widens it by corrections from an inner MINRES, and
locks directions one by one when their residual is at the limit of double precision.

Vectors are rounded down to 256ths first, and equal ones count once for the covariance, so copies do
not pull the directions towards themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.llm.storage import stored

#: Directions searched for beyond those wanted: they keep near eigenvalues apart.
SPARE = 12
#: Inner steps of each correction, and how many times the searched directions the subspace may hold.
#: Both were chosen for few passes over the data.
STEPS, HELD = 3, 6
EPS = float(np.finfo(float).eps)
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, rhs: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``rhs``, by one product a step for all of them."""
    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1.0)

    size = np.linalg.norm(rhs, axis=0)
    x, old, v = np.zeros_like(rhs), np.zeros_like(rhs), rhs / safe(size)
    w_old, w = np.zeros_like(rhs), np.zeros_like(rhs)
    beta, eta, rest = np.zeros(rhs.shape[1]), size.copy(), size.copy()
    c_old, c, s_old, s = (np.full(rhs.shape[1], value) for value in (1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        # Lanczos step, then one rotation of the tridiagonal system.
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p -= v * alpha + old * beta
        beta_new = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        gamma = safe(np.hypot(delta, beta_new))
        above, far = s * alpha + c_old * c * beta, s_old * beta
        c_old, s_old, c, s = c, s, delta / gamma, beta_new / gamma
        w_old, w = w, (v - w_old * far - w * above) / gamma
        going = rest > tolerance * size
        x += np.where(going, c * eta, 0) * w
        eta, rest = -s * eta, rest * np.abs(s)
        old, v, beta = v, p / safe(beta_new), beta_new
        if not (rest > tolerance * size).any():
            break
    return x


def leading_directions(product: Product, size: int, wanted: int, seed: int = 7, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors (columns) of a positive semidefinite matrix known by its products.

    Directions without variance are left out. Raises ``ArithmeticError`` if residuals stay above double precision.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    image = product(basis)
    for _ in range(rounds):
        small = basis.T @ image
        value, turn = np.linalg.eigh((small + small.T) / 2)
        value, turn = value[::-1][:width], turn[:, ::-1][:, :width]
        ritz, ritz_image = basis @ turn, image @ turn
        residual = ritz_image - ritz * value
        limit = 8 * size * EPS * max(value[0], 0)
        unlocked = np.flatnonzero(np.linalg.norm(residual, axis=0) > limit)
        if not (unlocked < wanted).any():
            some = value[:wanted] > size * limit
            return value[:wanted][some], ritz[:, :wanted][:, some]

        def outside(t: np.ndarray) -> np.ndarray:
            return t - ritz @ (ritz.T @ t)

        def corrected(t: np.ndarray) -> np.ndarray:
            t = outside(t)
            return outside(product(t) - t * value[unlocked])

        found = minres(corrected, outside(-residual[:, unlocked]), STEPS, 0.1)
        if basis.shape[1] + len(unlocked) > min(size, HELD * width):
            basis, image = ritz, ritz_image
        for _ in range(2):
            found = found - basis @ (basis.T @ found)
            found = np.linalg.qr(found)[0][:, : size - basis.shape[1]]
        basis, image = np.hstack([basis, found]), np.hstack([image, product(found)])
    raise ArithmeticError("the directions did not reach double precision")


def _added_up(rows: DataFrame, column: str, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of ``work(matrix of rows)``, flattened; Spark adds the parts up, so the result alone reaches the driver."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = work(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    found = rows.select(column).mapInArrow(part, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distances of ``n * x`` from ``sums``; null where 64 bits cannot hold one."""
    far = int(np.abs(x).max(initial=0)) * n + int(np.abs(sums).max(initial=0))
    if far * far * x.shape[1] < 2**63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and direction.

    ``component`` counts from 1 by falling variance. ``n`` is the number of distinct vectors and ``deviation``
    the exact squared distance of ``n`` times the rounded vector from their sum. ``whitened`` has variance 1 and
    no correlation between components over the distinct vectors; ``identity_error`` is the largest entry by which
    their covariance misses that. ``explained`` is the direction's share of the whole variance.

    Vectors that are null, empty or hold null or non-finite entries have no rows. Repeated rows and ids stay.
    Vectors of different lengths are different spaces, each with its own directions. Directions without variance
    are left out, so a single distinct vector or an empty table gives no rows.
    """
    spark = vectors.sparkSession
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rounded = F.transform(vector, lambda c: F.floor(c.cast("double") * 256))
    rows = stored(vectors.filter(entry_ok & (F.size(vector) > 0)).select(F.col(vec_id).alias("vec_id"), rounded.alias("x")), "rounded")
    lengths = [r[0] for r in rows.select(F.size("x").alias("k")).distinct().orderBy("k").collect()]
    distinct = stored(rows.select("x").distinct(), "distinct")
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    out = spark.createDataFrame([], schema)
    for length in lengths:
        some = F.size("x") == length
        found = _fit(distinct.filter(some), length, components)
        out = out.union(rows.filter(some).mapInArrow(_writer(*found), schema))
    return out


def _fit(distinct: DataFrame, length: int, components: int) -> tuple:
    counted = _added_up(distinct, "x", lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = x - mean
            return y.T @ (y @ columns)

        return _added_up(distinct, "x", part, "double").reshape(columns.shape) / n

    value, direction = leading_directions(product, length, components)
    scale = direction / np.sqrt(value)

    def spread(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scale
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0), [((x - mean) ** 2).sum()]])

    k = len(value)
    checked = _added_up(distinct, "x", spread, "double") / n
    centre = checked[k * k : -1]
    error = np.abs(checked[: k * k].reshape(k, k) - np.outer(centre, centre) - np.eye(k)).max(initial=0)
    return sums, n, scale, value / (checked[-1] or 1), float(error)


def _writer(sums: np.ndarray, n: int, scale: np.ndarray, explained: np.ndarray, error: float) -> Callable:
    k = len(explained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column(1))
            rows = len(x)
            each = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                pa.array(_squares(x, n, sums), pa.int64()).take(pa.array(each)), pa.array(((x - sums / n) @ scale).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return write
