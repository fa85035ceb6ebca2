"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components are eigenvectors of the covariance, found by a block Jacobi-Davidson method.
The covariance itself is never built: every product with it is one pass over the vectors,
in which each task centres its own and returns one small sum. The driver holds only a few
columns as long as a vector. From the subspace searched so far it takes the best
approximations (Rayleigh-Ritz), locks those whose residual is at the level of rounding, and
widens the subspace by solving each other one's correction equation with some MINRES steps,
all of them in the same passes.

Vectors are whole numbers, such as entries counted in 64ths. Sums over them are exact, so the
mean, and with it the centring, loses no digits however far the vectors lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import cut_lineage

#: Bytes of partial sums that reach the driver at once, at most.
PARTIAL_SUMS = 64 << 20


@dataclass(frozen=True)
class Whitening:
    """The fit: ``n`` vectors with sums ``total``; columns of ``components`` by falling variance."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """x - total / n: the whole part of the mean goes first, so that nothing is lost to its size."""
    whole = total // n
    return (x - whole) - (total - whole * n) / n


def covariance_product(vectors: DataFrame, n: int, total: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of ``vectors.x`` with some columns, in one pass."""

    def product(columns: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(columns.shape)
            for batch in (b for b in batches if b.num_rows):
                own = _centred(_entries(batch.column("x")), n, total)
                out += own.T @ (own @ columns)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sums"])

        tasks = max(16, PARTIAL_SUMS // columns.nbytes)
        parts = vectors.coalesce(tasks).mapInArrow(sums, "sums binary").collect()
        return np.sum([np.frombuffer(p.sums).reshape(columns.shape) for p in parts], axis=0) / n

    return product


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what ``columns`` add to the orthonormal ``against``."""
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        size = np.linalg.norm(columns, axis=0)
        columns = columns[:, size > 1e-12] / size[size > 1e-12]
    if not columns.shape[1]:
        return columns
    left, size, _ = np.linalg.svd(columns, full_matrices=False)
    left = left[:, size > 1e-10]
    return left - against @ (against.T @ left)


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, with a single product a step."""
    x, r = np.zeros_like(right), right.copy()
    p, s = r.copy(), apply(r)
    p_old = s_old = np.zeros_like(r)
    p_older = s_older = np.zeros_like(r)
    dot = lambda a, b: (a * b).sum(0)
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 1e-300)
    for step in range(steps):
        size = dot(s, s)
        x = x + over(dot(r, s), size) * p
        r = r - over(dot(r, s), size) * s
        if step == steps - 1:
            break
        p_older, s_older, p_old, s_old = p_old, s_old, p, s
        p, s = s_old, apply(s_old)
        for before_p, before_s in ((p_old, s_old), (p_older, s_older)):
            part = over(dot(s, before_s), dot(before_s, before_s))
            p, s = p - part * before_p, s - part * before_s
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int,
                       steps: int = 3, widest: int = 256, rounds: int = 200, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and eigenvectors of a symmetric matrix known by its products."""
    wanted = min(wanted, dimensions)
    block = min(dimensions, wanted + 8)
    widest = max(widest, 4 * block)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, block)))[0]
    image = product(basis)
    # Rounding in sums as long as a vector; no residual can be expected below it.
    level = 4 * np.sqrt(dimensions) * np.finfo(float).eps
    for _ in range(rounds):
        small = basis.T @ image
        values, inner = np.linalg.eigh((small + small.T) / 2)
        values, inner = values[::-1], inner[:, ::-1]
        ritz = basis @ inner[:, :wanted]
        residual = image @ inner[:, :wanted] - ritz * values[:wanted]
        open_ = np.linalg.norm(residual, axis=0) > level * max(values[0], np.finfo(float).tiny)
        if not open_.any() or basis.shape[1] >= dimensions:
            return values[:wanted], ritz
        if basis.shape[1] + open_.sum() > widest:
            kept = inner[:, : 2 * block]
            basis, image = basis @ kept, image @ kept
        away = lambda c, known=ritz: c - known @ (known.T @ c)
        shifted = lambda c, at=values[:wanted][open_]: away(product(away(c)) - at * away(c))
        more = _orthonormal(_minres(shifted, -away(residual[:, open_]), steps), basis)
        if not more.shape[1]:
            return values[:wanted], ritz
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
    raise ArithmeticError(f"no {wanted} eigenpairs to double precision in {rounds} rounds")


def fit_whitening(vectors: DataFrame, components: int = 16, x: str = "x") -> Whitening | None:
    """Fit on each distinct vector of whole numbers (array<long>) once; None without vectors.

    Null vectors, ones with null entries, and ones of another length than most take no part.
    Directions in which the vectors don't vary are no components, so there can be fewer than
    asked for, and none if all vectors are equal.
    """
    usable = vectors.select(F.col(x).alias("x")).where(F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0)).distinct()
    usable = cut_lineage(usable)
    most = usable.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "d").first()
    if most is None:
        return None
    usable, n, d = usable.where(F.size("x") == most.d), most.n, most.d
    sums = usable.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    total = np.array([r.total for r in sums], np.int64)
    product = covariance_product(usable, n, total)
    trace = usable.mapInArrow(_squares(n, total), "squares double").agg(F.sum("squares")).first()[0] / n
    values, vectors_ = leading_eigenpairs(product, d, components)
    real = values > trace * d * np.finfo(float).eps
    values, vectors_ = values[real], vectors_[:, real]
    error = 0.0
    if len(values):
        white = vectors_ / np.sqrt(values)
        error = float(np.abs(white.T @ product(white) - np.eye(len(values))).max())
    return Whitening(n, total, vectors_, values, values / trace if len(values) else values, error)


def _squares(n: int, total: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            yield pa.RecordBatch.from_arrays([pa.array([float((_centred(_entries(batch.column("x")), n, total) ** 2).sum())])], names=["squares"])

    return run


def whiten(vectors: DataFrame, fit: Whitening, vec_id: str = "vec_id", x: str = "x") -> DataFrame:
    """Every vector's ``deviation`` and ``whitened`` entries: vec_id, deviation, whitened (array<double>).

    The deviation is the exact sum of (n * x - total)^2, null where it exceeds a long. Repeated
    rows stay; vectors that can't take part in a fit are left out.
    """
    scale, n, total = fit.components / np.sqrt(fit.variances), fit.n, fit.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            own = _entries(batch.column("x"))
            away = own * n - total
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            white = _centred(own, n, total) @ scale
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((away * away).sum(1), mask=~fits), lists], names=["vec_id", "deviation", "whitened"])

    own = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(x).alias("x"))
    own = own.where((F.size("x") == len(total)) & F.forall("x", lambda v: v.isNotNull()))
    return own.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
