"""Whitened principal components of vectors, from a covariance that Spark adds up.

Tasks send only sums, a matrix each. The eigenvectors start as single-precision
ones. Refinement in extended precision then corrects all of them at once by matrix
products, after Ogita and Aishima; eigenvectors whose eigenvalues are too close
to tell apart that way are first separated by solving for their subspace alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become whole numbers: STEPS to a unit, counted from ORIGIN.
STEPS, ORIGIN = 64, 1_000_000
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0**53


@dataclass(frozen=True)
class Moments:
    """``rows`` vectors, their exact ``sums`` and, around the whole numbers ``centre``, their ``covariance``."""

    rows: int
    sums: np.ndarray
    centre: np.ndarray
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, without loss from the size of either."""
        return (x - self.centre) - ((self.sums - self.rows * self.centre) / self.rows)


@dataclass(frozen=True)
class Whitening:
    """``ways``: a column for each component, by falling ``variance``; ``share`` is its part of the total."""

    moments: Moments
    ways: np.ndarray
    variance: np.ndarray
    share: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.moments.centred(x) @ self.ways / np.sqrt(self.variance)


def _measured(a: np.ndarray, x: np.ndarray, size: float):
    """``x`` by falling eigenvalue, the eigenvalues, what it lacks to be orthogonal, ``x.T a x``, and how far off it all is."""
    off, inner = np.eye(len(a)) - x.T @ x, x.T @ a @ x
    values = np.diag(inner) / (1 - np.diag(off))
    order = np.argsort(-values, kind="stable")
    x, values, off, inner = x[:, order], values[order], off[np.ix_(order, order)], inner[np.ix_(order, order)]
    return x, values, off, inner, float(np.linalg.norm((inner - np.diag(values)).astype(float)) + size * np.linalg.norm(off.astype(float)))


def refine(matrix: np.ndarray, ways: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric ``matrix`` to double precision, from approximate eigenvectors.

    Each round about doubles the right digits; it ends when rounding lets no more improve.
    """
    a, x, before = matrix.astype(np.longdouble), ways.astype(np.longdouble), np.inf
    best = np.zeros(len(a)), np.eye(len(a))
    size = float(np.linalg.norm(matrix, 2))
    while True:
        x, values, off, inner, wrong = _measured(a, x, size)
        if not wrong < before / 2:
            break
        before, best = wrong, (values.astype(float), (x + x @ off / 2).astype(float))
        # A correction is off by its own square; where that would be no gain, the subspace is solved instead.
        close = 2 * np.sqrt(wrong * size)
        groups = np.concatenate([[0], np.cumsum(values[:-1] - values[1:] > close)])
        for own in np.split(np.arange(len(a)), np.flatnonzero(np.diff(groups)) + 1):
            if len(own) > 1:
                block = inner[np.ix_(own, own)] - values[own].mean() * (np.eye(len(own)) - off[np.ix_(own, own)])
                x[:, own] = x[:, own] @ np.linalg.eigh(block.astype(float))[1][:, ::-1]
        x, values, off, inner, _ = _measured(a, x, size)
        gap, near = values[None, :] - values[:, None], groups[None, :] == groups[:, None]
        x = x + x @ np.where(near, off / 2, (inner + values[None, :] * off) / np.where(near, 1, gap))
    return best


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors; single precision first, then refined."""
    scale = np.abs(covariance).max() or 1.0
    values, ways = refine(covariance / scale, np.linalg.eigh((covariance / scale).astype(np.float32))[1])
    return values * scale, ways


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that are NULL or hold a NULL or non-finite component."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda v: v.cast("double")).alias("embedding"))
    return rows.where(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors in the batch: the length, which rows have it, and their whole numbers."""
    column = batch.column(1)
    ends = column.offsets.to_numpy()
    values, length = column.values.to_numpy(zero_copy_only=False), np.diff(ends)
    for size in np.unique(length[length > 0]).tolist():
        which = np.flatnonzero(length == size)
        whole = np.floor(STEPS * values[ends[which][:, None] + np.arange(size)])
        if np.abs(whole).max() > EXACT:
            raise ValueError(f"components beyond {EXACT / STEPS:g} can't be counted exactly")
        yield size, which, whole.astype(np.int64) + ORIGIN


def _added(vectors: DataFrame, part: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of the matrices ``part(length, x)`` over all vectors, for each length of vectors.

    A task sends each row of its sum once, and Spark adds equal rows up.
    """
    def sums(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _by_length(batch):
                total[size] = total.get(size, 0) + part(size, x)
        for size, matrix in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(matrix), size)), pa.array(np.arange(len(matrix))), pa.array([r.tobytes() for r in matrix], pa.binary())], ["size", "row", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        together = sum(np.frombuffer(r, kind) for r in rows["sums"].to_pylist())
        return rows.slice(0, 1).set_column(2, "sums", pa.array([together.tobytes()], pa.binary()))

    kind = part(1, np.zeros((1, 1), np.int64)).dtype
    schema = "size long, row long, sums binary"
    rows = vectors.mapInArrow(sums, schema).groupBy("size", "row").applyInArrow(add, schema).collect()
    found: dict[int, dict[int, np.ndarray]] = {}
    for r in rows:
        found.setdefault(r["size"], {})[r["row"]] = np.frombuffer(r["sums"], kind)
    return {size: np.stack([own[k] for k in range(len(own))]) for size, own in found.items()}


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Of every length of vectors in the rows of :func:`sound_vectors`; two passes, the second around the mean."""
    first = _added(vectors, lambda size, x: np.concatenate([[len(x)], x.sum(axis=0)])[None])
    centre = {size: (own[0, 1:] + own[0, 0] // 2) // own[0, 0] for size, own in first.items()}

    def products(size: int, x: np.ndarray) -> np.ndarray:
        apart = (x - centre.get(size, 0)).astype(float)
        return apart.T @ apart

    second = _added(vectors, products)
    found = {}
    for size, own in first.items():
        rows, sums = int(own[0, 0]), own[0, 1:]
        rest = (sums - rows * centre[size]) / rows
        found[size] = Moments(rows, sums, centre[size], second[size] / rows - np.outer(rest, rest))
    return found


def fit_whitening(vectors: DataFrame, components: int = 32) -> dict[int, Whitening]:
    """For every length of vectors, its first ``components`` directions; those without variance are left out."""
    found = {}
    for size, own in moments(vectors).items():
        variance, ways = eigen(own.covariance)
        total = float(np.trace(own.covariance))
        used = np.flatnonzero(variance[:components] > 1e-12 * max(total, 1e-300))
        found[size] = Whitening(own, ways[:, used], variance[used], variance[used] / max(total, 1e-300))
    return found


def identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the whitened vectors' covariance is from the identity, measured on all of them."""
    def products(size: int, x: np.ndarray) -> np.ndarray:
        if size not in models:
            return np.zeros((1, 1))
        white = np.concatenate([np.ones((len(x), 1)), models[size].apply(x)], axis=1)
        return white.T @ white

    errors = {}
    for size, sums in _added(vectors, products).items():
        mean = sums[0, 1:] / sums[0, 0]
        away = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean) - np.eye(len(mean))
        errors[size] = float(np.abs(away).max(initial=0))
    return errors


def _deviations(own: Moments, x: np.ndarray) -> list[int]:
    """The exact sum over all dimensions of the squares of ``rows * x - sums``."""
    apart = own.rows * x - own.sums
    if float((apart.astype(float) ** 2).sum(axis=1).max()) < 2.0**62:
        return (apart * apart).sum(axis=1).tolist()
    return [sum(v * v for v in row) for row in apart.tolist()]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every sound row of ``vectors`` (``vec_id, embedding``).

    Each component of a vector is first rounded down to a 64th. ``n`` is the number of vectors the
    directions come from, ``deviation`` the exact sum of squares of ``n`` times the distance from the
    mean in 64ths, ``whitened`` the vector along each direction in standard deviations, ``explained``
    each direction's share of the variance. Vectors that are NULL or hold a NULL or non-finite
    component are left out, and so are empty ones. Vectors of each length have directions of their
    own. Equal vectors have no direction: ``whitened`` is then empty. Repeated rows each count.
    """
    rows = sound_vectors(vectors)
    models = fit_whitening(rows, components)
    errors = identity_errors(rows, models)

    def project(batches):
        for batch in batches:
            for size, which, x in _by_length(batch):
                own = models[size]
                white, many = own.apply(x), len(which)
                ends = pa.array(np.arange(many + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(which)), pa.array(np.full(many, own.moments.rows)),
                    pa.array(_deviations(own.moments, x), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.reshape(-1))),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(own.share, many))), pa.array(np.full(many, errors[size])),
                ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
