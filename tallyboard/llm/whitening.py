"""Whiten embeddings along the leading eigenvectors of their covariance.

The covariance matrix is never formed.  A block Jacobi-Davidson search asks only
for its product with a few vectors, and each product is one distributed pass over
the centred vectors.  Entries are first rounded to integers, so counts, sums and
deviations are exact and do not depend on how Spark cuts the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch

#: An entry c becomes the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Residual, relative to the largest eigenvalue, at which an eigenvector counts as exact.
PRECISION = 2e-15
#: MINRES steps that each correction gets; every step is one pass over the data.
INNER_STEPS = 3

Product = Callable[[np.ndarray], np.ndarray]


def _correction(product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of P(A - value)P t = -residual, where P removes the directions ``known``.

    MINRES for all right-hand sides side by side, so that a step costs one product.
    The Lanczos vectors are few and stay at hand, and the residual is minimised over
    them at the end.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    count = residuals.shape[1]
    start = project(-residuals)
    length = np.linalg.norm(start, axis=0)
    krylov = [start / np.maximum(length, 1e-300)]
    band = np.zeros((count, steps + 1, steps))
    for k in range(steps):
        new = project(product(krylov[k]) - krylov[k] * values)
        for j in range(k + 1):
            band[:, j, k] = np.sum(krylov[j] * new, axis=0)
            new -= krylov[j] * band[:, j, k]
        band[:, k + 1, k] = np.linalg.norm(new, axis=0)
        krylov.append(new / np.maximum(band[:, k + 1, k], 1e-300))
    out = np.zeros_like(start)
    for i in range(count):
        weights = np.linalg.lstsq(band[i], length[i] * np.eye(steps + 1)[0], rcond=None)[0]
        out[:, i] = np.stack([v[:, i] for v in krylov[:steps]], axis=1) @ weights
    return out


def _independent(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` that are not in the span of ``known``."""
    for _ in range(2):
        new = new - known @ (known.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenpairs(product: Product, size: int, wanted: int, steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric operator.

    Each round takes the best approximations from the current subspace, locks those
    whose residuals have reached double precision, and widens the subspace by a
    correction for each of the others.  The search also ends when the subspace is
    the whole space or rounding leaves nothing to add.
    """
    wanted = min(wanted, size)
    locked, found = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(11).normal(size=(size, wanted)))[0]
    image = product(basis)
    while True:
        inside = basis.T @ image
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image - basis * values
        left = wanted - len(found)
        largest = max([*found, values[0], 0.0])
        exact = np.linalg.norm(residuals[:, :left], axis=0) <= PRECISION * np.sqrt(size) * largest
        ready = left if exact.all() else int(np.argmin(exact))
        whole = basis.shape[1] + len(found) >= size
        new = np.zeros((size, 0))
        if ready < left and not whole:
            aim = slice(ready, left)
            known = np.hstack([locked, basis[:, :left]])
            new = _correction(product, values[aim], residuals[:, aim], known, steps)
            new = _independent(new, np.hstack([locked, basis]))[:, :size - basis.shape[1] - len(found)]
        if not new.shape[1]:
            ready = left
        locked, found = np.hstack([locked, basis[:, :ready]]), np.append(found, values[:ready])
        if len(found) == wanted:
            order = np.argsort(-found, kind="stable")
            return found[order], locked[:, order]
        # A long search starts again from its best directions, so the subspace stays small.
        keep = slice(ready, ready + 3 * wanted)
        basis, image = np.hstack([basis[:, keep], new]), np.hstack([image[:, keep], product(new)])


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` distinct vectors with sums ``sums``, and the components with their eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the whole part of the mean is taken off as an integer, so no digits are lost."""
    whole = sums // n
    return (x - whole) - (sums - n * whole) / n


def rounded(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the rounded vector as little-endian 64-bit integers, of every usable row.

    Rows whose vector is null or holds null or non-finite entries are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            size = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            good = np.add.reduceat(np.append(~np.isfinite(flat), False), np.minimum(vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py(), len(flat))) == 0
            with np.errstate(invalid="ignore"):
                x = (np.floor(SCALE * flat) + OFFSET).astype("<i8").tobytes()
            ends = 8 * np.cumsum(size)
            cut = [x[e - 8 * s:e] if g and s else None for e, s, g in zip(ends.tolist(), size.tolist(), good.tolist(), strict=True)]
            out = pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cut, pa.binary())], ["vec_id", "x"])
            yield out.filter(out.column("x").is_valid())

    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    return vectors.where("vector is not null").mapInArrow(run, "vec_id long, x binary")


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], list[np.ndarray]], size: int) -> list[np.ndarray]:
    """The sums, over all vectors, of the arrays that ``part`` gives for a matrix of some vectors.

    Each core sends one row of sums, however large the table is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                sums = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size))
                total = sums if total is None else [a + b for a, b in zip(total, sums, strict=True)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[a.tobytes() for a in total]], pa.list_(pa.binary()))], ["sums"])

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    rows = blocks.coalesce(cores).mapInArrow(run, "sums array<binary>").collect()
    like = part(np.zeros((0, size), np.int64))
    return [sum((np.frombuffer(r["sums"][i], a.dtype).reshape(a.shape) for r in rows), np.zeros_like(a)) for i, a in enumerate(like)]


def fit(vectors: DataFrame, components: int, scratch: Scratch) -> Whitening | None:
    """Fit to the distinct vectors of ``rounded``; null if these do not differ at all.

    All vectors need the same number of entries.  Directions without variance are no components.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(batch.column("x").to_pylist())], pa.binary())], ["block"])

    blocks = scratch.keep(vectors.select("x").distinct().mapInArrow(pack, "block binary"), "distinct")
    first = vectors.select(F.octet_length("x")).first()
    if first is None:
        return None
    size = first[0] // 8
    count, sums = _summed(blocks, lambda x: [np.array([len(x)]), x.sum(axis=0)], size)
    n = int(count[0])

    def product(z: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> list[np.ndarray]:
            centred = _centred(x, n, sums)
            return [centred.T @ (centred @ z)]

        return _summed(blocks, part, size)[0] / n if z.shape[1] else z

    values, directions = leading_eigenpairs(product, size, components)
    varied = values > 1e-12 * max(values[0], 0.0)
    if not varied.any():
        return None
    values, directions = values[varied], directions[:, varied]

    def check(x: np.ndarray) -> list[np.ndarray]:
        centred = _centred(x, n, sums)
        white = centred @ (directions / np.sqrt(values))
        return [white.sum(axis=0), white.T @ white, np.array([np.sum(centred * centred)])]

    total, square, trace = _summed(blocks, check, size)
    covariance = square / n - np.outer(total / n, total / n)
    return Whitening(n, sums, values, directions, values / (trace[0] / n), float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (an array, one entry per component) of every row of ``rounded``.

    ``deviation`` is the exact sum of (n * x - sums) squared over the entries.
    Without a model, as for an empty table or equal vectors, there are no rows.
    """
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = model.sums // model.n
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), "<i8").reshape(batch.num_rows, -1)
            apart = model.n * (x - whole) - (model.sums - model.n * whole)
            if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0 ** 62:
                deviation = pa.array(np.sum(apart * apart, axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(d)) for d in np.sum(apart.astype(object) ** 2, axis=1)], pa.decimal128(38, 0))
            white = model.centred(x) @ (model.vectors / np.sqrt(model.values))
            ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                                             ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, schema)
