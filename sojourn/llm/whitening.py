"""Whitening of embeddings: uncorrelated components of unit variance along the directions of largest variance.

The covariance matrix is never built. A distributed pass over the centred
vectors multiplies it with a few directions at once, and a Jacobi-Davidson
search finds its leading eigenvectors from such products: Rayleigh-Ritz on a
growing subspace, projected correction equations solved by MINRES, and locking
of pairs whose residuals have come down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import add_columns, lists
from sojourn.session import ship_library

# Vectors multiplied at once by a task.
BLOCK_ROWS = 4096
# Partial results that the driver adds up itself; of more, as many tasks make fewer first.
ADDERS = 64
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def usable(vector: str) -> F.Column:
    """Whether a vector is not null and holds neither nulls nor non-finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf")))), F.lit(False)
    )


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a batch as rows; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


class CentredVectors:
    """All vectors of a table in blocks that stay with Spark, and sums over them."""

    def __init__(self, vectors: DataFrame, vector: str):
        ship_library(vectors.sparkSession)
        self.width = width = max(vectors.agg(F.max(F.size(vector))).collect()[0][0] or 0, 1)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    block = as_matrix(batch.column(0).slice(at, BLOCK_ROWS), width)
                    yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()])], ["block"])

        self.blocks = vectors.select(vector).mapInArrow(pack, "block binary").persist(StorageLevel.MEMORY_AND_DISK)
        self.tasks = self.blocks.rdd.getNumPartitions()
        ones = self.total(lambda x: np.append(x.sum(axis=0), len(x)), width + 1)
        self.sums, self.n = ones[:-1], int(ones[-1])
        self.mean = self.sums / max(self.n, 1)

    def total(self, function: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum over all blocks of an array of `size` numbers that `function` gives for a block.

        Every task makes one array; where there are many, some tasks add them up before the driver does.
        """
        width = self.width

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for block in batch.column(0):
                    total += np.ravel(function(np.frombuffer(block.as_buffer()).reshape(-1, width)))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for row in batch.column(0):
                    total += np.frombuffer(row.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        parts = self.blocks.mapInArrow(part, "total binary")
        if self.tasks > ADDERS:
            parts = parts.repartition(ADDERS).mapInArrow(add, "total binary")
        return np.sum([np.frombuffer(r.total) for r in parts.collect()], axis=0)

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some directions, from one pass over the vectors."""
        mean = self.mean

        def multiply(x: np.ndarray) -> np.ndarray:
            z = x - mean
            return z.T @ (z @ directions)

        return self.total(multiply, directions.size).reshape(directions.shape) / self.n

    def trace(self) -> float:
        mean = self.mean
        return float(self.total(lambda x: np.square(x - mean).sum(keepdims=True)[0], 1)[0]) / self.n


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the vectors add to the orthonormal columns `against`."""
    basis = against
    for v in vectors.T:
        size = np.linalg.norm(v)
        # Twice, as one pass leaves rounding errors of what was taken away.
        for _ in range(2):
            v = v - basis @ (basis.T @ v)
        left = np.linalg.norm(v)
        if left > 1e-10 * size:
            v = v / left
            v = v - basis @ (basis.T @ v)
            basis = np.column_stack([basis, v / np.linalg.norm(v)])
    return basis[:, against.shape[1] :]


def corrections(
    product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray, steps: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate solutions t of P (A - value) P t = -residual for every pair, with P = 1 - known known'.

    MINRES for all pairs side by side, so that each step takes one product.
    Also returns the directions that the steps went through.
    """

    def outside(v: np.ndarray) -> np.ndarray:
        return v - known @ (known.T @ v)

    v = outside(-residuals)
    size = np.linalg.norm(v, axis=0)
    start = np.where(size > 0, size, 1.0)
    v, v_old = v / start, np.zeros_like(v)
    solution, w, w_old = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    beta, left = np.zeros(len(size)), size.copy()
    c, s, c_old, s_old = np.ones(len(size)), np.zeros(len(size)), np.ones(len(size)), np.zeros(len(size))
    going, seen = size > 0, [v]
    for _ in range(steps):
        if not going.any():
            break
        image = np.zeros_like(v)
        image[:, going] = outside(product(v[:, going])) - values[going] * v[:, going]
        alpha = (v * image).sum(axis=0)
        new = outside(image - alpha * v - beta * v_old)
        beta_new = np.linalg.norm(new, axis=0)
        # Givens rotations turn the tridiagonal matrix of each pair into a triangular one.
        far = s_old * beta
        near = c * c_old * beta + s * alpha
        here = c * alpha - s * c_old * beta
        length = np.hypot(here, beta_new)
        usable_step = going & (length > 0)
        length = np.where(usable_step, length, 1.0)
        c_old, s_old, c, s = c, s, here / length, beta_new / length
        w_old, w = w, (v - near * w - far * w_old) / length
        solution += np.where(usable_step, c * left, 0.0) * w
        left = -s * left
        going = usable_step & (np.abs(left) > tolerance * size) & (beta_new > EPS * np.abs(alpha))
        v_old, v, beta = v, new / np.where(beta_new > 0, beta_new, 1.0), beta_new
        seen.append(v[:, going])
    return outside(solution), np.column_stack(seen)


def leading_pairs(
    product: Product, width: int, count: int, inner: int = 8, largest: int = 128, rounds: int = 100, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric positive matrix of this width, and its unit eigenvectors.

    A pair is locked once its residual is down to the rounding errors of a
    product. The search space grows by the corrections and by the directions
    seen on the way to them, as a pass takes little longer for many directions
    than for one. From `largest` directions on it starts again from its best ones.
    """
    wanted = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(seed).standard_normal((width, min(wanted + 4, width))), locked)
    image = product(space)
    scale = 0.0
    for _ in range(rounds):
        inner_matrix = space.T @ image
        ritz, turn = np.linalg.eigh((inner_matrix + inner_matrix.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max(scale, float(ritz[0]) if len(ritz) else 0.0)
        missing = wanted - len(values)
        residuals = image[:, :missing] - space[:, :missing] * ritz[:missing]
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        # Only a run of pairs from the largest value on is locked, so that none is passed over.
        done = int(np.cumprod(sizes <= 16 * EPS * np.sqrt(width) * scale).sum())
        if done:
            locked, values = np.column_stack([locked, space[:, :done]]), np.append(values, ritz[:done])
            space, image, residuals = space[:, done:], image[:, done:], residuals[:, done:]
            ritz, missing = ritz[done:], missing - done
        if not missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] >= largest:
            space, image = space[:, : missing + 4], image[:, : missing + 4]
        known = np.column_stack([locked, space[:, :missing]])
        steps, seen = corrections(product, ritz[:missing], residuals, known, inner, 0.01)
        new = orthonormal(np.column_stack([steps, seen]), np.column_stack([locked, space]))
        if new.shape[1] == 0:
            # The space is whole: only a fresh image of it can lower the residuals further.
            space = orthonormal(space, locked)
            image = product(space)
            continue
        space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"{missing} of {wanted} components did not converge in {rounds} rounds")


@dataclass
class Whitening:
    """What turns vectors into whitened components.

    sums and n: the sum and number of the fitted vectors. values and vectors:
    variances along the components and their directions, one per column.
    explained: each one's share of the whole variance. identity_error: the
    largest entry by which the covariance of the fitted vectors' whitened
    components differs from the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def components(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.sums / max(self.n, 1)) @ self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", count: int = 8) -> Whitening:
    """Find the `count` directions of largest variance among all vectors of the table.

    Null vectors and those that hold nulls or non-finite numbers take no part;
    short vectors count as filled up with zeros. Vectors of fewer dimensions,
    fewer different vectors or directions without any variance give fewer
    components; an empty table or equal vectors give none. Whole numbers are
    summed exactly up to 2 ** 53.
    """
    table = CentredVectors(vectors.where(usable(vector)), vector)
    try:
        trace = table.trace() if table.n else 0.0
        if trace == 0:
            return Whitening(table.n, table.sums, np.zeros(0), np.zeros((table.width, 0)), np.zeros(0), 0.0)
        values, found = leading_pairs(table.product, table.width, count)
        # Below this a variance can't be told from rounding errors.
        real = values > 64 * EPS * table.width * values[0]
        model = Whitening(table.n, table.sums, values[real], found[:, real], values[real] / trace, 0.0)
        size = int(real.sum())

        def moments(x: np.ndarray) -> np.ndarray:
            made = model.components(x)
            return np.vstack([made.T @ made, made.sum(axis=0)])

        sums = table.total(moments, (size + 1) * size).reshape(size + 1, size) / table.n
        model.identity_error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(size)).max())
        return model
    finally:
        table.blocks.unpersist()


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add each usable vector's whitened components as an array; rows without a usable vector go.

    A column that has the new one's name in any case of letters is replaced.
    Vectors longer than the fitted ones lose what is beyond.
    """
    width = len(model.sums)

    def apply(batch: pa.RecordBatch) -> list:
        made = model.components(as_matrix(batch.column("_fitted_width"), width))
        return [lists(made.ravel(), np.full(len(made), made.shape[1]), pa.float64())]

    rows = vectors.where(usable(vector)).withColumn("_fitted_width", F.slice(vector, 1, width))
    return add_columns(rows, f"`{name}` array<double>", apply, drop=("_fitted_width",))
