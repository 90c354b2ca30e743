"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the vectors, then the products of their distances from the mean. The
resulting matrix is as small as the vectors are short; a pivoted Cholesky factor
of it, rotated until its columns are orthogonal, holds the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ship_package

#: An entry x counts as the whole number floor(SCALE * x) + SHIFT.
SCALE, SHIFT = 1_024, 100_000
#: Rows that are multiplied at a time.
ROWS = 4_096
#: From here on, 64 bits don't hold a whole number and its distance from the mean.
LARGEST = 2.0**61
_LIMB = 21


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, with as many columns as the matrix has rank.

    ``matrix`` is symmetric and has no negative eigenvalues. Each step takes the
    row with the largest remaining diagonal, so ``L`` is triangular once its rows
    are put in the order of the steps.
    """
    rest = np.diag(matrix).astype(float)
    columns: list[np.ndarray] = []
    free = np.ones(len(matrix), bool)
    smallest = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.where(free, rest, -1)))
        if not rest[pivot] > smallest:
            break
        column = matrix[:, pivot].astype(float)
        if columns:
            done = np.array(columns)
            column -= done[:, pivot] @ done
        column = np.where(free, column, 0) / np.sqrt(rest[pivot])
        column[pivot] = np.sqrt(rest[pivot])
        free[pivot] = False
        rest -= column**2
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, in rounds of pairs that share no column."""
    seats = list(range(n + n % 2))
    for _ in range(len(seats) - 1):
        half = len(seats) // 2
        pairs = [(a, b) for a, b in zip(seats[:half], reversed(seats[half:])) if max(a, b) < n]
        yield np.array([min(p) for p in pairs], int), np.array([max(p) for p in pairs], int)
        seats = [seats[0], seats[-1], *seats[1:-1]]


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision; the longest comes first."""
    work = factor.copy()
    rounds = list(_rounds(work.shape[1])) if work.shape[1] > 1 else []
    for _ in range(sweeps):
        worst = 0.0
        for i, j in rounds:
            a, b = work[:, i], work[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, float(cosine.max()))
            turn = cosine > np.finfo(float).eps
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            c = 1 / np.hypot(1, tangent)
            s = c * tangent
            work[:, i], work[:, j] = c * a - s * b, s * a + c * b
        if worst < 1e-15 * len(factor):
            break
    return work[:, np.argsort(-(work**2).sum(axis=0), kind="stable")]


@dataclass
class Whitening:
    """What the vectors of one length have in common.

    The sum of each dimension is ``n * mean + rest`` in whole numbers.
    ``components`` holds a unit vector in each column, and ``variances`` the
    variance along each; ``total`` is the variance along all of them.
    """

    n: int
    mean: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) - self.rest / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows of whole numbers."""
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of (n * x - sum) squared.

        Distances are cut into limbs of 21 bits, whose products can be summed in 64;
        those that are longer than three limbs take Python's whole numbers.
        """
        far = x - self.mean
        if int(np.abs(far).max(initial=0)) + 1 >= (1 << 62) // self.n:
            return ((far.astype(object) * self.n - self.rest.astype(object)) ** 2).sum(axis=1).tolist()
        far = np.abs(self.n * far - self.rest)
        low = (1 << _LIMB) - 1
        limbs = [far & low, far >> _LIMB & low, far >> 2 * _LIMB]
        out = np.zeros(len(x), object)
        for a in range(3):
            for b in range(3):
                out += (limbs[a] * limbs[b]).sum(axis=1).astype(object) << (a + b) * _LIMB
        return out.tolist()


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Vectors of one length as rows of whole numbers, some thousand at a time."""
    for at in range(0, len(column), ROWS):
        part = column.slice(at, ROWS)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def _matrix_sums(rows: DataFrame, moments: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``moments(x)``, a matrix, over all blocks of vectors.

    Each task sends the matrix of its own rows; its lines are dealt out and added
    up in parallel, and only the total reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _blocks(batch.column(0)):
                found = moments(x)
                total = found if total is None else total + found
        if total is not None:
            yield _lines(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[i] = total.get(i, 0) + line.values.to_numpy()
        if total:
            yield _lines(total)

    schema = "line int, sums array<double>"
    parts = rows.select("x").mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema)
    return np.array([r.sums for r in sorted(parts.collect())])


def _lines(lines: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(lines), pa.int32()), pa.array([v.tolist() for v in lines.values()], pa.list_(pa.float64()))],
        ["line", "sums"],
    )


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of the rows that take part.

    A row does not if its vector is null or empty, or if an entry is null, not
    finite, or too large for 64 bits once scaled.
    """

    def whole(c: Column) -> Column:
        scaled = c.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled) + shift)

    numbers = F.transform("embedding", whole)
    usable = (F.size("embedding") > 0) & F.forall(numbers, lambda x: x.isNotNull())
    return vectors.where(usable).select("vec_id", numbers.alias("x"))


def fit(rows: DataFrame, dim: int) -> Whitening:
    """Learn the whitening of all ``rows``, whose vectors ``x`` have ``dim`` entries.

    One pass adds up the vectors, a second one the products of their centred entries.
    """
    entries = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i")
    found = sorted(entries.agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"), F.count("v").alias("n")).collect())
    n = found[0].n
    mean, rest = np.array([divmod(int(r.s), n) for r in found], np.int64).T
    model = Whitening(n, mean, rest, np.eye(dim), np.ones(dim), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    scatter = _matrix_sums(rows, products) / n
    spread = orthogonal_columns(pivoted_cholesky((scatter + scatter.T) / 2))
    variances = (spread**2).sum(axis=0)
    return Whitening(n, mean, rest, spread / np.sqrt(variances), variances, float(np.trace(scatter)))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's coordinates along the directions in which all vectors vary most.

    Reads ``vec_id`` and ``embedding``; :func:`whole_vectors` says which rows
    take part and as what numbers. Vectors of different length are whitened
    apart. Returns for each row and component, numbered from 1 by falling
    variance: ``vec_id``, ``component``, the number ``n`` of vectors, the
    row's ``deviation``, the sum of ``(n * x - sum of x)`` squared (null beyond 64
    bits, but ``exact_deviation`` always has its digits), ``whitened``, the share ``explained`` of
    all variance, and ``identity_error``: how far the covariance of all whitened
    rows is from the identity. Directions without variance are no components, so
    equal vectors have none. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors)
    schema = (
        "vec_id bigint, component int, n bigint, deviation bigint, exact_deviation string, "
        "whitened double, explained double, identity_error double"
    )
    out = spark.createDataFrame([], schema)
    for (dim,) in sorted(rows.select(F.size("x")).distinct().collect()):
        alike = rows.where(F.size("x") == dim)
        model = fit(alike, dim)
        model.components, model.variances = model.components[:, :components], model.variances[:components]
        if len(model.variances):
            out = out.union(_whitened(alike, model))
    return out


def _whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    k = len(model.variances)
    products = _matrix_sums(rows, lambda x: _with_ones(model.apply(x))) / model.n
    means = products[k, :k]
    error = float(np.abs(products[:k, :k] - np.outer(means, means) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _blocks(batch.column(1)):
                exact = model.deviations(x)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(x)),
                        pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()),
                        pa.array([str(d) for d in exact], pa.string()),
                        pa.array(model.apply(x).tolist(), pa.list_(pa.float64())),
                    ],
                    ["vec_id", "deviation", "exact_deviation", "whitened"],
                )
                at += len(x)

    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (
        rows.select(F.col("vec_id").cast("bigint"), "x")
        .mapInArrow(project, "vec_id bigint, deviation bigint, exact_deviation string, whitened array<double>")
        .select("vec_id", "deviation", "exact_deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            "vec_id",
            (F.col("i") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "exact_deviation",
            "whitened",
            F.get(shares, F.col("i")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def _with_ones(whitened: np.ndarray) -> np.ndarray:
    """Products of the columns, and in the last line and column their sums."""
    rows = np.column_stack([whitened, np.ones(len(whitened))])
    return rows.T @ rows


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
