"""Whitening embeddings along their strongest principal components.

Spark adds up the covariance of all vectors, a matrix as wide as one vector.  Its leading eigenvalues are
isolated one by one: how many lie above a value is the number of positive pivots in the LDL' factors of
the matrix shifted by that value.  Rayleigh quotient iteration then converges within the isolated
interval, so that no eigenvalue is missed or numbered wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import stored, table
from sluice.session import ship_package

#: Entries become whole numbers: their value times SCALE, rounded down, plus OFFSET.
SCALE = 1024
OFFSET = 100_000
#: Entries of this size and above cannot be counted exactly.
MOST = float(1 << 31)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = np.array(matrix, np.float64)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        if not x[1:].any():
            continue
        length = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= length
        x /= np.linalg.norm(x)
        rest = a[k + 1 :, k + 1 :]
        turned = rest @ x
        turned = 2 * (turned - (x @ turned) * x)
        rest -= np.outer(x, turned) + np.outer(turned, x)
        a[k + 1, k] = length
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: the positive pivots of its LDL' factors."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - shift - b * b / pivot or -1e-300
        count += pivot > 0
    return count


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Of equal eigenvalues the vectors are any that stand at right angles.
    """
    size = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.zeros(min(most, size)), np.eye(size)[:most]
    slack = 4 * size * np.finfo(float).eps * bound
    values, vectors = [], np.zeros((0, size))
    for k in range(1, min(most, size) + 1):
        low, high = -bound - slack, bound + slack
        while True:
            for _ in range(8):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(diagonal, beside, middle) >= k else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, slack)
            # The counts beside the value certify that it is the k-th; if not, the interval was too wide.
            if count_above(diagonal, beside, value - slack) >= k > count_above(diagonal, beside, value + slack) or high - low <= slack:
                break
        values.append(value)
        vectors = np.vstack((vectors, vector))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[order]


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those ``found``."""
    x = np.random.default_rng(len(found)).normal(size=len(matrix))
    value, least, best = shift, np.inf, x
    for step in range(40):
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x /= np.linalg.norm(x)
        quotient = float(x @ matrix @ x)
        error = float(np.linalg.norm(matrix @ x - quotient * x))
        if step > 2 and error >= least:
            break
        if error < least:
            value, least, best = quotient, error, x
        # The first steps keep the shift, to stay with the eigenvalue nearest to it.
        shift = shift if step < 2 else quotient
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (shift + slack) * np.eye(len(matrix)), x)
        if not np.isfinite(x).all() or not x.any():
            break
    return value, best


def whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """One row of whole numbers per vector of the batch."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(batch), -1) + OFFSET


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + whole_numbers(batch).sum(axis=0)
        if n:
            size = len(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([n] * size), pa.array(total)], ["at", "n", "total"])

    sums = vectors.select("vector").mapInArrow(add, "at int, n long, total long").groupBy("at")
    rows = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    return (rows[0].n if rows else 0), [int(r.total) for r in rows]


def _covariance(vectors: DataFrame, n: int, totals: list[int]) -> np.ndarray:
    """Covariance of all vectors; a task sends one number per pair of dimensions."""
    whole, part = _means(n, totals)
    size = len(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = (whole_numbers(batch) - whole) - part
                total += x.T @ x
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])

    products = vectors.select("vector").mapInArrow(add, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((size, size))
    for r in products.collect():
        out[r.i, r.j] = out[r.j, r.i] = r.total / n
    return out


def _means(n: int, totals: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each dimension as a whole number and the rest, so that no digit is lost."""
    return np.array([t // n for t in totals], np.int64), np.array([t % n / n for t in totals])


def deviations(x: np.ndarray, n: int, totals: list[int]) -> list[int]:
    """Per row the sum over dimensions of (n * x - total) squared, exactly."""
    whole, rest = np.array([t // n for t in totals], np.int64), np.array([t % n for t in totals], np.int64)
    y = x - whole
    most = int(np.abs(y).max(initial=0))
    if most * max(most, n) * len(totals) >= 1 << 62:
        y, rest = y.astype(object), rest.astype(object)
    squares, products, last = (y * y).sum(axis=1).tolist(), (y @ rest).tolist(), sum(int(r) ** 2 for r in rest.tolist())
    return [n * n * a - 2 * n * b + last for a, b in zip(squares, products)]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have a vector of finite entries, of the length that most of them have."""
    entry = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & entry)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size.size if size else 0))


def whitened_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> tuple[DataFrame, int, list[float]]:
    """((id, deviation, whitened) per usable row, number of vectors, share of the variance per component).

    ``whitened`` holds the strongest ``components`` coordinates, each with variance one and without
    correlation over all vectors; a component without variance is null.  ``deviation`` is the exact squared
    distance from the mean in units of 1/(SCALE * n).  Rows are left out if the vector is null or empty, holds
    a null or non-finite entry or one of MOST and above, or has another length than most.  Repeated
    rows count as often as they occur; ids may repeat or be null; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = usable_vectors(vectors, id_col, vector_col)
    n, totals = _sums(rows)
    covariance = _covariance(rows, n, totals) if n else np.zeros((0, 0))
    values, axes = leading_components(covariance, components)
    trace = float(covariance.trace())
    # What rounding leaves of a variance of zero is no variance.
    varies = values > len(totals) * 1e-13 * trace
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), np.nan)
    whole, part = _means(n, totals) if n else (np.zeros(0), np.zeros(0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = whole_numbers(batch)
            turned = ((x - whole) - part) @ axes.T * scale
            places = pa.array(np.arange(len(x) + 1) * turned.shape[1], pa.int32())
            turned = pa.ListArray.from_arrays(places, pa.array(turned.ravel(), from_pandas=True))
            exact = pa.array(deviations(x, n, totals), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), exact, turned], ["id", "deviation", "whitened"])

    found = rows.mapInArrow(whiten, "id long, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("id", id_col), n, [v / trace if trace else 0.0 for v in values.tolist()]


def identity_error(whitened: Column, components: int) -> Column:
    """Aggregate: the largest entry of the covariance of ``whitened`` minus the identity; null components do not count."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    return F.greatest(F.lit(0.0), *(F.abs(F.covar_pop(whitened[i], whitened[j]) - float(i == j)) for i, j in pairs))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight strongest components of all, one row per component.

    ``deviation`` is null where it exceeds 64 bits; ``exact_deviation`` always holds it.
    """
    found, n, explained = whitened_vectors(table(spark, data_dir, "embeddings"))
    found = stored(found, "whitened")
    error = found.agg(identity_error(F.col("whitened"), len(explained)).alias("error")).first().error
    return found.select("vec_id", F.col("deviation").alias("exact_deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(exact_deviation AS long)").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
        "exact_deviation",
    )
