"""Whiten vectors: rotate them onto their principal components and scale these to variance one.

Spark sums the distinct vectors and the products of their centred entries, which leaves one
small square matrix.  Its pivoted Cholesky factor is rotated by one-sided Jacobi steps until
its columns are orthogonal.  Their squared norms are then the matrix's eigenvalues, and the
columns at length one its eigenvectors, without ever multiplying the factor out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.session import job_dir

#: Numbers of vectors looked at together.
BLOCK = 1 << 18
ROUNDING = np.finfo(float).eps


def matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Vectors of one width as the rows of matrices, some at a time."""
    rows = max(1, BLOCK // width)
    for at in range(0, len(column), rows):
        yield column.slice(at, rows).flatten().to_numpy().reshape(-1, width)


def entry_sums(vectors: DataFrame, width: int) -> list[int]:
    """The exact sum of each entry of ``vector``."""

    def run(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            for x in matrices(batch.column(0), width):
                total += x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], names=["place", "total"])

    sums = vectors.select("vector").mapInArrow(run, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    return [r.total for r in sums.orderBy("place").collect()]  # one row for each entry


def summed_products(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The products of every two entries, summed over all vectors, each changed to ``size`` entries first."""

    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for x in matrices(batch.column(0), width):
                y = change(x)
                total += y.T @ y
        places = np.arange(size * size, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "total"])

    sums = vectors.select("vector").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    place, total = (c.to_numpy() for c in sums.toArrow().columns)  # one number for each two entries
    out = np.zeros(size * size)
    out[place] = total
    return out.reshape(size, size)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T == a``, with as many columns as ``a`` has rank.

    With its rows in the order of the pivots, each the greatest variance left, it is triangular.
    """
    left, factor = np.diag(a).copy(), np.zeros(a.shape)
    least = len(a) * ROUNDING * left.max(initial=0)
    done = np.zeros(len(a), bool)
    for k in range(len(a)):
        pivot = np.where(done, -1, left).argmax()
        if left[pivot] <= least:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / left[pivot] ** 0.5
        column[done] = 0
        factor[:, k] = column
        left -= column**2
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; columns without a partner in common turn at once."""
    f = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(f.shape[1]), f.shape[1] // 2
    for _ in range(most_sweeps if half else 0):
        worst = 0.0
        for _ in range(len(order) - 1):
            a, b = order[:half], order[half:][::-1]
            x, y = f[:, a], f[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > ROUNDING * np.sqrt(xx * yy)
            worst = max(worst, (np.abs(xy[turn]) / np.sqrt((xx * yy)[turn])).max(initial=0))
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            f[:, a], f[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order[1:] = np.roll(order[1:], 1)
        if worst < len(f) * ROUNDING:
            break
    return f[:, : factor.shape[1]]


@dataclass
class Whitening:
    """What was learned from ``count`` distinct vectors.

    ``totals`` holds the sums of their entries, ``components`` one unit vector in each column
    by falling variance, ``variances`` those of the components and ``variance`` that of all
    entries together.  ``identity_error`` is the greatest difference between the covariances
    of the whitened vectors and those of independent entries with variance one.
    """

    count: int
    totals: list[int]
    components: np.ndarray
    variances: np.ndarray
    variance: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (self.count * x - np.array(self.totals)) / self.count @ (self.components / np.sqrt(self.variances))

    def squared_deviation(self, vector: str = "vector") -> Column:
        """The squared distance from the mean times ``count`` squared, exact; null beyond 64 bits."""
        total = F.array(*map(F.lit, self.totals)).cast("array<bigint>")
        apart = F.zip_with(vector, total, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(self.count).cast("long")), s))
        return F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn to whiten ``vector``, arrays of whole numbers, from each distinct one once.

    Real vectors are first brought to whole steps of any fineness, which keeps their sums
    exact however Spark divides the rows.  Vectors that are null, hold a null or are shorter
    than the longest take no part.  There are at most ``components`` components, fewer if
    the vectors vary in fewer directions, and no model without any vector.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "whitening")
    sound = "vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors.select(F.col("vector").cast("array<bigint>")).where(sound).distinct().write.parquet(folder)
    width, count = spark.read.parquet(folder).groupBy(F.size("vector")).count().orderBy(F.desc("size(vector)")).first() or (0, 0)
    if not count:
        return None
    fit = spark.read.parquet(folder).where(F.size("vector") == width)
    totals = entry_sums(fit, width)
    mean_free = summed_products(fit, width, lambda x: (count * x - np.array(totals)) / count, width)
    rotated = orthogonal_columns(pivoted_cholesky(mean_free / count))
    norms = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-norms, kind="stable")[:components]
    model = Whitening(count, totals, rotated[:, order] / norms[order], norms[order] ** 2, float(np.trace(mean_free)) / count)

    # a column of ones adds the sums of the whitened entries to their products
    size = len(order) + 1
    sums = summed_products(fit, width, lambda x: np.insert(model.apply(x), 0, 1, axis=1), size) / count
    covariances = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    model.identity_error = float(np.abs(covariances - np.eye(size - 1)).max(initial=0))
    return model


def whiten(df: DataFrame, model: Whitening, vector: str = "vector", whitened: str = "whitened") -> DataFrame:
    """Add ``whitened``, the vector's components at variance one, in place of any column of that name.

    It is null where the vector is null, holds a null or has another length than the model's.
    """
    width = len(model.totals)
    sound = (F.size(vector) == width) & ~F.exists(vector, lambda x: x.isNull())
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != whitened.lower()]
    df = df.select(*kept, F.when(sound, F.col(vector)).alias(whitened))
    schema = T.StructType([*df.schema.fields[:-1], T.StructField(whitened, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            vectors, size = batch.columns[-1], model.components.shape[1]
            made = [model.apply(x).ravel() for x in matrices(vectors.drop_null(), width)]
            ends = np.cumsum(np.append(0, vectors.is_valid().to_numpy(zero_copy_only=False) * size))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(vectors.is_null().to_numpy(zero_copy_only=False), False)),
                                             pa.array(np.concatenate(made) if made else np.zeros(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=schema.names)

    return df.mapInArrow(run, schema)
