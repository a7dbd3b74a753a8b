"""Whitening of embeddings: uncorrelated components of unit variance.

The components are eigenvectors of the covariance matrix, found by contour
integration (FEAST). The spectrum is cut into intervals with few eigenvalues
each. For an interval, a circle in the complex plane runs through its ends;
solving the shifted covariance at points of the circle and adding up the
solutions projects random vectors onto the eigenvectors inside. Rayleigh-Ritz
extracts them from that space. By Sylvester's law of inertia, the negative
pivots of a shifted matrix count the eigenvalues below the shift, so each
interval is known to be complete. Intervals don't depend on each other and are solved in
separate tasks.

Sums over the vectors are Spark jobs. Only matrices as wide as a vector reach the
Spark driver, whatever the number of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import prepare
from quarry.sources.tables import read_table

NODES = 8  # points on the upper half of each circle; the lower half mirrors them
IN_INTERVAL = 8  # eigenvalues in an interval, unless they lie too close to be parted
CLOSE = 1e-9  # of the largest eigenvalue: nearer ones are not parted, and smaller ones count as zero
SPREAD = 8
ROUNDS = 30


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` finds: components are rows, by falling eigenvalue."""

    n: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _scatter(batches, n: int, sums, components):
    """Sum over a task of the products of centred vectors, or of their whitened components; a row for each line."""
    sums, total = np.array(sums, np.float64), None
    for batch in batches:
        centred = _matrix(batch.column(0), len(sums)) - sums / n
        centred = centred if components is None else centred @ components.value
        total = centred.T @ centred + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total.tolist())], ["line", "products"])


def _add_lines(table: pa.Table) -> pa.Table:
    lines = _matrix(table["products"].combine_chunks(), len(table["products"][0]))
    return pa.table({"line": table["line"][:1], "products": pa.array([lines.sum(axis=0).tolist()])})


def _covariance(vectors: DataFrame, n: int, sums: list, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors in the first column, with divisor ``n``. They are centred before they are multiplied."""
    shared = None if projection is None else vectors.sparkSession.sparkContext.broadcast(projection)
    parts = vectors.mapInArrow(lambda b: _scatter(b, n, sums, shared), "line long, products array<double>")
    lines = parts.groupBy("line").applyInArrow(_add_lines, "line long, products array<double>").collect()
    return np.array([r["products"] for r in sorted(lines)]) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            v = x / size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift the number of smaller eigenvalues: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def spectrum_intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int, int]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, but for zeros.

    Each is (low, high, eigenvalues inside, eigenvalues inside or near). No
    eigenvalue is close to an end, and ``high`` is at most ``SPREAD`` times ``low``,
    so that the many zeros of a matrix of low rank are far from every interval.
    """
    diagonal, beside = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    gap = CLOSE * top

    def between(low, high):
        return int(np.ptp(eigenvalues_below(diagonal, beside, np.array([low, high]))))

    def free(place):
        """The next place without eigenvalues around it."""
        while between(place - gap / 4, place + gap / 4):
            place += gap / 2
        return place

    least = free(gap)
    found, waiting = [], [(least, top, between(least, top))]
    while waiting and sum(x[2] for x in found) < wanted:
        low, high, inside = waiting.pop()
        cut = free((low * high) ** 0.5)
        if inside and cut < high - gap and (inside > IN_INTERVAL or high > SPREAD * low):
            upper = between(cut, high)
            waiting += [(low, cut, inside - upper), (cut, high, upper)]
        elif inside:
            found.append((low, high, inside, between(low - (high - low) / 4, high + (high - low) / 4)))
    return found


def solve_interval(matrix: np.ndarray, low: float, high: float, inside: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between ``low`` and ``high`` and their eigenvectors, as columns. There are ``inside`` of them."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    basis = np.random.default_rng(7).normal(size=(size, min(size, inside + near + 4)))
    precise = 1e-13 * np.abs(matrix).sum(axis=1).max()
    best = None
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real
                        for w, t in zip(weights, turns))
        space = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(space.T @ matrix @ space)
        basis = space @ turned
        error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        within = np.flatnonzero((values > low) & (values < high))
        within = np.sort(within[np.argsort(error[within])][:inside])
        worst = error[within].max(initial=0) if len(within) == inside else np.inf
        if best is None or worst < best[0]:
            best = worst, values[within], basis[:, within]
        elif worst < 100 * precise:  # no longer getting better
            break
        if worst < precise:
            break
    if best[0] > 1e-9 * np.abs(matrix).sum(axis=1).max():
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but not all were found")
    return best[1:]


def _solve(batches, matrix):
    for batch in batches:
        for interval in zip(*(c.to_pylist() for c in batch.columns)):
            values, vectors = solve_interval(matrix.value, *interval)
            yield pa.record_batch([pa.array(values), pa.array(vectors.T.tolist(), pa.list_(pa.float64()))], ["value", "vector"])


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all are finite numbers."""
    return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(vector) > 0)


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = 32) -> Whitening | None:
    """The ``components`` strongest components over all rows, or as many as have any variance.

    All vectors must be usable and equally long. Sums of whole numbers are
    exact. Without any rows there is nothing to fit, and the answer is None.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(vector_column)
    sums = rows.select(F.posexplode(vector_column)).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).collect()
    if not sums:
        return None
    if len({r["n"] for r in sums}) > 1:
        raise ValueError(f"the vectors in {vector_column} are not equally long")
    n, sums = sums[0]["n"], [r["sum"] for r in sorted(sums)]
    matrix = _covariance(rows, n, sums)
    intervals = spectrum_intervals(matrix, components) if matrix.any() else []
    found = []
    if intervals:
        shared = vectors.sparkSession.sparkContext.broadcast(matrix)
        tasks = vectors.sparkSession.createDataFrame(intervals, "low double, high double, inside int, near int")
        found = tasks.repartition(len(intervals)).mapInArrow(lambda b: _solve(b, shared), "value double, vector array<double>").collect()
    found = sorted(found, key=lambda r: -r["value"])[:components]
    return Whitening(n, sums, np.array([r["vector"] for r in found]).reshape(-1, len(matrix)),
                     np.array([r["value"] for r in found]), float(np.trace(matrix)))


def _projection(model: Whitening) -> np.ndarray:
    return model.components.T / np.sqrt(model.eigenvalues)


def _whiten(batches, model):
    projection, mean = _projection(model.value), np.array(model.value.sums, np.float64) / model.value.n
    for batch in batches:
        found = (_matrix(batch.column(batch.num_columns - 1), len(mean)) - mean) @ projection
        whitened = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.reshape(-1)))
        yield pa.record_batch([*batch.columns[:-1], whitened], batch.schema.names)


def whiten(rows: DataFrame, model: Whitening, vector_column: str = "embedding") -> DataFrame:
    """``rows`` with the whitened components of each vector in the place of the vector, which becomes the last column."""
    from pyspark.sql import types as T

    prepare(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in rows.schema.fields if f.name != vector_column]
    schema = T.StructType([*kept, T.StructField(vector_column, T.ArrayType(T.DoubleType()))])
    return rows.select(*[f"`{f.name}`" for f in kept], vector_column).mapInArrow(lambda b: _whiten(b, shared), schema)


def identity_error(rows: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """How far the covariance of the whitened rows is from the identity: the largest difference of an entry."""
    found = _covariance(rows.select(vector_column), model.n, model.sums, _projection(model))
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whitened_embeddings_job(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Each embedding in whole 64ths, whitened: a row for each of its strongest components.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of vectors. Vectors that are NULL or hold NULL or non-finite
    entries are left out. If no vector differs from another there is no
    component, and so no row.
    """
    # Spark may compute this before it drops the vectors with non-finite entries, which fit no integer.
    whole = F.transform("embedding", lambda v: F.floor(F.when(F.abs(v) < float("inf"), v).cast("double") * 64).cast("long") + 1_000_000)
    rows = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding"))).select("vec_id", whole.alias("x"))
    model = fit_whitening(rows, "x", components)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(rows, model, "x")
    n = F.lit(model.n).cast("long")
    apart = F.zip_with("x", F.lit(model.sums), lambda x, s: n * x - s)
    found = whiten(rows.select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: a + d * d).alias("deviation"), "x"), model, "x")
    shares = F.lit((model.eigenvalues / model.trace).tolist())
    return found.select("vec_id", "deviation", F.posexplode("x").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
