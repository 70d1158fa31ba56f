"""Whitened embeddings: components without correlation, each of variance one.

Spark sums up the covariance; the rest depends on the number of dimensions only.
Its eigenvalues are found by slicing the spectrum: the signs of the pivots in
the factors L D L' of the covariance minus a shift tell how many eigenvalues lie
above the shift. Halving isolates one eigenvalue, Rayleigh quotient iteration
closes in on it, and two more counts certify which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are put on a grid, so that their sums are exact in any order.
GRID_STEPS, GRID_ZERO = 64, 1_000_000
#: Larger entries count as this large.
GRID_LIMIT = 1 << 40

_PIVOT = (1 + np.sqrt(17)) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, from its L D L' factors."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(size.diagonal()))
        largest = size[one, one]
        np.fill_diagonal(size, 0)
        two = np.unravel_index(int(np.argmax(size)), size.shape)
        if not max(largest, size[two]):
            break
        if largest >= _PIVOT * size[two]:
            above += bool(rest[one, one] > 0)
            gone = [one]
        else:
            # A pivot of two rows with a small diagonal has one eigenvalue of each sign.
            above += 1
            gone = list(two)
        left = np.delete(np.arange(len(rest)), gone)
        across = rest[np.ix_(left, gone)]
        rest = rest[np.ix_(left, left)] - across @ np.linalg.solve(rest[np.ix_(gone, gone)], across.T)
        rest = (rest + rest.T) / 2
    return above


def _closest(matrix: np.ndarray, shift: float, earlier: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the eigenvectors found before."""
    size, scale = len(matrix), np.abs(matrix).max()
    vector = np.random.default_rng(len(earlier)).normal(size=size)
    value = shift
    for step in range(12):
        vector = vector - earlier.T @ (earlier @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * scale * size:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            value += 1e-15 * scale
    vector = vector - earlier.T @ (earlier @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out. Equal ones get any
    vectors at right angles.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max()) if size else 0.0
    margin = 1e-13 * size * top
    counts = {-margin: size, top + margin: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((0, size))
    while len(values) < min(most, above(margin)):
        number = len(values)
        low = max(s for s, n in counts.items() if n > number)
        high = min(s for s, n in counts.items() if n <= number)
        while True:
            # Alone between the shifts, or equal to its neighbours as far as can be told.
            if above(low) - above(high) == 1 or high - low <= 2 * margin:
                value, vector = _closest(matrix, (low + high) / 2, vectors)
                if above(value + margin) <= number < above(value - margin):
                    break
                if high - low <= margin / 4:
                    raise ArithmeticError(f"eigenvalue {number + 1} near {value} cannot be told apart")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _grid(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid values, a row for each vector."""
    for batch in batches:
        if len(batch):
            entries = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            steps = np.floor(np.clip(GRID_STEPS * entries, -GRID_LIMIT, GRID_LIMIT)).astype(np.int64)
            yield batch.column("vec_id"), steps + GRID_ZERO


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, x in _grid(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))), pa.array(x.sum(0))],
            names=["place", "n", "total"])


@dataclass
class Whitening:
    """Centre of the fitted vectors and the leading components of their covariance."""

    n: int
    total: list[int]
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    #: Share of the variance that each component explains.
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Largest entry of the covariance of the whitened fit list minus the identity.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Grid values minus their means; the whole part of a mean goes first, to stay exact."""
        whole, rest = np.array([divmod(t, self.n) for t in self.total]).T
        return (x - whole) - rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times n squared, exact; null beyond 64 bits."""
        whole, rest = np.array([divmod(t, self.n) for t in self.total]).T
        with np.errstate(over="ignore"):
            exact = ((self.n * (x - whole) - rest) ** 2).sum(1)
        return pa.array(exact, mask=((self.n * self.centred(x)) ** 2).sum(1) > 9.2e18)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _covariance(vectors: DataFrame, project, size: int, n: int) -> np.ndarray:
    """Covariance of what ``project``, which centres, makes of each vector; one table row for each of its rows."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _grid(batches):
            y = project(x)
            total += y.T @ y
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (row, column, total)], names=["row", "col", "total"])

    sums = (vectors.mapInArrow(multiply, "row bigint, col bigint, total double")
            .groupBy("row", "col").agg(F.sum("total").alias("total")).toArrow())
    result = np.zeros((size, size))
    result[sums["row"].to_numpy(), sums["col"].to_numpy()] = sums["total"].to_numpy() / n
    return (result + result.T) / 2


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is complete and finite.

    Vectors of another length than most (of equally frequent lengths, the longest) and
    empty ones take no part either.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size.size if size else 0))


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """Learn up to ``most`` components from all vectors.

    Only sums by dimension and by pair of dimensions reach the driver. Fewer components
    come out where the vectors spread in fewer directions.
    """
    sums = (vectors.mapInArrow(_sums, "place bigint, n bigint, total bigint").groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            .orderBy("place").collect())
    if not sums:
        return Whitening(0, [])
    model = Whitening(sums[0].n, [int(s.total) for s in sums])
    covariance = _covariance(vectors, model.centred, len(sums), model.n)
    model.values, model.vectors = leading_eigenvectors(covariance, most)
    if len(model.values):
        model.explained = model.values / covariance.trace()
        whitened = _covariance(vectors, model.apply, len(model.values), model.n)
        model.identity_error = float(np.abs(whitened - np.eye(len(model.values))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and the ``whitened`` vector of every row."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _grid(batches):
            y = model.apply(x) if len(model.values) else np.zeros((len(x), 0))
            bounds = np.arange(len(x) + 1, dtype=np.int32) * y.shape[1]
            yield pa.RecordBatch.from_arrays(
                [ids, model.deviation(x), pa.ListArray.from_arrays(pa.array(bounds), pa.array(y.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(project, "vec_id bigint, deviation bigint, whitened array<double>")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of all stored embeddings, one row each, numbered from 1."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
