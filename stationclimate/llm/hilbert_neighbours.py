"""Nearest neighbours by shifted space-filling curves, completed block by block.

Vectors are projected to a few dimensions, and several shifted Hilbert curves
put them in order. Vectors that lie together on a curve are compared first,
which gives each query a score that its neighbours must reach. The blocks of the
first curve are then searched exactly; a block whose centre and radius show that
it holds nothing better is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.llm.storage import keep

#: Projected dimensions and bits of each; together they fit a 64-bit key.
DIMENSIONS, BITS = 10, 6
#: Neighbours on a curve that are compared with each other.
STRETCH = 512
#: Vectors in a block of the exact search, and queries compared with it at once.
BLOCK, QUERY_BLOCK = 4096, 1024
#: Products of matrices round by their shape; relative to the lengths of two vectors, by less than this.
ROUNDING = 1e-11

_PAIRS = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells, one row of coordinates each."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        below = bit - 1
        for axis in x:
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            if axis is not x[0] and len(x) > 1:
                axis ^= swap
        bit >>= 1
    x = np.bitwise_xor.accumulate(x, 0)
    flip, bit = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch], curves: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector with its key on every curve."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("vector"))
        for curve in range(curves):
            draw = np.random.default_rng([seed, curve])
            projected = vectors @ draw.standard_normal((vectors.shape[1], DIMENSIONS))
            # A curve looks at directions, so the length of a vector has no part in its place.
            projected /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
            shifted = (np.clip(projected, -3, 3) / 6 + 0.5) * 0.75 + draw.uniform(0, 0.25, DIMENSIONS)
            cells = np.minimum((shifted * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), curve, np.int32)), pa.array(hilbert_keys(cells, BITS)),
                 *batch.columns], names=["curve", "place", *batch.schema.names])


def _slack(asked: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """How far rounding may move the scores of each query."""
    return ROUNDING * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()


def _best(asked: np.ndarray, vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
    """The k best candidates of each query that score at least ``least``, itself left out.

    What may be among them but for rounding is scored again pair by pair, so that
    two vectors have the same score wherever they meet.
    """
    scores = np.where(queries[:, None] == ids, -np.inf, asked @ vectors.T)
    cut = least
    if scores.shape[1] > k:
        cut = np.maximum(least, -np.partition(-scores, k - 1, 1)[:, k - 1])
    row, column = np.nonzero((scores >= (cut - _slack(asked, vectors))[:, None]) & (scores > -np.inf))
    score = np.empty(len(row))
    for start in range(0, len(row), 1 << 16):
        part = slice(start, start + (1 << 16))
        score[part] = (asked[row[part]] * vectors[column[part]]).sum(1)
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.RecordBatch.from_arrays(
        [pa.array(queries[row[first]]), pa.array(ids[column[first]]), pa.array(score[first])],
        names=["query_id", "vec_id", "score"])


def _along_curve(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), STRETCH):
            part = batch.slice(max(0, min(start, len(batch) - STRETCH)), STRETCH)
            asked = part.column("is_query").to_numpy(zero_copy_only=False)
            if asked.any():
                ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                yield _best(vectors[asked], vectors, ids[asked], ids, k, np.full(asked.sum(), -np.inf))


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors, each one row."""
    for batch in batches:
        for start in range(0, len(batch), size):
            part = batch.slice(start, size)
            vectors = _matrix(part.column("vector"))
            extra = part.column("least").to_numpy() if "least" in part.schema.names else np.zeros(len(part))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(part.column("vec_id")[0].as_py())]),
                pa.array([part.column("vec_id").to_numpy().astype(np.int64).tobytes()]),
                pa.array([extra.astype(np.float64).tobytes()]), pa.array([vectors.tobytes()]),
            ], names=["block", "ids", "least", "vectors"])


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            def read(name: str, kind=np.float64) -> np.ndarray:
                return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

            queries, ids, least = read("query_ids", np.int64), read("ids", np.int64), read("query_least")
            asked = read("query_vectors").reshape(len(queries), -1)
            vectors = read("vectors").reshape(len(ids), -1)
            centre = vectors.mean(0)
            radius = np.sqrt(((vectors - centre) ** 2).sum(1).max())
            bound = asked @ centre + radius * np.linalg.norm(asked, axis=1)
            near = bound >= least - _slack(asked, vectors)
            if near.any():
                yield _best(asked[near], vectors, queries[near], ids, k, least[near])


def nearest_neighbours(embeddings: DataFrame, is_query: F.Column, k: int = 20, curves: int = 4,
                       seed: int = 17) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row but itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    are ordered by id. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than most have.
    """
    usable = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return usable.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == length.n)
    placed = (usable.mapInArrow(
        lambda b: _place(b, curves, seed),
        "curve int, place bigint, vec_id bigint, vector array<double>, is_query boolean")
        .repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id"))
    found = placed.mapInArrow(lambda b: _along_curve(b, k), _PAIRS).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reached = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))
    block = "block bigint, ids binary, least binary, vectors binary"
    first_curve = (placed.where("curve = 0").drop("curve"))
    blocks = keep(first_curve.mapInArrow(lambda b: _packed(b, BLOCK), block))
    asked = keep(first_curve.where("is_query").join(reached, "vec_id", "left")
                 .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
                 .repartitionByRange("place").sortWithinPartitions("place")
                 .mapInArrow(lambda b: _packed(b, QUERY_BLOCK), block))
    # Every block of queries visits every group of vector blocks once.
    groups = max(1, min(blocks.count(), blocks.sparkSession.sparkContext.defaultParallelism * 4))
    visits = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("stop"), F.col("ids").alias("query_ids"),
        F.col("least").alias("query_least"), F.col("vectors").alias("query_vectors"))
    stops = blocks.withColumn("stop", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    exact = stops.join(visits, "stop").select(
        "ids", "vectors", "query_ids", "query_least", "query_vectors").mapInArrow(
        lambda b: _search_blocks(b, k), _PAIRS)
    return (exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
