"""K-means over integer vectors, with blocks that skip distant centroids.

Vectors are sorted along a Hilbert curve, so neighbours in the order are
neighbours in space, and cut into blocks that know the smallest and largest value
of each component.  From this box follow a least and a greatest distance to every
centroid; only a centroid whose least distance doesn't exceed the smallest
greatest one can be the nearest of any vector in the block.  Distances to these
candidates are then computed exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.workspace import work_root

#: Vectors in a block, at most.
BLOCK = 256
#: Bits of each component that place a vector on the curve.
BITS = 4
#: Components reach from minus this to this, so that no sum of squares overflows.
LARGEST = 1 << 26


class Clustering(NamedTuple):
    """``assigned`` has one row per vector: ``id``, ``cluster`` (from 0) and
    ``distance`` (squared).  ``clusters`` has one row per cluster: ``cluster``,
    ``size``, ``inertia`` (the sum of its distances) and ``centroid``."""

    assigned: DataFrame
    clusters: DataFrame


def hilbert_keys(x: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole numbers below
    2**bits, as bytes that sort in the order of the curve."""
    axes = [column.copy() for column in np.ascontiguousarray(x.T)]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            # Turn or mirror the lower bits, as the part of space asks for.
            turn = (axis >> bit & 1).astype(bool)
            swap = np.where(turn, 0, (axes[0] ^ axis) & below)
            axis ^= swap
            axes[0] ^= np.where(turn, below, swap)
    planes = np.bitwise_xor.accumulate(np.stack(axes, axis=1), axis=1)
    flip = np.zeros(len(planes), planes.dtype)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(planes[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    planes ^= flip[:, None]
    return np.packbits(np.concatenate([planes >> bit & 1 for bit in range(bits - 1, -1, -1)], axis=1).astype(np.uint8), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _placed(middle: float, spread: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scaled = (_matrix(batch["v"]) - middle) / (4 * spread) + 0.5
                keys = hilbert_keys(np.clip(scaled * 2**BITS, 0, 2**BITS - 1).astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array([k.tobytes() for k in keys], pa.binary())], names=["id", "v", "key"])

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring vectors as one row, with their box."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            v = _matrix(part["v"])
            packed = (part["id"].to_numpy(), v.astype(np.int32), v.min(axis=0), v.max(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], names=["ids", "vectors", "low", "high"])


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its ids, vectors, nearest centroids and distances."""
    for i in range(batch.num_rows):
        ids, v, low, high = (np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in (("ids", np.int64), ("vectors", np.int32), ("low", np.int64), ("high", np.int64)))
        v = v.reshape(len(ids), -1).astype(np.int64)
        least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(np.abs(low - centroids), np.abs(high - centroids)) ** 2).sum(axis=1)
        near = np.flatnonzero(least <= greatest.min())
        c = centroids[near]
        squares = (v**2).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c**2).sum(axis=1)
        best = squares.argmin(axis=1)
        yield ids, v, near[best], squares[np.arange(len(v)), best]


def _summed(centroids: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of each cluster's components, and last its number of vectors."""
        k, n = centroids.shape
        sums = np.zeros((k, n + 1), np.int64)
        for batch in batches:
            for _, v, cluster, _ in _nearest(batch, centroids):
                own = (cluster == np.arange(k)[:, None]).astype(np.int64)
                sums[:, :n] += own @ v
                sums[:, n] += own.sum(axis=1)
        cluster, axis = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, axis, sums)], names=["cluster", "axis", "total"])

    return add


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _nearest(batch, centroids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, dimensions: int, k: int = 16, rounds: int = 3, seed: int = 1) -> Clustering:
    """Assign each vector to one of `k` centroids, moved in `rounds` rounds.

    ``vectors`` has ``id`` (bigint) and ``v`` (array of bigint).  The vectors with
    the smallest SHA-256 of ``<seed>:<id>`` are the first centroids; with fewer
    than `k` vectors, each is one.  A round assigns every vector to its nearest
    centroid, ties to the smaller number, and moves each centroid to its vectors'
    mean, rounded down; one without vectors stays.

    Rows without id, and vectors that haven't `dimensions` components, hold a null
    or a component beyond 2**26 take no part.  Repeated rows count as often as
    they come.
    """
    spark = vectors.sparkSession
    work_root(spark)
    usable = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("v").cast("array<bigint>").alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") == dimensions) & F.forall("v", lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False))))
    starts = usable.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256), "v").limit(k).collect()
    centroids = np.array([r.v for r in starts], np.int64).reshape(-1, dimensions)

    total, squares, rows = usable.agg(F.sum(F.aggregate("v", F.lit(0.0), lambda a, x: a + x)), F.sum(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)), F.count("*")).first()
    n = max(1, rows * dimensions)
    middle = (total or 0.0) / n
    spread = max((squares or 0.0) / n - middle**2, 1.0) ** 0.5
    placed = usable.mapInArrow(_placed(middle, spread), "id bigint, v array<bigint>, key binary")
    # The id divides a place that very many vectors share.
    blocks = placed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_blocks, "ids binary, vectors binary, low binary, high binary").checkpoint()

    for _ in range(rounds):
        sums = blocks.mapInArrow(_summed(centroids), "cluster bigint, axis bigint, total bigint")
        table = np.zeros((len(centroids), dimensions + 1), np.int64)
        for r in sums.groupBy("cluster", "axis").agg(F.sum("total").alias("total")).collect():
            table[r.cluster, r.axis] = r.total
        filled = table[:, -1] > 0
        centroids[filled] = table[filled, :-1] // table[filled, -1:]

    assigned = blocks.mapInArrow(_assigned(centroids), "id bigint, cluster int, distance bigint").checkpoint()
    means = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    clusters = F.broadcast(means).join(sizes, "cluster", "left").select("cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid")
    return Clustering(assigned, clusters)
