"""Exact search for the vectors with the largest inner products.

With one more component that brings every vector to the same length, the
largest inner product is the smallest distance, so the triangle inequality
applies.  Each vector is filed under its nearest pivot and sorted by the
distance to it; runs of neighbours (parts of an annulus around the pivot) form
blocks.  A query first searches the block it lies in, which bounds the distance
to its k-th best match, and then only those blocks whose annulus can hold a
closer one.  Inner products are computed on the original components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import work_root

#: Vectors that serve as pivots, about; they are a sample by a hash of the id.
PIVOTS = 32
#: Vectors in a block and queries in a group, at most.
BLOCK, GROUP = 1024, 256


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of scores, up to `k` of those of at least `least`, best
    first, ties to the smaller id, without the query itself."""
    scores = np.where(ids[None] == own[:, None], -np.inf, scores)
    for i in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
        at = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
        at = at[np.lexsort((ids[at], -scores[i, at]))[:k]]
        yield np.full(len(at), own[i]), ids[at], scores[i, at]


def _placed(pivots: np.ndarray, length: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest pivot of each vector and the distance to it."""
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["v"])
            square = (x**2).sum(axis=1)
            rest = np.sqrt(np.maximum(length - square, 0))
            far = np.sqrt(np.maximum(2 * length - 2 * (x @ pivots[:, :-1].T + rest[:, None] * pivots[:, -1]), 0))
            near = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["query"], batch["v"], pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(x)), near])], names=["id", "query", "v", "pivot", "distance"])

    return place


def _blocks(k: int, size: int):
    names = ["pivot", "low", "high", "ids", "vectors", "queries", "least"]

    def packed(ids, query, v, pivot, distance):
        is_query = np.flatnonzero(query)
        scores = v[is_query] @ v.T
        scores[np.arange(len(is_query)), is_query] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if len(ids) > k else np.full(len(is_query), -np.inf)
        arrays = [pa.array([x]) for x in (int(pivot[0]), float(distance.min()), float(distance.max()))]
        arrays += [pa.array([x.tobytes()], pa.binary()) for x in (ids, v, is_query.astype(np.int64), least.astype(np.float64))]
        arrays[0] = arrays[0].cast(pa.int32())
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of up to `size` sorted vectors of one pivot, each as one row."""
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch["id"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False), _matrix(batch["v"]), batch["pivot"].to_numpy(), batch["distance"].to_numpy()]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            while len(held[0]) and (len(held[0]) > size or held[3][0] != held[3][-1]):
                n = min(size, int(np.searchsorted(held[3], held[3][0], "right")))
                yield packed(*(x[:n] for x in held))
                held = [x[n:] for x in held]
        if held is not None and len(held[0]):
            yield packed(*held)

    return pack


def _groups(pivots: np.ndarray, length: float, dimensions: int, size: int):
    def grouped(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        own, q, least = (np.concatenate(x) for x in zip(*parts, strict=True))
        square = (q**2).sum(axis=1) + length
        far = np.sqrt(np.maximum(square[:, None] - 2 * (q @ pivots[:, :-1].T), 0))
        reach = np.sqrt(np.maximum(square - 2 * least, 0))[:, None]
        slack = 1e-6 * (1 + length**0.5)
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(len(pivots), dtype=np.int32)), pa.array((far - reach).min(axis=0) - slack), pa.array((far + reach).max(axis=0) + slack),
            *(pa.array([x.tobytes()] * len(pivots), pa.binary()) for x in (own, q, least))], names=["pivot", "from", "to", "own", "q", "least"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries of neighbouring blocks together; for each pivot, the
        distances that a match as good as their k-th best can have from it."""
        parts = []
        for batch in batches:
            for i in range(batch.num_rows):
                at, least, ids, v = (np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in (("queries", np.int64), ("least", np.float64), ("ids", np.int64), ("vectors", np.float64)))
                parts.append((ids[at], v.reshape(-1, dimensions)[at], least))
                if sum(len(x[0]) for x in parts) >= size:
                    yield grouped(parts)
                    parts = []
        if parts:
            yield grouped(parts)

    return group


def _searched(k: int, dimensions: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, q, least, ids, v = (np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in (("own", np.int64), ("q", np.float64), ("least", np.float64), ("ids", np.int64), ("vectors", np.float64)))
                found = list(_best(q.reshape(-1, dimensions) @ v.reshape(-1, dimensions).T, ids, own, k, least))
                if found:
                    a, b, s = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(s)], names=["query_id", "match_id", "score"])

    return search


def largest_products(vectors: DataFrame, k: int, pivots: int = PIVOTS, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """For each query, the `k` vectors with the largest inner products.

    ``vectors`` has ``id`` (bigint, unique), ``query`` (boolean: whether the
    row is a query) and ``v`` (array of double).  Returns ``query_id``,
    ``rank`` (from 1), ``match_id`` and ``score``: every other row is a
    candidate, ties go to the smaller id, and with fewer than `k` candidates
    all are returned.

    Rows without id, vectors that are null or empty or hold a null or
    non-finite component, and vectors whose number of components isn't the
    table's most frequent one take no part.
    """
    work_root(vectors.sparkSession)
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("id").cast("bigint").alias("id"), F.coalesce("query", F.lit(False)).alias("query"), F.col("v").cast("array<double>").alias("v")).where(F.col("id").isNotNull() & (F.size("v") > 0) & ~bad)
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    sizes = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(square).alias("length"), F.count_if("query").alias("queries")).orderBy(F.desc("rows"), "n").first()
    dimensions, length, rows, queries = (sizes.n, sizes.length, sizes.rows, sizes.queries) if sizes else (1, 0.0, 0, 0)
    usable = usable.where(F.size("v") == dimensions)
    picked = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, pivots / max(1, rows))
    centres = [r.v for r in usable.where(picked).select("v").collect()] or [[0.0] * dimensions]
    centres = np.array(centres)
    centres = np.hstack((centres, np.sqrt(np.maximum(length - (centres**2).sum(axis=1, keepdims=True), 0))))

    placed = usable.mapInArrow(_placed(centres, length), "id bigint, query boolean, v array<double>, pivot int, distance double").checkpoint()
    index = (placed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
             .mapInArrow(_blocks(k, block), "pivot int, low double, high double, ids binary, vectors binary, queries binary, least binary")).checkpoint()
    groups = index.where(F.length("queries") > 0).coalesce(1 + queries // group).mapInArrow(_groups(centres, length, dimensions, group), "pivot int, from double, to double, own binary, q binary, least binary")
    met = index.select("pivot", "low", "high", "ids", "vectors").join(groups, "pivot").where((F.col("high") >= F.col("from")) & (F.col("low") <= F.col("to")))
    found = met.select("own", "q", "least", "ids", "vectors").mapInArrow(_searched(k, dimensions), "query_id bigint, match_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id"))
    return found.select("query_id", rank.alias("rank"), "match_id", "score").where(F.col("rank") <= k)


def scaled(column: Column | str, factor: int) -> Column:
    """Each component times `factor`, rounded down, as double."""
    return F.transform(column, lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), float("nan")).otherwise(F.floor(x.cast("double") * factor).cast("double")))
