"""Vector clustering against plain k-means in whole numbers."""

import hashlib
import itertools

import numpy as np

from blotter.llm import centroids


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(4), repeat=3)))
    keys = [k.tobytes() for k in centroids.hilbert_keys(points, 2)]
    ordered = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def _plain(ids, x, k, rounds):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    means = x[first].copy()
    for step in range(rounds + 1):
        squares = ((x[:, None] - means) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if step < rounds:
            for j in np.unique(nearest):
                own = x[nearest == j]
                means[j] = own.sum(axis=0) // len(own)
    return nearest, squares.min(axis=1), means


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-40, 40, (1500, 6)) + rng.integers(-3, 3, (12, 6))[rng.integers(0, 12, 1500)] * 100
    # A third of all rows are one vector, and some rows come twice.
    x[:500], x[-20:] = x[0], x[-40:-20]
    ids = np.arange(1500)
    ids[-20:] = ids[-40:-20]
    odd = [(9001, None), (9002, [1, 2]), (9003, [1, 2, 3, 4, 5, None]), (None, [0] * 6), (9004, [1 << 40] + [0] * 5), (9005, [])]
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, x)] + [(*r, 1) for r in odd]
    vectors = spark.createDataFrame(rows, "id long, v array<bigint>, cluster int").repartition(4)
    for k in (1, 16):
        found = centroids.cluster_vectors(vectors, dimensions=6, k=k)
        nearest, distance, means = _plain(ids, x, k, 3)
        assert sorted((r.id, r.cluster, r.distance) for r in found.assigned.collect()) == sorted(zip(ids, nearest, distance))
        for r in found.clusters.collect():
            own = nearest == r.cluster
            assert (r.size, r.inertia, r.centroid) == (own.sum(), distance[own].sum(), means[r.cluster].tolist())


def test_no_vectors(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([], "id long, v array<bigint>"), dimensions=6)
    assert found.assigned.count() == 0 and found.clusters.count() == 0
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [5, 5]), (2, [9, 9])], "id long, v array<bigint>"), dimensions=2)
    assert {(r.distance) for r in few.assigned.collect()} == {0} and few.clusters.count() == 2
