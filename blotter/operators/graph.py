"""Connected components of an edge list, as iterated DataFrame joins.

Large-star / small-star (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): every round rewires each node's edges
toward the smallest node id it knows, and the graph collapses into stars
around each component's minimum in O(log^2 n) rounds, however long the
paths are.  Each round is two aggregates and two joins; no node's
neighbour list is ever collected, so a hub with millions of edges costs
map-side partial aggregation, not memory in one task.  Lineage is cut
with ``checkpoint()`` (into the session's checkpoint folder) every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.workspace import work_root


def _undirected(edges: DataFrame) -> DataFrame:
    # Both directions come from one row, so the edges are worked out once.
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(both)).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest of itself and
    # its neighbours.
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    big = e.where(F.col("dst") > F.col("src"))
    out = big.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    small = e.where(F.col("dst") < F.col("src"))
    m = small.groupBy("src").agg(F.min("dst").alias("m"))
    moved = small.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("src"), F.col("m").alias("dst"))
    out = moved.unionByName(own).where(F.col("src") != F.col("dst"))
    return _undirected(out)


def _digest(e: DataFrame) -> Row:
    """The number of edges and two checksums of them, 128 bits together."""
    return e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64(F.lit(1), "dst", "src"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component``
    (the smallest node id of its component).

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; edges
    are undirected and self-loops are ignored.
    """
    work_root(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    before, now = None, _digest(e)
    # Converged when a full round leaves the edge set unchanged.
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _digest(e)
    # At convergence every component is a star around its minimum.
    parent = e.groupBy("src").agg(F.min("dst").alias("m"))
    members = parent.select(F.col("src").alias("node"),
                            F.least(F.col("src"), F.col("m")).alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots).distinct()
