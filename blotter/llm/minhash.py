"""Similar texts found by banded minimum hashes and confirmed exactly.

Items (documents or paragraphs) with equal values in a band meet.  First every
item is compared with its nearest neighbours in the sorted order of each band,
which joins nearly all that belong together with a number of pairs that grows
with the items, however many share a band.  The order within a band is that of
the next bands, which puts the most alike side by side.

Where a band still holds items of several components, those outside its largest
one are then compared with all others of the band, set by set, inside bounded
blocks.  So any two similar items that share a band end in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import shingles as sh
from blotter.operators.graph import connected_components

REACH = 3
PERCENT = 75
#: Shingles on each side of a block in which sets are compared, on average.
BLOCK = 1 << 16


def multipliers(n: int, seed: int) -> np.ndarray:
    """`n` odd factors; multiplying by one permutes the 64-bit values."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1 << 62, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def extremes(values: np.ndarray, bounds: np.ndarray, factors: np.ndarray, both: bool) -> np.ndarray:
    """For each non-empty set, the minimum under each permutation, followed by
    the maxima if `both` are kept: a row for each value, a column for each set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(factors) * (1 + both), len(starts)), np.uint64)
    for k, factor in enumerate(factors if len(starts) else ()):
        permuted = values * factor
        np.minimum.reduceat(permuted, starts, out=out[k])
        if both:
            np.maximum.reduceat(permuted, starts, out=out[len(factors) + k])
    return out


def band_column(values: np.ndarray, n_bands: int, bounds: np.ndarray) -> pa.Array:
    """Each set's band keys as a list, empty for an empty set.  Band j hashes
    the values j, j + n_bands, ... of `extremes`."""
    keys = np.zeros((n_bands, values.shape[1]), np.uint64)
    for j in range(n_bands):
        keys[j] = j + 1
        for row in values[j::n_bands]:
            keys[j] = sh.mix(keys[j] * np.uint64(31) + row)
    sizes = np.where(np.diff(bounds) > 0, n_bands, 0)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.T.ravel().view(np.int64)))


def _neighbours(reach: int):
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs within a sorted partition; its first and last rows also go out
        (b null), to meet those of the neighbouring partitions."""
        part = TaskContext.get().partitionId() << 32
        key = item = np.zeros(0, np.int64)
        seen = 0

        def rows(a, b, key, place):
            return pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(key), pa.array(place)], names=["a", "b", "key", "place"])

        for batch in batches:
            carried = len(key)
            key = np.concatenate((key, batch["key"].to_numpy(zero_copy_only=False)))
            item = np.concatenate((item, batch["item"].to_numpy(zero_copy_only=False)))
            new = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))[: len(key)]
            key, item = key[new], item[new]
            lows, highs = [], []
            for d in range(1, min(reach, len(key) - 1) + 1):
                at = np.flatnonzero(key[d:] == key[:-d])
                at = at[at + d >= carried]
                lows.append(np.minimum(item[at], item[at + d]))
                highs.append(np.maximum(item[at], item[at + d]))
            if lows:
                a, b = np.concatenate(lows), np.concatenate(highs)
                yield rows(a, pa.array(b), np.zeros(len(a), np.int64), np.zeros(len(a), np.int64))
            if seen < reach:
                head = slice(carried, carried + reach - seen)
                n = len(key[head])
                yield rows(item[head], pa.nulls(n, pa.int64()), key[head], part + seen + np.arange(n))
            seen += len(key) - carried
            key, item = key[-reach:], item[-reach:]
        n = max(0, min(len(key), seen - reach))
        if n:
            yield rows(item[-n:], pa.nulls(n, pa.int64()), key[-n:], part + seen - n + np.arange(n))

    return pair


def candidate_pairs(signed: DataFrame, reach: int = REACH) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of items that are neighbours in a band, of
    ``item`` (bigint) and ``bands``.  Repeated rows change nothing.

    The rows are dealt out by ranges of (band, order), so a band that many
    items share is split over tasks.
    """
    bands = F.col("bands")
    size = F.size(bands)
    keyed = signed.select("item", "bands", F.posexplode(bands).alias("place", "key")).select(
        "item", "key", F.element_at(bands, F.pmod(F.col("place") + 1, size) + 1).alias("next"))
    found = (keyed.repartitionByRange("key", "next", "item").sortWithinPartitions("key", "next", "item")
             .mapInArrow(_neighbours(reach), "a bigint, b bigint, key bigint, place bigint")).checkpoint()
    inner = found.where(F.col("b").isNotNull()).select("a", "b")
    # A few rows for each partition, whatever the input's size.
    order = Window.partitionBy("key").orderBy("place")
    edges = found.where(F.col("b").isNull()).select("a", *(F.lead("a", d).over(order).alias(f"n{d}") for d in range(1, reach + 1)))
    outer = edges.select(F.col("a"), F.explode(F.array(*(f"n{d}" for d in range(1, reach + 1)))).alias("b"))
    return inner.unionByName(outer.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).where("a < b").distinct()


def _confirm(percent: int, size: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b = batch["a"].to_numpy(zero_copy_only=False), batch["b"].to_numpy(zero_copy_only=False)
            second, offsets = sh.texts(batch["text_b"])
            linked = np.zeros(len(a), bool)
            for run in sh.batch_words(batch["text_a"]):
                for i in range(len(run.bounds) - 1):
                    at = run.first + i
                    if b[at] != last:
                        last, other = b[at], sh.shingle_set(sh.words(second[offsets[at] : offsets[at + 1]])[2], size)
                    linked[at] = sh.similar(sh.shingle_set(run.hashes[run.bounds[i] : run.bounds[i + 1]], size), other, percent)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["src", "dst"])

    return confirm


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT, size: int = sh.SHINGLE_WORDS) -> DataFrame:
    """The pairs (``src``, ``dst``) whose full shingle sets share at least
    `percent` hundredths of their union; ``texts`` has ``item`` and ``text``."""
    first = texts.select(F.col("item").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("item").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent, size), "src bigint, dst bigint")


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in sh.batch_words(batch["text"]):
                n = len(run.bounds) - 1
                found = [sh.shingle_set(run.hashes[a:b], size) for a, b in zip(run.bounds[:-1], run.bounds[1:], strict=True)]
                lengths = np.array([len(x) for x in found], np.int32)
                yield pa.RecordBatch.from_arrays([batch["item"].slice(run.first, n), pa.array(lengths), pa.array([x.tobytes() for x in found], pa.binary())], names=["item", "n", "shingles"])

    return sets


def _component_links(percent: int):
    def link(block: pa.Table) -> pa.Table:
        """Pairs of components with a link between a row that is `rest` and one
        that isn't, each pair once."""
        rest = block["rest"].to_numpy()
        component, n = block["component"].to_numpy(), block["n"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"].combine_chunks()]
        rows = np.flatnonzero(rest)
        linked = set()
        if len(rows) and len(rows) < len(rest):
            values = np.concatenate([sets[i] for i in rows])
            order = np.argsort(values, kind="stable")
            owners = np.repeat(np.arange(len(rows)), n[rows])[order]
            values, starts, counts = np.unique(values[order], return_index=True, return_counts=True)
            for i in np.flatnonzero(~rest):
                at = np.minimum(np.searchsorted(values, sets[i]), len(values) - 1)
                at = at[values[at] == sets[i]]
                many = counts[at]
                places = np.arange(many.sum()) + np.repeat(starts[at] - np.cumsum(many) + many, many)
                shared = np.bincount(owners[places], minlength=len(rows))
                near = 100 * shared >= percent * (n[rows].astype(np.int64) + n[i] - shared)
                linked |= {(int(c), int(component[i])) for c in np.unique(component[rows[near]]) if c != component[i]}
        pairs = np.array(sorted(linked), np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return link


def _links_between(members: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame | None:
    """Links (``src``, ``dst``) between components whose items share a band;
    None if no crowded band holds several.  ``members`` has ``item``, ``bands``
    and ``component``.

    Similar sets differ in size by a bounded factor, so items meet by band and
    class of size; a class with much text is split into blocks on both sides.
    """
    keyed = members.select("item", "component", F.explode("bands").alias("key"))
    parts = keyed.groupBy("key", "component").agg(F.count("*").alias("n"))
    crowded = (parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts"))
               .where((F.col("n") > REACH + 1) & (F.col("parts") > 1)).select("key", F.col("largest.component").alias("largest")).checkpoint())
    if crowded.isEmpty():
        return None
    met = keyed.join(crowded, "key").select("key", "item", "component", (F.col("component") != F.col("largest")).alias("rest")).checkpoint()
    sets = texts.join(met.select("item").distinct(), "item", "left_semi").select("item", "text").mapInArrow(_sets(size), "item bigint, n int, shingles binary").checkpoint()

    # Classes a little wider than the factor, so that rounding can't part two similar sets by more than one.
    step = F.floor(F.log("n") / (1.0001 * math.log(100 / percent))).cast("int")
    met = met.join(sets.select("item", "n", step.alias("step")), "item").checkpoint()
    rest = met.where("rest")
    others = met.withColumn("step", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)))

    def blocks(name):
        return F.least(F.ceil(F.sum("n") / BLOCK), F.count("*")).cast("int").alias(name)

    cells = rest.groupBy("key", "step").agg(blocks("across")).join(others.groupBy("key", "step").agg(blocks("down")), ["key", "step"]).checkpoint()

    def dealt(rows, own, other, is_rest):
        place = F.pmod(F.xxhash64("item"), F.col(own)).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return rows.join(cells, ["key", "step"]).select("key", "step", place, every, "item", "component", F.lit(is_rest).alias("rest"))

    rows = dealt(rest, "across", "down", True).unionByName(dealt(others, "down", "across", False)).join(sets, "item")
    return (rows.groupBy("key", "step", "across_block", "down_block").applyInArrow(_component_links(percent), "src bigint, dst bigint")).distinct()


def similar_groups(signed: DataFrame, texts: DataFrame, pairs: DataFrame, percent: int = PERCENT, size: int = sh.SHINGLE_WORDS) -> DataFrame:
    """``item`` and ``component`` (its smallest item) of every row of ``signed``
    (``item``, ``bands``); ``texts`` has ``item`` and ``text``, ``pairs`` the
    `candidate_pairs` of ``signed``.

    Items are linked if they share a band and their sets of `size`-word shingles
    share at least `percent` hundredths of their union.
    """
    return linked_groups(signed, texts, confirmed_links(pairs, texts, percent, size), percent, size)


def linked_groups(signed: DataFrame, texts: DataFrame, links: DataFrame, percent: int = PERCENT, size: int = sh.SHINGLE_WORDS) -> DataFrame:
    """`similar_groups` for candidates that are confirmed already (``src``, ``dst``)."""
    found = connected_components(links).withColumnRenamed("node", "item")
    members = signed.join(found, "item", "left").select("item", "bands", F.coalesce("component", "item").alias("component")).checkpoint()
    between = _links_between(members, texts, percent, size)
    if between is None:
        return members.select("item", "component")
    joined = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return members.join(joined, "component", "left").select("item", F.coalesce("whole", "component").alias("component"))
