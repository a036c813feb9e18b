"""Counting and ranking: the aggregation and top-k steps of the reports.

Counts are ``groupBy().agg(count)``, which Spark runs as a partial
(map-side) hash aggregate, one shuffle of per-partition partial counts and
a final aggregate, so a hot key never ships its rows, only its partial
counts.  Top-k is ``orderBy().limit()``, planned as
``TakeOrderedAndProject``: each task keeps its best k and one task merges
k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key combination; nulls form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """One row: for each ``name=predicate``, the number of rows where it holds."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def ordered(keys: Sequence[str]) -> list[Column]:
    """Ascending sort columns with nulls last (the tie-break of every ranking)."""
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k(counts: DataFrame, keys: str | Sequence[str], k: int | None = 10,
          ascending: bool = False, n: str = "n") -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``n``, ties broken by
    the keys ascending with nulls last, so the cut is deterministic.
    ``k=None`` sorts every row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    by = F.col(n).asc() if ascending else F.col(n).desc()
    out = counts.orderBy(by, *ordered(keys))
    return out if k is None else out.limit(k)


def keep_top(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``top``'s keys (a semi-join).

    ``top`` is a top-k result, so its size is bounded by k: it is always
    safe to broadcast, and the join needs no shuffle of ``df``.
    """
    return df.join(F.broadcast(top.select(key)), on=key, how="left_semi")


def rank_within(counts: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k
    without gaps (``row_number``).

    Applied to already-aggregated counts, so each window partition holds
    one row per distinct value within its group, not raw rows.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))
