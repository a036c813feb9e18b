"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the
    cluster's default parallelism).

    A table stored in few large files is read by few tasks; when the next
    step is expensive per row (regular expressions over text), the rows
    are first dealt round-robin to more tasks.  Input already split more
    finely is returned unchanged, so large inputs pay no extra shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
