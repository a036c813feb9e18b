"""The next row of each row within its key, in a given order, without
putting all rows of one key into one task.

A window partitioned by key sends every row of a key to one task; a key
holding a third of the data would make that task a third of the job.
Here the rows are range-partitioned on (key, order), which splits a hot
key across many partitions by its order columns, and sorted within each
partition.  A monotonically increasing id then numbers rows so that the
next row inside a partition has the id plus one: an equi-join on a unique
id, which cannot skew.  The last row of each partition takes the first
row of the next non-empty partition, found in a table with two rows per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import work_root

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def next_in_order(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  partitions: int | None = None, prefix: str = "next_") -> DataFrame:
    """``df`` with ``prefix + c`` for each ``c`` in ``carry``: the values of
    the next row with the same ``key`` in ``order`` (null for the last).

    Rows must be unique on (key, order).  The numbered table is
    checkpointed, so a lost executor cannot renumber half of it.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order]
    numbered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint())
    nxt = numbered.select((F.col("_row") - 1).alias("_row"), F.col(key).alias("_next_key"),
                          *[F.col(c).alias(f"_n_{c}") for c in carry])
    joined = numbered.join(nxt, "_row", "left")

    # Partition boundaries: each partition's first row and last row.
    within = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    firsts = numbered.where(within == 0).select(
        "_row", F.lit(0).alias("_is_last"),
        F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in carry]).alias("_first"))
    lasts = joined.where(F.col("_next_key").isNull()).select(
        "_row", F.lit(1).alias("_is_last"), F.lit(None).alias("_first"))
    edges = firsts.unionByName(lasts, allowMissingColumns=True)
    w = Window.orderBy("_row", "_is_last").rowsBetween(1, Window.unboundedFollowing)
    following = F.first("_first", ignorenulls=True).over(w)
    fixes = (edges.withColumn("_following", following).where(F.col("_is_last") == 1)
             .select("_row", "_following"))
    out = joined.join(F.broadcast(fixes), "_row", "left")
    same_in = F.col("_next_key") == F.col(key)
    same_across = F.col("_following.k") == F.col(key)
    result = out
    for c in carry:
        result = result.withColumn(
            prefix + c,
            F.when(same_in, F.col(f"_n_{c}")).when(same_across, F.col(f"_following.{c}")))
    return result.drop("_row", "_next_key", "_following", *[f"_n_{c}" for c in carry])
