"""Idempotent micro-batch sinks and readers of what they wrote."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions
    it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to the
    ``batch_id=<id>`` partition of ``path``, replacing only that partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), path, BATCH)
    return write


def stored_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders under ``path`` named ``<batch>-<anything>`` whose write is complete,
    by batch."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    done = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(place, "*/_SUCCESS"))
    folders = [status.getPath().getParent() for status in done or []]
    return {int(f.getName().split("-")[0]): f.toString() for f in folders}


def new_version(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{batch_id}-{uuid.uuid4().hex[:12]}")


def upsert_writer(path: str, schema: T.StructType, keys: Sequence[str],
                  every: int = 16) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``path`` a current table with one
    row per key: a micro-batch's rows replace those of the same keys.

    Each micro-batch is stored by itself, and after ``every`` of them the whole table
    is written once more into a new folder, so that readers don't go through all
    earlier ones.  Nothing that a reader needs is ever replaced: after a crash at any
    point, the replayed batch writes its own rows again, and no others are missing.
    """
    write_batch = batch_writer(os.path.join(path, "changes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if (batch_id + 1) % every == 0:
            read_upserted(batch.sparkSession, path, schema, keys).write.parquet(new_version(os.path.join(path, "tables"), batch_id))
    return write


def read_table(spark: SparkSession, path: str, schema: T.StructType, *partitions: T.StructField) -> DataFrame:
    """What a writer stored under ``path``, with its partition columns; empty
    when nothing has been written yet."""
    full = T.StructType([*schema.fields, *partitions])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row appended by ``batch_writer``, without the batch id."""
    return read_table(spark, path, schema, T.StructField(BATCH, T.LongType())).drop(BATCH)


def read_upserted(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current table that ``upsert_writer`` keeps: its last whole copy with the
    batches since then, the newest row of each key."""
    changes = read_table(spark, os.path.join(path, "changes"), schema, T.StructField(BATCH, T.LongType()))
    tables = stored_versions(spark, os.path.join(path, "tables"))
    if tables:
        last = max(tables)
        whole = spark.read.schema(schema).parquet(tables[last]).withColumn(BATCH, F.lit(last).cast("long"))
        changes = whole.unionByName(changes.where(F.col(BATCH) > last))
    values = [f.name for f in schema if f.name not in keys]
    newest = F.max_by(F.struct(*values), BATCH).alias("newest")
    return changes.groupBy(*keys).agg(newest).select(*(F.col(f"newest.{n}") if n in values else F.col(n) for n in schema.names))


def read_closed(spark: SparkSession, path: str, schema: T.StructType, derive: Callable[[DataFrame], DataFrame],
                result: T.StructType, closed: bool) -> DataFrame:
    """What ``derive`` makes of all rows that ``batch_writer`` stored under ``path``,
    computed once when the feed is closed and stored beside them.

    Until then nothing is given.  Another call returns the stored result, unless
    batches with rows have come since.
    """
    stored = read_table(spark, os.path.join(path, "changes"), schema, T.StructField(BATCH, T.LongType()))
    last = stored.agg(F.max(BATCH)).first()[0]
    if not closed or last is None:
        return spark.createDataFrame([], result)
    results = os.path.join(path, "results")
    if last not in stored_versions(spark, results):
        derive(stored.drop(BATCH).distinct()).write.parquet(new_version(results, last))
    return spark.read.schema(result).parquet(stored_versions(spark, results)[last])


def run_to_end(writer) -> None:
    """Start a stream that processes every available input and stops, and wait
    for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
