"""The streaming jobs: current status, export ingest, hourly status-change
counts, quiet cases, bursts of status changes, per-area daily counts and MO code
counts."""

from __future__ import annotations

import contextlib
import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import us_date, utc_hour
from blotter.operators.tokens import tokens
from blotter.sources import export
from blotter.streaming.sinks import (
    batch_writer,
    read_appended,
    read_closed,
    read_upserted,
    run_to_end,
    upsert_writer,
)
from blotter.tables import LINE_SCHEMA, REPORT_SCHEMA, STATUS_UPDATE_SCHEMA

LATE_SECONDS = 7 * 24 * 3600


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files under ``path`` (a folder, or one file's
    path), in arrival order.

    A file source watches folders; a table stored as one file is watched
    through its folder, with a filter on its file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(posixpath.dirname(path.rstrip("/")))
    return reader.parquet(path)


_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession):
    """Start the streams inside this block with RocksDB state, unless the
    session chose a store; the session's setting is restored afterwards.

    For state with one entry per report number, which grows with the
    data: RocksDB keeps it on executor-local disk, backed up to the
    checkpoint, instead of in executor memory.  A query reads the setting
    when it starts, so restoring it leaves the running query unchanged.
    """
    chosen = spark.conf.get(_STATE_STORE_CONF, _IN_MEMORY_STORE)
    if chosen != _IN_MEMORY_STORE:
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_CONF, chosen)


def _paths(work: str) -> dict[str, str]:
    return {name: os.path.join(work, name) for name in ("checkpoint", "table", "quarantine")}


# ------------------------------------------------------- current status

CURRENT_STATUS_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("update_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("status_desc", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def current_status_changes(updates: DataFrame) -> DataFrame:
    """Running latest change per report number (stateful, update mode):
    the maximum of (updated_at, update_id), so a late or redelivered
    update never replaces a newer one."""
    last = F.max(F.struct("updated_at", "update_id", "status", "status_desc")).alias("u")
    return updates.groupBy("dr_no").agg(last).select(
        "dr_no", "u.update_id", "u.status", "u.status_desc", "u.updated_at")


def stream_current_status(spark: SparkSession, source: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the current-status stream over ``source`` until the
    available input is consumed; return the current-status table."""
    p = _paths(work)
    updates = read_stream(spark, source, STATUS_UPDATE_SCHEMA, max_files_per_trigger)
    with _state_on_disk(spark):
        run_to_end(current_status_changes(updates).writeStream.outputMode("update")
                   .option("checkpointLocation", p["checkpoint"])
                   .foreachBatch(upsert_writer(p["table"], CURRENT_STATUS_SCHEMA, ["dr_no"])))
    return read_upserted(spark, p["table"], CURRENT_STATUS_SCHEMA, ["dr_no"])


# ------------------------------------------------------- export ingest

INGESTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("incident_id", T.LongType()), T.StructField("reported_date", T.DateType()),
    T.StructField("occurred_date", T.DateType()), T.StructField("time_hhmm", T.IntegerType()),
    T.StructField("hour", T.IntegerType()), T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()), T.StructField("crime_desc", T.StringType()),
    T.StructField("mo_codes", T.StringType()), T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_sex", T.StringType()), T.StructField("weapon_code", T.StringType()),
    T.StructField("weapon_desc", T.StringType()),
])


def stream_export_ingest(spark: SparkSession, source: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse export lines as they arrive: accepted rows go to the incident
    table and rejected lines to the quarantine, each micro-batch into its
    own partition.  Returns the incident table."""
    p = _paths(work)
    accepted_writer = batch_writer(p["table"])
    rejected_writer = batch_writer(p["quarantine"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the same parsed micro-batch: keep what they store of it
        # instead of reading and parsing the new files twice.
        rows = export.classified_lines(batch).persist()
        try:
            accepted_writer(rows.where(F.col("outcome") == "accepted").select(*INGESTED_SCHEMA.names), batch_id)
            rejected_writer(export.quarantine(rows), batch_id)
        finally:
            rows.unpersist()

    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    run_to_end(lines.writeStream.option("checkpointLocation", p["checkpoint"]).foreachBatch(write))
    return read_appended(spark, p["table"], INGESTED_SCHEMA)


# ------------------------------------------------ closed status feeds

KEPT_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("dr_no", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("updated_at", T.TimestampType()),
])


def _run_closed(spark: SparkSession, source: str, work: str, derive: Callable[[DataFrame], DataFrame],
                result: T.StructType, closed: bool, max_files_per_trigger: int | None) -> DataFrame:
    """Store the status changes of the available input and, if that ends the feed,
    derive the result from all of them.

    Files may come in any order, so a change that belongs to an hour or a case long
    past can still arrive until the feed ends.  Changes received more than seven days
    after they happened are left out, and a redelivered one counts once.
    """
    p = _paths(work)
    late = (F.unix_micros("received_at") - F.unix_micros("updated_at")) > LATE_SECONDS * 1_000_000
    updates = read_stream(spark, source, STATUS_UPDATE_SCHEMA, max_files_per_trigger)
    run_to_end(updates.where(~late).select(*KEPT_SCHEMA.names).writeStream.option("checkpointLocation", p["checkpoint"])
               .foreachBatch(batch_writer(os.path.join(p["table"], "changes"))))
    return read_closed(spark, p["table"], KEPT_SCHEMA, derive, result, closed)


COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("n", T.LongType()),
])


def hourly_status_counts(updates: DataFrame) -> DataFrame:
    """Changes per hour (UTC) and new status."""
    return updates.groupBy(utc_hour("updated_at").alias("window_start"), "status").agg(F.count(F.lit(1)).alias("n"))


def stream_status_change_counts(spark: SparkSession, source: str, work: str, closed: bool = True,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of status changes by new status, given once when the feed ends.

    With ``closed=False`` more input is to come: the changes read so far are kept,
    and no hour is given yet.
    """
    return _run_closed(spark, source, work, hourly_status_counts, COUNT_SCHEMA, closed, max_files_per_trigger)


QUIET_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("dr_no", T.LongType()),
    T.StructField("quiet_since", T.TimestampType()),
])


def quiet_cases(updates: DataFrame, days: int = 90) -> DataFrame:
    """Changes to the open status IC that no other change followed for more than
    ``days`` days.

    Of a report's changes within one stretch of that many days, only the last can be
    such a one, so a report has one row per stretch, however often it changed.
    """
    quiet = days * 86_400_000_000
    at = F.unix_micros("updated_at")
    stretches = updates.groupBy("dr_no", F.floor(at / quiet).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(F.struct("updated_at", "update_id", "status")).alias("last"))
    following = F.lead("first").over(Window.partitionBy("dr_no").orderBy("stretch"))
    latest = updates.agg(F.max(at).alias("latest"))
    since = F.unix_micros("last.updated_at")
    rows = stretches.withColumn("next", following).join(F.broadcast(latest))
    alert = (F.col("last.status") == "IC") & (F.coalesce("next", "latest") - since > quiet)
    return rows.where(alert).select("last.update_id", "dr_no", F.col("last.updated_at").alias("quiet_since"))


def stream_quiet_cases(spark: SparkSession, source: str, work: str, closed: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for open cases without a change for 90 days, given once when the feed
    ends; ``closed`` as for the hourly counts."""
    return _run_closed(spark, source, work, quiet_cases, QUIET_SCHEMA, closed, max_files_per_trigger)


BURST_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("burst_start", T.TimestampType()),
    T.StructField("burst_end", T.TimestampType()), T.StructField("changes", T.LongType()),
])


def status_change_bursts(updates: DataFrame, days: int = 7) -> DataFrame:
    """Runs of two or more changes of one report, each at most ``days`` days after the
    one before.

    A report's changes within one stretch of that many days belong together, so
    they are counted first, and runs are put together from the stretches.
    """
    gap = days * 86_400_000_000
    at = F.unix_micros("updated_at")
    stretches = updates.groupBy("dr_no", F.floor(at / gap).alias("stretch")).agg(
        F.min("updated_at").alias("first"), F.max("updated_at").alias("last"), F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("dr_no").orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) > gap
    runs = stretches.withColumn("new", F.when(apart, 1).otherwise(0)).withColumn("run", F.sum("new").over(in_time))
    return runs.groupBy("dr_no", "run").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("changes"),
    ).where("changes > 1").drop("run")


def stream_status_change_bursts(spark: SparkSession, source: str, work: str, closed: bool = True,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports whose status changed repeatedly within days, each run given once when
    the feed ends; ``closed`` as for the hourly counts."""
    return _run_closed(spark, source, work, status_change_bursts, BURST_SCHEMA, closed, max_files_per_trigger)


# ----------------------------------------------------- running counts

AREA_DAY_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()), T.StructField("reported_date", T.DateType()),
    T.StructField("n", T.LongType()),
])

MO_COUNT_SCHEMA = T.StructType([
    T.StructField("mo_code", T.StringType()), T.StructField("n", T.LongType()),
])


def stream_area_daily_counts(spark: SparkSession, source: str, work: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows per (area, report day), all days kept (no watermark:
    a report years late still counts).  State holds one counter per
    (area, day)."""
    p = _paths(work)
    reports = read_stream(spark, source, REPORT_SCHEMA, max_files_per_trigger)
    rows = reports.select(F.col("area").alias("area_code"),
                          us_date("date_rptd").alias("reported_date")).where(
        F.col("reported_date").isNotNull())
    counts = rows.groupBy("area_code", "reported_date").agg(F.count(F.lit(1)).alias("n"))
    run_to_end(counts.writeStream.outputMode("update")
               .option("checkpointLocation", p["checkpoint"])
               .foreachBatch(upsert_writer(p["table"], AREA_DAY_SCHEMA, ["area_code", "reported_date"])))
    return read_upserted(spark, p["table"], AREA_DAY_SCHEMA, ["area_code", "reported_date"])


def stream_mo_code_counts(spark: SparkSession, source: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running occurrences of every MO code token, as the batch counts."""
    p = _paths(work)
    reports = read_stream(spark, source, REPORT_SCHEMA, max_files_per_trigger)
    toks = reports.select(F.explode(tokens("mocodes")).alias("mo_code"))
    counts = toks.groupBy("mo_code").agg(F.count(F.lit(1)).alias("n"))
    run_to_end(counts.writeStream.outputMode("update")
               .option("checkpointLocation", p["checkpoint"])
               .foreachBatch(upsert_writer(p["table"], MO_COUNT_SCHEMA, ["mo_code"])))
    return read_upserted(spark, p["table"], MO_COUNT_SCHEMA, ["mo_code"])
