"""Stored incident counts per area and month, kept up to date export by export.

Beside the counts lies the area and month in which each report number is counted.
An export is compared with those of its own report numbers only, and the counts
change by the difference; the reports are not counted again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import year_month
from blotter.streaming.sinks import new_version, stored_versions

PLACE = ["area_code", "year_month"]


def _place() -> Column:
    """Area and month of an incident; null if it lacks one of them."""
    place = F.struct("area_code", year_month("occurred_date").alias("year_month"))
    return F.when(F.col("area_code").isNotNull() & F.col("occurred_date").isNotNull(), place)


def _store(moves: DataFrame, counts: DataFrame | None, path: str, version: int) -> None:
    """Store which report numbers moved (`old`, `new`) and then the counts that follow.

    A version counts as stored once its counts are complete.  One that was interrupted
    is never read, and the next attempt takes a new folder.
    """
    spark = moves.sparkSession
    folder = new_version(os.path.join(path, "counts"), version)
    stored = os.path.join(path, "moves", os.path.basename(folder))
    moves.withColumn("version", F.lit(version)).write.parquet(stored)
    moves = spark.read.parquet(stored)
    changes = moves.select(F.explode(F.array(
        F.struct(F.col("new").alias("place"), F.lit(0).alias("n_before"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("old").alias("place"), F.lit(0).alias("n_before"), F.lit(0).alias("added"), F.lit(1).alias("removed")))).alias("c"))
    changes = changes.where("c.place is not null").select("c.place.*", "c.n_before", "c.added", "c.removed")
    if counts is not None:
        changes = changes.unionByName(counts.where("n > 0").select(*PLACE, F.col("n").alias("n_before"), F.lit(0).alias("added"), F.lit(0).alias("removed")))
    sums = changes.groupBy(*PLACE).agg(*(F.sum(c).alias(c) for c in ("n_before", "added", "removed")))
    sums.withColumn("n", F.expr("n_before + added - removed")).write.parquet(folder)


def store_monthly_counts(incidents: DataFrame, path: str) -> None:
    """Count each report number once and store the counts under ``path``.

    Of the dated rows of a number, the one with the smallest area, then the earliest
    date, says where it counts.  Rows without an area or a date are left out.
    """
    first = F.min(F.struct("area_code", "occurred_date")).alias("first")
    numbers = incidents.where("area_code is not null and occurred_date is not null").groupBy("incident_id").agg(first)
    moves = numbers.select("incident_id", "first.*").select("incident_id", _place().alias("new"))
    _store(moves.withColumn("old", F.lit(None).cast(moves.schema["new"].dataType)), None, path, 0)


def refresh_monthly_counts(export: DataFrame, path: str) -> None:
    """Bring the counts under ``path`` up to date with a new export.

    ``export`` has canonical incidents with ``file_name`` and ``line_no``.  The last line of
    a report number says where it counts from now on; without an area or a date it
    counts nowhere.  Applying an export again changes nothing.
    """
    spark = export.sparkSession
    versions = stored_versions(spark, os.path.join(path, "counts"))
    last = max(versions)
    latest = F.max_by(F.struct("area_code", "occurred_date"), F.struct("file_name", "line_no")).alias("latest")
    numbers = export.where("incident_id is not null").groupBy("incident_id").agg(latest)
    numbers = numbers.select("incident_id", "latest.*").select("incident_id", _place().alias("new"))
    known = spark.read.parquet(*(os.path.join(path, "moves", os.path.basename(f)) for f in versions.values()))
    known = known.join(numbers.select("incident_id"), "incident_id", "left_semi").groupBy("incident_id").agg(
        F.max_by(F.struct("new"), "version").alias("known"))
    moves = numbers.join(known, "incident_id", "left").select("incident_id", "new", F.col("known.new").alias("old"))
    _store(moves.where(~F.col("new").eqNullSafe(F.col("old"))), spark.read.parquet(versions[last]), path, last + 1)


def monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts (``n``) per area and month, with what the last export changed:
    the count before it and the report numbers that came and went."""
    versions = stored_versions(spark, os.path.join(path, "counts"))
    return spark.read.parquet(versions[max(versions)]).select(*PLACE, "n_before", "added", "removed", "n")
