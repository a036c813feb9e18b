"""End-to-end batch jobs over raw export lines: each reads
the export, computes its reports, writes them as tables under an output
folder, and returns its main result read back from what it wrote.

The export is parsed once per job into a canonical table on storage; the
reports then read that columnar table (pruned, with filters pushed into
the scan) instead of re-parsing text for every report.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators.counting import count_by, rank_within, top_k
from blotter.operators.parallelism import spread
from blotter.plans import demographics, mo_codes, quality, seasonal, status
from blotter.sources import export
from blotter.sources.csv_files import read_export_lines
from blotter.sources.reports import CANONICAL_COLUMNS, load_incidents


def _write(df: DataFrame, path: str) -> None:
    # Never replaces existing data: a job writes only into folders that do
    # not exist yet, so it cannot delete anything it did not create.
    df.write.mode("errorifexists").parquet(path)


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines once and store them all in ``<out>/lines``, in a
    partition for each outcome: accepted ones as incidents, rejected ones with
    their reason, headers as they are.  Returns the stored table."""
    rows = export.classified_lines(lines)
    path = os.path.join(out_dir, "lines")
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(rows.schema).parquet(path)


def accepted_lines(stored: DataFrame) -> DataFrame:
    """The incidents of ``ingest``, with file name and line number."""
    return stored.where("outcome = 'accepted'").drop("outcome", "value", "reason")


def rejected_lines(stored: DataFrame) -> DataFrame:
    """The quarantine of ``ingest``."""
    return stored.where("outcome = 'rejected'").select("file_name", "line_no", "value", "reason")


def _incidents(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    return accepted_lines(ingest(lines, out_dir)).select(*CANONICAL_COLUMNS)


def _show(title: str, df: DataFrame, n: int = 20) -> list[Row]:
    """Print the first ``n`` rows and return them."""
    rows = df.limit(n).collect()
    print(title, *("  " + ", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows), sep="\n")
    return rows


def _shown(title: str, df: DataFrame, n: int) -> DataFrame:
    """Print the ``n`` rows that ``df`` has at most, and return them as a table
    that needn't be computed again."""
    return df.sparkSession.createDataFrame(_show(title, df, n), df.schema)


def seasonal_trends_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The seasonal program: ingest, preview 20 rows, derive the feature
    table, write the eleven reports as tables, and return them stacked.

    The reports come from one grouping-sets aggregate over the canonical
    table (``seasonal_counts``), written once; each report then reads only
    that small aggregate instead of scanning the incidents again.
    """
    incidents = _incidents(spark, lines, out_dir)
    _show("incident preview", seasonal.incident_preview(incidents))
    _write(seasonal.incident_features(incidents), os.path.join(out_dir, "features"))
    counts_path = os.path.join(out_dir, "seasonal_counts")
    _write(seasonal.seasonal_counts(incidents), counts_path)
    reports = seasonal.seasonal_reports_from_counts(spark.read.parquet(counts_path))
    for name, df in reports.items():
        _write(df, os.path.join(out_dir, name))
    written = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in reports}
    return seasonal.seasonal_union(written)


def victim_demographics_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The demographics program: one summary row, plus the busiest report
    dates written beside it."""
    incidents = _incidents(spark, lines, out_dir)
    summary_path = os.path.join(out_dir, "summary")
    _write(demographics.demographics_summary(incidents), summary_path)
    _write(demographics.busiest_report_dates(incidents), os.path.join(out_dir, "busiest_report_dates"))
    summary = spark.read.parquet(summary_path)
    _show("victim demographics", summary)
    return summary


def mo_code_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The MO program: every code counted over the export read as strings;
    the 20 most frequent are shown."""
    strings = export.csv_scan_strings(lines)
    counts = mo_codes.mo_code_counts(strings.select(F.col("mocodes").alias("mo_codes")))
    path = os.path.join(out_dir, "mo_code_counts")
    _write(counts, path)
    out = spark.read.parquet(path)
    _show("most frequent MO codes", top_k(out, "mo_code", 20))
    return out


def safest_areas_job(lines: DataFrame, k: int = 11) -> DataFrame:
    """The area program as written: lines counted by their fifth plain
    comma-separated field (headers included), the ``k`` smallest counts."""
    counts = count_by(export.raw_field(lines, 4), "field_value")
    out = top_k(counts, "field_value", k, ascending=True)
    return _shown("areas with the fewest lines", out, k)


def weapon_trends_job(lines: DataFrame, k: int = 11) -> DataFrame:
    """The weapon trends as plain text fields: the ``k`` most frequent raw
    values of fields 16 (``code``) and 17 (``desc``), headers and blanks
    included.  Both lists come from one pass over the lines."""
    counts = count_by(export.raw_fields(lines, {"code": 16, "desc": 17}), "list", "field_value")
    ranked = rank_within(counts, "list", [F.col("n").desc(), F.col("field_value").asc()], k)
    out = ranked.select("list", "field_value", "n").orderBy("list", F.col("n").desc(), "field_value")
    return _shown("most frequent raw weapon values", out, 2 * k)


# ------------------------------------------------ table-maintenance jobs

def load_job(spark: SparkSession, reports: DataFrame, out_dir: str) -> DataFrame:
    """Write the canonical incident table (declared schema, no inference)
    to ``<out>/incidents`` and return it as stored."""
    path = os.path.join(out_dir, "incidents")
    _write(load_incidents(spread(reports)), path)
    return spark.read.parquet(path)


def validate_job(spark: SparkSession, reports: DataFrame, police_areas: DataFrame,
                 crime_types: DataFrame, out_dir: str) -> DataFrame:
    """Check every report row once and store it, whole, in ``<out>/checked``:
    the partition ``clean=false`` is the quarantine, whose rows list the rules
    they break.  The clean rows also go to ``<out>/clean`` as canonical
    incidents.  Returns one row per broken rule."""
    checked = quality.rule_checks(reports, police_areas, crime_types).withColumn("clean", F.size("broken") == 0)
    path = os.path.join(out_dir, "checked")
    checked.write.mode("errorifexists").partitionBy("clean").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    _write(load_incidents(stored.where("clean")), os.path.join(out_dir, "clean"))
    return quality.broken_rules(stored.where("not clean"))


def dedupe_job(spark: SparkSession, reports: DataFrame, out_dir: str) -> DataFrame:
    """Write one row per report number to ``<out>/reports``."""
    path = os.path.join(out_dir, "reports")
    _write(quality.dedupe_reports(reports), path)
    return spark.read.parquet(path)


def status_job(spark: SparkSession, reports: DataFrame, updates: DataFrame,
               out_dir: str) -> DataFrame:
    """Apply the change feed: write the current status per report number
    (``<out>/current_status``), the report table with that status in place
    (``<out>/reports``) and the changes for unknown numbers
    (``<out>/rejected``).  Every output is recomputed from its inputs, so
    applying the same feed twice gives the same tables."""
    current_path = os.path.join(out_dir, "current_status")
    _write(status.apply_status_updates(reports, updates), current_path)
    current = spark.read.parquet(current_path)
    updated = reports.drop("status", "status_desc").join(
        current.select("dr_no", "status", "status_desc"), "dr_no", "left")
    _write(updated.select(*reports.columns), os.path.join(out_dir, "reports"))
    _write(status.unknown_report_updates(reports, updates), os.path.join(out_dir, "rejected"))
    return current


def master_job(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """Write the master table (``<out>/master``) and return the stored table."""
    path = os.path.join(out_dir, "master")
    _write(table, path)
    return spark.read.parquet(path)


def history_job(spark: SparkSession, updates: DataFrame, out_dir: str) -> DataFrame:
    """Build the status history in two deliveries: the changes received
    before the median arrival time first, then the rest merged into the
    stored history, as a daily job would.  Returns the merged history."""
    cutoff = updates.agg(F.percentile_approx(F.unix_timestamp("received_at"), 0.5).alias("t")).first()["t"]
    return merge_history_job(spark, updates, F.timestamp_seconds(F.lit(cutoff)), out_dir).drop("change")


def merge_history_job(spark: SparkSession, updates: DataFrame, batch_from: Column, out_dir: str) -> DataFrame:
    """Merge the changes received from ``batch_from`` on (or without an arrival
    time) into the stored history of all earlier ones.

    ``<out>/history-1`` holds the history before the merge and
    ``<out>/history-2`` the one after it.  Returns the latter with ``change``:
    ``added`` for a change of the batch, ``changed`` for an interval that the
    merge gave another end, else ``kept``.
    """
    before = F.coalesce(F.col("received_at") < batch_from, F.lit(False))
    first_path, final_path = (os.path.join(out_dir, f"history-{k}") for k in (1, 2))
    _write(status.status_history(updates.where(before)), first_path)
    history = spark.read.parquet(first_path)
    _write(status.merge_status_history(history, updates.where(~before)), final_path)
    old = history.select("update_id", F.col("valid_to").alias("_ended"), F.lit(True).alias("_old"))
    change = (F.when(F.col("_old").isNull(), "added")
              .when(~F.col("valid_to").eqNullSafe(F.col("_ended")), "changed").otherwise("kept"))
    merged = spark.read.parquet(final_path)
    return merged.join(old, "update_id", "left").select(*merged.columns, change.alias("change"))


def ingest_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse and store export lines; return the accepted rows as stored."""
    return accepted_lines(ingest(lines, out_dir))


def load_files_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the export CSV files under ``path``: store every line by outcome
    and print the most frequent crime types.  Returns, for each file and
    outcome, the number of lines, the first and last of them, and the distinct
    incidents among them."""
    stored = ingest(read_export_lines(spark, path), out_dir)
    _show("most frequent crime types", seasonal.top_crime_types(accepted_lines(stored)))
    return stored.groupBy("file_name", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"), F.count_distinct("incident_id").alias("reports"))
