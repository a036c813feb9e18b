"""Case status: the current status of each report from the change feed,
the validity history of its statuses and its transitions, the status as
of an instant, and arrest rates.

The latest change of a report is ``max(struct(updated_at, update_id, ...))``
per report number: a plain aggregate with map-side combine, ties broken by
the larger update id, and indifferent to redelivered copies of an update
(the same row twice has the same maximum), so no separate de-duplication
shuffle is needed.  Report-side values come from one aggregate per report
number, and the two aggregates are joined on the key they are already
partitioned by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import us_date
from blotter.operators.counting import count_by
from blotter.operators.sequence import next_in_order

DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per report number, its latest change: ``dr_no``, ``update_id``,
    ``status``, ``status_desc``, ``updated_at``."""
    last = F.max(F.struct("updated_at", "update_id", "status", "status_desc")).alias("u")
    return updates.groupBy("dr_no").agg(last).select(
        "dr_no", "u.update_id", "u.status", "u.status_desc", "u.updated_at")


def report_status(reports: DataFrame) -> DataFrame:
    """Per report number, the status stored with its rows (the smallest in
    code-point order when its rows disagree) and that row's description."""
    base = F.min(F.struct("status", "status_desc")).alias("s")
    return reports.groupBy("dr_no").agg(base).select("dr_no", "s.status", "s.status_desc")


def apply_status_updates(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Current status of every report number: its latest change if any,
    else its stored status.  Changes for unknown numbers are left out."""
    base = report_status(reports)
    last = latest_updates(updates)
    j = base.alias("r").join(last.alias("u"), "dr_no", "left")
    has = F.col("u.update_id").isNotNull()
    return j.select(
        "dr_no",
        F.when(has, F.col("u.status")).otherwise(F.col("r.status")).alias("status"),
        F.when(has, F.col("u.status_desc")).otherwise(F.col("r.status_desc")).alias("status_desc"),
        F.col("u.updated_at").alias("status_updated_at"),
    )


def unknown_report_updates(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes whose report number is in no report (the reject table), each
    once however often it was delivered."""
    return updates.dropDuplicates(["update_id"]).join(reports.select("dr_no"), "dr_no", "left_anti")


def _ordered_updates(updates: DataFrame) -> DataFrame:
    # One row per update id (redelivered copies are identical rows).
    return updates.dropDuplicates(["update_id"])


def _with_next(updates: DataFrame) -> DataFrame:
    """Each unique change with the next change of its report (by time,
    then update id), hot report numbers split across tasks."""
    return next_in_order(_ordered_updates(updates), "dr_no", ["updated_at", "update_id"],
                         ["updated_at", "update_id", "status"])


def status_history(updates: DataFrame) -> DataFrame:
    """One validity interval per change: from its ``updated_at`` to the next
    change of the same report (by time, then update id); the last is
    current and open-ended."""
    return history_from_next(_with_next(updates))


def history_from_next(rows: DataFrame) -> DataFrame:
    return rows.select(
        "dr_no", "update_id", "status",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        F.col("next_update_id").isNull().alias("is_current"),
    )


def merge_status_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history after a new batch of changes: reports the batch does not
    touch keep their intervals; for touched reports the old intervals and
    the new changes are re-sequenced, which closes the interval each new
    change ends.  Re-applying a batch already merged changes nothing."""
    touched = updates.select("dr_no").distinct()
    kept = history.join(touched, "dr_no", "left_anti")
    old = history.join(touched, "dr_no", "left_semi").select(
        "dr_no", "update_id", "status", F.col("valid_from").alias("updated_at"))
    new = updates.select("dr_no", "update_id", "status", "updated_at")
    # A change already in the history is the same row again; the
    # re-sequencing keeps one row per update id.
    redone = history_from_next(_with_next(old.unionByName(new)))
    return kept.unionByName(redone)


def status_transition_counts(updates: DataFrame) -> DataFrame:
    """How often a report moves from one status to the next (unchanged
    moves included)."""
    moves = _with_next(updates).where(F.col("next_update_id").isNotNull()).select(
        F.col("status").alias("from_status"), F.col("next_status").alias("to_status"))
    return count_by(moves, "from_status", "to_status")


def utc_instant(t: dt.datetime):
    """A timestamp literal for the UTC wall-clock time ``t``, independent
    of the session and Python time zones."""
    return F.lit(t.strftime("%Y-%m-%dT%H:%M:%S") + "Z").cast("timestamp")


def case_status_as_of(reports: DataFrame, updates: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status of each report number reported on or before the day of
    ``as_of`` (UTC wall-clock), as of that instant: its latest change at or
    before it, else the smallest stored status of its rows."""
    cutoff = utc_instant(as_of)
    per_report = reports.groupBy("dr_no").agg(
        F.min("status").alias("_stored"),
        F.max(us_date("date_rptd") <= F.lit(as_of.date())).alias("_seen"),
    ).where(F.col("_seen"))
    last = latest_updates(updates.where(F.col("updated_at") <= cutoff)) \
        .select("dr_no", F.col("status").alias("_updated"), "update_id")
    j = per_report.join(last, "dr_no", "left")
    has = F.col("update_id").isNotNull()
    return j.select("dr_no",
                    F.when(has, F.col("_updated")).otherwise(F.col("_stored")).alias("status"),
                    has.alias("from_update"))


def arrest_rate_by_area(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Share of report numbers per area and occurrence year whose current
    status is an arrest (``AA`` adult or ``JA`` juvenile)."""
    per_report = reports.groupBy("dr_no").agg(
        F.min(F.struct("status", "status_desc")).alias("s"),
        F.min("area").alias("area_code"),
        F.min(us_date("date_occ")).alias("first_occurred"),
    ).where(F.col("first_occurred").isNotNull())
    last = latest_updates(updates).select("dr_no", F.col("status").alias("_updated"))
    j = per_report.join(last, "dr_no", "left")
    status = F.coalesce(F.col("_updated"), F.col("s.status"))
    rows = j.select("area_code", F.year("first_occurred").alias("year"),
                    status.isin("AA", "JA").alias("arrest"))
    return rows.groupBy("area_code", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if("arrest").alias("arrests"),
    ).withColumn("arrest_rate", F.col("arrests") / F.col("reports"))
