"""Seasonal analysis: rankings of crime types and weapons, and hourly,
weekday and monthly series.  Each report can run on its own, or all
eleven can be derived from one grouping-sets aggregate
(``seasonal_counts``), which reads the incidents once.

Each function takes the canonical incident table (``load_incidents``) and
returns a lazy DataFrame.  Rankings break ties by key, ascending, nulls
last.  Series are sparse: an empty bucket has no row.  Rankings are taken
over all years first and then applied to the months before the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    age_band,
    has_age,
    has_weapon,
    is_sex,
    weekday_as_written,
    weekday_iso,
    year_month,
)
from blotter.operators.counting import count_by, keep_top, ordered, top_k


def before(df: DataFrame, year: int, date_col: str = "occurred_date") -> DataFrame:
    """Rows whose date falls before 1 January of ``year``; no lower bound.

    Compares the date column itself, so the filter can reach a scan of a
    table that stores the date.
    """
    return df.where(F.col(date_col) < F.lit(dt.date(year, 1, 1)))


def top_crime_types(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent crime descriptions (exact text), all years."""
    counts = count_by(incidents.where(F.col("crime_desc").isNotNull()), "crime_desc")
    return top_k(counts, "crime_desc", k)


def top_weapons(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent weapon descriptions, unarmed rows left out."""
    counts = count_by(incidents.where(has_weapon("weapon_desc")), "weapon_desc")
    return top_k(counts, "weapon_desc", k)


def incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Rows per hour of day, all years, in hour order."""
    return (count_by(incidents.where(F.col("hour").isNotNull()), "hour")
            .orderBy("hour"))


def incidents_by_weekday(incidents: DataFrame, as_written: bool = False) -> DataFrame:
    """Rows per day of week of occurrence.

    Default: ISO weekday (1 Monday .. 7 Sunday), in weekday order.
    ``as_written``: the compatibility form, a date moved one month ahead
    with overflow and numbered from Sunday, ordered by count ascending.
    """
    d = F.col("occurred_date")
    day = weekday_as_written(d) if as_written else weekday_iso(d)
    counts = count_by(incidents.where(d.isNotNull()).select(day.alias("weekday")),
                      "weekday")
    if as_written:
        return counts.orderBy("n", "weekday")
    return counts.orderBy("weekday")


def incidents_by_month(incidents: DataFrame, before_year: int = 2022) -> DataFrame:
    """Rows per ``yyyy-MM`` of occurrence before ``before_year``, in time order."""
    rows = before(incidents, before_year).select(year_month("occurred_date").alias("year_month"))
    return count_by(rows, "year_month").orderBy("year_month")


def _series(df: DataFrame, bucket: Column, bucket_name: str, series: str) -> DataFrame:
    rows = df.select(bucket.alias(bucket_name), F.col(series))
    return count_by(rows, bucket_name, series).orderBy(*ordered([bucket_name, series]))


def _top_series(incidents: DataFrame, series: str, keep: Column, bucket: Column,
                k: int) -> DataFrame:
    """Counts per (``series`` value, ``bucket``) over all rows, and the
    ``k`` series values with the most rows among those where ``keep``
    holds.

    The ranking and the result each scan the columns they need.  Nothing is
    cached, so a later call sees files that have been added since.
    """
    pre = count_by(incidents.select(F.col(series), keep.alias("_keep"), bucket.alias("_bucket")),
                   series, "_keep", "_bucket")
    totals = pre.where(F.col("_keep")).groupBy(series).agg(F.sum("n").alias("n"))
    top = top_k(totals, series, k)
    return keep_top(pre.where(F.col("_keep")), top, series)


def top_crimes_by_hour(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Hourly counts of each of the ``k`` most frequent crime types."""
    pre = _top_series(incidents, "crime_desc", F.col("crime_desc").isNotNull(), F.col("hour"), k)
    rows = pre.where(F.col("_bucket").isNotNull()).select(
        F.col("_bucket").alias("hour"), "crime_desc", "n")
    return rows.orderBy(*ordered(["hour", "crime_desc"]))


def _month_start(d: str = "occurred_date") -> Column:
    return F.trunc(F.col(d), "month")


def _before_month(bucket: str, year: int) -> Column:
    return F.col(bucket) < F.lit(dt.date(year, 1, 1))


def top_crimes_by_month(incidents: DataFrame, k: int = 10, before_year: int = 2022) -> DataFrame:
    """Monthly counts before ``before_year`` of the ``k`` crime types most
    frequent over all years (rank first, then filter)."""
    pre = _top_series(incidents, "crime_desc", F.col("crime_desc").isNotNull(), _month_start(), k)
    rows = pre.where(_before_month("_bucket", before_year)).select(
        year_month("_bucket").alias("year_month"), "crime_desc", "n")
    return rows.orderBy(*ordered(["year_month", "crime_desc"]))


def top_weapons_by_hour(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Hourly counts of each of the ``k`` most frequent weapons."""
    pre = _top_series(incidents, "weapon_desc", has_weapon("weapon_desc"), F.col("hour"), k)
    rows = pre.where(F.col("_bucket").isNotNull()).select(
        F.col("_bucket").alias("hour"), "weapon_desc", "n")
    return rows.orderBy(*ordered(["hour", "weapon_desc"]))


def top_weapons_by_month(incidents: DataFrame, k: int = 10, before_year: int = 2022) -> DataFrame:
    """Monthly counts before ``before_year`` of the ``k`` weapons most
    frequent over all years."""
    pre = _top_series(incidents, "weapon_desc", has_weapon("weapon_desc"), _month_start(), k)
    rows = pre.where(_before_month("_bucket", before_year)).select(
        year_month("_bucket").alias("year_month"), "weapon_desc", "n")
    return rows.orderBy(*ordered(["year_month", "weapon_desc"]))


def age_bands_by_month(incidents: DataFrame, before_year: int = 2022) -> DataFrame:
    """Monthly counts before ``before_year`` per victim age band, ages > 0."""
    rows = before(incidents, before_year).where(has_age("victim_age"))
    rows = rows.withColumn("age_band", age_band("victim_age"))
    return _series(rows, year_month("occurred_date"), "year_month", "age_band")


def victim_sex_by_month(incidents: DataFrame, before_year: int = 2022) -> DataFrame:
    """Monthly counts before ``before_year`` of rows whose victim sex is
    exactly F or M (case-sensitive, untrimmed)."""
    rows = before(incidents, before_year).where(is_sex("victim_sex", "F", "M"))
    return _series(rows, year_month("occurred_date"), "year_month", "victim_sex")


def incident_features(incidents: DataFrame) -> DataFrame:
    """The nine-column feature table: null sex becomes ``X`` (merging with a
    literal X) and a null weapon becomes the text ``None``."""
    d = F.col("occurred_date")
    return incidents.select(
        F.col("incident_id").cast("string").alias("id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.col("hour"),
        F.col("crime_desc").alias("desc"),
        F.col("victim_age").alias("age"),
        F.coalesce(F.col("victim_sex"), F.lit("X")).alias("gender"),
        F.coalesce(F.col("weapon_desc"), F.lit("None")).alias("weapon"),
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """A repeatable first-``n``-rows view: sorted by ``order_by`` and then by
    every other column, ascending, nulls last."""
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*ordered(order_by + rest)).limit(n)


def incident_preview(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` canonical rows by incident id, fully ordered."""
    return preview(incidents, n, ["incident_id"])


# Report name, bucket column, series column for the eleven seasonal reports.
SEASONAL_REPORTS = (
    ("top_crime_types", None, "crime_desc"),
    ("top_weapons", None, "weapon_desc"),
    ("incidents_by_hour", "hour", None),
    ("incidents_by_weekday", "weekday", None),
    ("incidents_by_month", "year_month", None),
    ("top_crimes_by_hour", "hour", "crime_desc"),
    ("top_crimes_by_month", "year_month", "crime_desc"),
    ("top_weapons_by_hour", "hour", "weapon_desc"),
    ("top_weapons_by_month", "year_month", "weapon_desc"),
    ("age_bands_by_month", "year_month", "age_band"),
    ("victim_sex_by_month", "year_month", "victim_sex"),
)


def seasonal_reports(incidents: DataFrame) -> dict[str, DataFrame]:
    """The eleven seasonal reports over one incident table, each computed
    on its own."""
    return {
        "top_crime_types": top_crime_types(incidents),
        "top_weapons": top_weapons(incidents),
        "incidents_by_hour": incidents_by_hour(incidents),
        "incidents_by_weekday": incidents_by_weekday(incidents),
        "incidents_by_month": incidents_by_month(incidents),
        "top_crimes_by_hour": top_crimes_by_hour(incidents),
        "top_crimes_by_month": top_crimes_by_month(incidents),
        "top_weapons_by_hour": top_weapons_by_hour(incidents),
        "top_weapons_by_month": top_weapons_by_month(incidents),
        "age_bands_by_month": age_bands_by_month(incidents),
        "victim_sex_by_month": victim_sex_by_month(incidents),
    }


# Groupings from which all eleven seasonal reports can be derived.
_SEASONAL_SETS = (
    ("hour", "crime_desc"),
    ("month", "crime_desc"),
    ("hour", "weapon_desc"),
    ("month", "weapon_desc"),
    ("weekday",),
    ("month", "age_band"),
    ("month", "victim_sex"),
)
_SEASONAL_KEYS = ("hour", "month", "weekday", "crime_desc", "weapon_desc", "age_band", "victim_sex")


def seasonal_counts(incidents: DataFrame) -> DataFrame:
    """Row counts for every grouping the seasonal reports need, from one
    scan: a grouping-sets aggregate with map-side combine.  ``grouped``
    names the columns of each row's grouping; other key columns are null.
    Its size is bounded by the key domains (hours, months, types), not by
    the rows."""
    d = F.col("occurred_date")
    rows = incidents.select(
        "hour", F.trunc(d, "month").alias("month"), weekday_iso(d).alias("weekday"),
        "crime_desc", "weapon_desc",
        F.when(has_age("victim_age"), age_band("victim_age")).alias("age_band"),
        "victim_sex")
    grouped = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in _SEASONAL_KEYS])
    sets = [list(g) for g in _SEASONAL_SETS]
    return rows.groupingSets(sets, *_SEASONAL_KEYS).agg(
        grouped.alias("grouped"), F.count(F.lit(1)).alias("n"))


def seasonal_reports_from_counts(counts: DataFrame, k: int = 10,
                                 before_year: int = 2022) -> dict[str, DataFrame]:
    """The eleven seasonal reports derived from ``seasonal_counts``: only
    the small aggregate is read."""
    def level(*cols: str) -> DataFrame:
        return counts.where(F.col("grouped") == ",".join(cols))

    cutoff = F.col("month") < F.lit(dt.date(year=before_year, month=1, day=1))
    by_hour_crime, by_month_crime = level("hour", "crime_desc"), level("month", "crime_desc")
    by_hour_weapon, by_month_weapon = level("hour", "weapon_desc"), level("month", "weapon_desc")

    def totals(df: DataFrame, key: str, keep) -> DataFrame:
        return df.where(keep).groupBy(key).agg(F.sum("n").alias("n"))

    top_crimes = top_k(totals(by_hour_crime, "crime_desc", F.col("crime_desc").isNotNull()),
                       "crime_desc", k)
    top_weapons_ = top_k(totals(by_hour_weapon, "weapon_desc", has_weapon("weapon_desc")),
                         "weapon_desc", k)

    def month_series(df: DataFrame, series: str) -> DataFrame:
        rows = df.where(cutoff).select(year_month("month").alias("year_month"), series, "n")
        return rows.orderBy(*ordered(["year_month", series]))

    def hour_series(df: DataFrame, series: str) -> DataFrame:
        return df.where(F.col("hour").isNotNull()).select("hour", series, "n").orderBy(
            *ordered(["hour", series]))

    hours = totals(by_hour_crime, "hour", F.col("hour").isNotNull()).orderBy("hour")
    months = by_month_crime.where(cutoff).groupBy(year_month("month").alias("year_month")).agg(
        F.sum("n").alias("n")).orderBy("year_month")
    return {
        "top_crime_types": top_crimes,
        "top_weapons": top_weapons_,
        "incidents_by_hour": hours.select("hour", F.col("n").cast("long").alias("n")),
        "incidents_by_weekday": level("weekday").where(F.col("weekday").isNotNull())
        .select("weekday", "n").orderBy("weekday"),
        "incidents_by_month": months.select("year_month", F.col("n").cast("long").alias("n")),
        "top_crimes_by_hour": hour_series(keep_top(by_hour_crime, top_crimes, "crime_desc"),
                                          "crime_desc"),
        "top_crimes_by_month": month_series(keep_top(by_month_crime, top_crimes, "crime_desc"),
                                            "crime_desc"),
        "top_weapons_by_hour": hour_series(keep_top(by_hour_weapon, top_weapons_, "weapon_desc"),
                                           "weapon_desc"),
        "top_weapons_by_month": month_series(
            keep_top(by_month_weapon, top_weapons_, "weapon_desc"), "weapon_desc"),
        "age_bands_by_month": month_series(
            level("month", "age_band").where(F.col("age_band").isNotNull()), "age_band"),
        "victim_sex_by_month": month_series(
            level("month", "victim_sex").where(is_sex("victim_sex", "F", "M")), "victim_sex"),
    }


def long_form(name: str, report: DataFrame, bucket: str | None, series: str | None) -> DataFrame:
    """A report as ``(report, bucket, series, n)`` rows, bucket as text."""
    none = F.lit(None).cast("string")
    return report.select(
        F.lit(name).alias("report"),
        (F.col(bucket).cast("string") if bucket else none).alias("bucket"),
        (F.col(series) if series else none).alias("series"),
        F.col("n"),
    )


def seasonal_union(reports: dict[str, DataFrame]) -> DataFrame:
    """The eleven reports stacked in long form."""
    parts = [long_form(name, reports[name], bucket, series)
             for name, bucket, series in SEASONAL_REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
