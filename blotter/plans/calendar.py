"""Calendar analyses: weekly heat maps, per-area monthly and daily series,
rolling windows, anomalies, year-over-year change, rank movement, delay
distributions, and multi-level subtotals.

Raw rows are always aggregated first; every window function runs over
aggregated series (one row per area and day, or per type and month), so
no window partition ever holds raw rows of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import age_band, is_sex, truncated_div, weekday_iso, year_month
from blotter.operators.counting import count_by
from blotter.operators.joins import join_dimension

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def incidents_by_weekday_hour(incidents: DataFrame) -> DataFrame:
    """Rows per (ISO weekday, hour)."""
    rows = incidents.where(F.col("occurred_date").isNotNull() & F.col("hour").isNotNull())
    rows = rows.select(weekday_iso("occurred_date").alias("weekday"), "hour")
    return count_by(rows, "weekday", "hour")


def area_monthly_counts(incidents: DataFrame, police_areas: DataFrame) -> DataFrame:
    """Rows per (area, ``yyyy-MM`` of occurrence), all years, with the area
    name from the area table (null for unlisted codes)."""
    rows = incidents.where(F.col("occurred_date").isNotNull()).select(
        "area_code", year_month("occurred_date").alias("year_month"))
    counts = count_by(rows, "area_code", "year_month")
    names = police_areas.select(F.col("area").alias("area_code"), "area_name")
    return join_dimension(counts, names, "area_code", "left").select(
        "area_code", "year_month", "area_name", "n")


def crime_counts_rollup(incidents: DataFrame) -> DataFrame:
    """Counts by (area, year, part) with subtotals per (area, year), per
    area and overall; ``level`` is the number of grouped columns."""
    rows = incidents.select("area_code", F.year("occurred_date").alias("year"), "part_1_2")
    level = F.lit(3) - F.grouping("area_code") - F.grouping("year") - F.grouping("part_1_2")
    return rows.rollup("area_code", "year", "part_1_2").agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).alias("n")
    ).select("level", "area_code", "year", "part_1_2", "n")


def crime_weekday_pivot(incidents: DataFrame) -> DataFrame:
    """One row per crime type, one count column per ISO weekday, and the total."""
    rows = incidents.where(F.col("crime_desc").isNotNull() & F.col("occurred_date").isNotNull())
    rows = rows.select("crime_desc", weekday_iso("occurred_date").alias("weekday"))
    wide = rows.groupBy("crime_desc").pivot("weekday", list(range(1, 8))).count()
    days = [F.coalesce(F.col(str(i + 1)), F.lit(0)).cast("long").alias(name)
            for i, name in enumerate(WEEKDAY_COLUMNS)]
    out = wide.select("crime_desc", *days)
    total = sum((F.col(c) for c in WEEKDAY_COLUMNS), F.lit(0).cast("long"))
    return out.withColumn("total", total)


def mean_victim_age_by_area(incidents: DataFrame) -> DataFrame:
    """Mean and truncated mean age of F and M victims aged above 0, per area."""
    rows = incidents.where(is_sex("victim_sex", "F", "M") & (F.col("victim_age") > 0))
    age = F.col("victim_age").cast("long")
    return rows.groupBy("area_code", "victim_sex").agg(
        F.count(F.lit(1)).alias("victims"),
        F.avg(age).alias("mean_age"),
        truncated_div(F.sum(age), F.count(age)).alias("mean_age_truncated"),
    )


def victim_profile_cube(incidents: DataFrame) -> DataFrame:
    """Victim counts over all 8 groupings of (sex, age band, crime part);
    ``grouping`` marks grouped columns with 1, in that order."""
    rows = incidents.where(F.col("victim_age") > 0).select(
        "victim_sex", age_band("victim_age").alias("age_band"), "part_1_2")
    mask = F.concat(*[(F.lit(1) - F.grouping(c)).cast("string")
                      for c in ("victim_sex", "age_band", "part_1_2")])
    return rows.cube("victim_sex", "age_band", "part_1_2").agg(
        mask.alias("grouping"), F.count(F.lit(1)).alias("n")
    ).select("grouping", "victim_sex", "age_band", "part_1_2", "n")


def daily_counts_dense(incidents: DataFrame, police_areas: DataFrame,
                       start: dt.date = dt.date(2020, 1, 1),
                       end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Rows per (listed area, day) for every day from ``start`` to ``end``,
    zero-filled.

    The grid is generated per area row with ``sequence`` (no join of two
    tables); its size is areas times days, independent of the fact table.
    The counts are aggregated before they meet the grid.
    """
    lo, hi = F.lit(start), F.lit(end)
    grid = police_areas.select(F.col("area").alias("area_code")).distinct().select(
        "area_code", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    rows = incidents.where(F.col("occurred_date").between(lo, hi)).select(
        "area_code", F.col("occurred_date").alias("day"))
    counts = count_by(rows, "area_code", "day")
    return grid.join(counts, ["area_code", "day"], "left").select(
        "area_code", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def rolling_28day_area_counts(dense: DataFrame) -> DataFrame:
    """Each area's day count and its sum over the 28 days ending that day
    (days before the grid count as 0), and that sum's daily mean."""
    w = Window.partitionBy("area_code").orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    return dense.select(
        "area_code", "day", F.col("n").alias("n_day"),
        F.sum("n").over(w).cast("long").alias("n_28d"),
    ).withColumn("mean_28d", F.col("n_28d") / F.lit(28.0))


def area_daily_anomalies(dense: DataFrame, first_day: dt.date = dt.date(2020, 1, 29),
                         sigmas: float = 3.0, min_count: int = 5) -> DataFrame:
    """Area-days whose count exceeds the mean of the 28 preceding days by
    more than ``sigmas`` population standard deviations, with at least
    ``min_count`` incidents."""
    w = Window.partitionBy("area_code").orderBy(F.unix_date("day")).rangeBetween(-28, -1)
    stats = dense.select(
        "area_code", "day", "n",
        F.avg("n").over(w).alias("baseline_mean"),
        F.stddev_pop("n").over(w).alias("baseline_sd"),
    ).where(F.col("day") >= F.lit(first_day))
    m, s, n = F.col("baseline_mean"), F.col("baseline_sd"), F.col("n")
    return stats.where((n > m + F.lit(sigmas) * s) & (n >= min_count)).withColumn(
        "z", F.when(s != 0, (n - m) / s))


def year_over_year_monthly_change(incidents: DataFrame) -> DataFrame:
    """Per (area, year, month), the count against the same month a year
    earlier (0 when it had none)."""
    d = F.col("occurred_date")
    rows = incidents.where(d.isNotNull()).select(
        "area_code", F.year(d).alias("year"), F.month(d).alias("month"))
    counts = count_by(rows, "area_code", "year", "month")
    w = Window.partitionBy("area_code", "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long")
    out = counts.withColumn("n_prev_year", prev).withColumn(
        "change", F.col("n") - F.col("n_prev_year"))
    return out.withColumn("pct_change", F.when(
        F.col("n_prev_year") != 0, F.lit(100.0) * F.col("change") / F.col("n_prev_year")))


def monthly_crime_rank_changes(incidents: DataFrame) -> DataFrame:
    """Each crime type's rank per month (1 + types with a larger count) and
    its movement since the calendar month before."""
    d = F.col("occurred_date")
    rows = incidents.where(d.isNotNull() & F.col("crime_desc").isNotNull()).select(
        (F.year(d) * 12 + F.month(d) - 1).alias("month_index"), "crime_desc")
    counts = count_by(rows, "month_index", "crime_desc")
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("month_index").orderBy(F.col("n").desc())))
    prev_w = Window.partitionBy("crime_desc").orderBy("month_index").rangeBetween(-1, -1)
    out = ranked.withColumn("prev_rank", F.max("rank").over(prev_w))
    label = F.format_string("%04d-%02d", F.floor(F.col("month_index") / 12).cast("int"),
                            (F.col("month_index") % 12 + 1).cast("int"))
    return out.select(
        label.alias("year_month"), "crime_desc", "n",
        F.col("rank").cast("int"), F.col("prev_rank").cast("int"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def report_delay_by_crime_type(incidents: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crime type: rows, mean, lower median and maximum of the days
    from occurrence to report, and the share reported ``late_days`` or
    more days late.

    The median comes from a per-type histogram of delays (one row per
    distinct delay) and its running total, never from a sorted list of a
    type's raw rows.
    """
    rows = incidents.where(F.col("reported_date").isNotNull() & F.col("occurred_date").isNotNull()
                           & F.col("crime_desc").isNotNull())
    delays = rows.select("crime_desc", F.date_diff("reported_date", "occurred_date").alias("delay"))
    hist = count_by(delays, "crime_desc", "delay", name="c")
    w_all = Window.partitionBy("crime_desc")
    w_cum = w_all.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("reports", F.sum("c").over(w_all)).withColumn(
        "cum", F.sum("c").over(w_cum))
    half = F.ceil(F.col("reports") / F.lit(2))
    return hist.groupBy("crime_desc").agg(
        F.first("reports").alias("reports"),
        (F.sum(F.col("delay") * F.col("c")) / F.first("reports")).alias("mean_delay"),
        F.min(F.when(F.col("cum") >= half, F.col("delay"))).cast("int").alias("median_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        (F.sum(F.when(F.col("delay") >= late_days, F.col("c")).otherwise(0))
         / F.first("reports")).alias("late_share"),
    ).select("crime_desc", F.col("reports").cast("long"), "mean_delay", "median_delay",
             "max_delay", F.col("late_share").cast("double"))


def late_reports(incidents: DataFrame, min_days: int = 365) -> DataFrame:
    """Distinct reports filed at least ``min_days`` after occurrence."""
    delay = F.date_diff("reported_date", "occurred_date")
    rows = incidents.where(delay >= min_days).select(
        "incident_id", "reported_date", "occurred_date", "area_code", "crime_desc",
        delay.cast("int").alias("delay_days"))
    return rows.dropDuplicates()


def area_weekly_report(incidents: DataFrame) -> DataFrame:
    """Per area and ISO week (starting Monday) of occurrence: rows, the most
    frequent crime type (ties by the smallest text; null types not
    ranked), and the change from the area's previous week (0 when it had
    no rows)."""
    d = F.col("occurred_date")
    rows = incidents.where(d.isNotNull()).select(
        "area_code", F.date_trunc("week", d).cast("date").alias("week_start"), "crime_desc")
    per_type = count_by(rows, "area_code", "week_start", "crime_desc", name="c")
    best = F.min(F.when(F.col("crime_desc").isNotNull(),
                        F.struct((F.lit(0) - F.col("c")).alias("neg"), F.col("crime_desc"))))
    weekly = per_type.groupBy("area_code", "week_start").agg(
        F.sum("c").cast("long").alias("n"), best.alias("_top"))
    w = Window.partitionBy("area_code").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    prev = F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long")
    return weekly.select(
        "area_code", "week_start", "n", F.col("_top.crime_desc").alias("top_crime_desc"),
        prev.alias("n_prev_week")).withColumn("change", F.col("n") - F.col("n_prev_week"))
