"""Trends: shifts of an area's weekly level, seasonal adjustment, reports still to
come, and how well last year's hot spots foretell this month's crime."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_shifts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the stretches into which a series of counts is best
    cut: by the likelihood of a constant rate in each, less a price for every cut."""
    n = len(counts)
    sums = np.append(0, np.cumsum(counts))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -2 * np.log(n)
    for end in range(1, n + 1):
        inside, length = sums[end] - sums[:end], end - np.arange(end)
        fit = -2 * inside * np.log(np.maximum(inside, 1) / length)
        cost = best[:end] + fit + 2 * np.log(n)
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    cuts, end = [], n
    while end:
        cuts.append((int(start[end]), end))
        end = int(start[end])
    return cuts[::-1]


def area_weekly_change_points(incidents: DataFrame, areas: DataFrame, first: dt.date = dt.date(2020, 1, 6), last: dt.date = dt.date(2025, 12, 28)) -> DataFrame:
    """The stretches of weeks over which each area's weekly number of incidents kept
    one level: ``first_week``, ``weeks``, ``n`` and ``weekly_mean``.

    The cutting is the best of all possible ones, found step by step over an area's
    few hundred weeks.  `first` is a Monday and `last` a Sunday; an area without a
    shift has one row.
    """
    weeks = ((last - first).days + 1) // 7
    dated = incidents.where(F.col("occurred_date").between(F.lit(first), F.lit(last)))
    week = F.floor(F.date_diff("occurred_date", F.lit(first)) / 7)
    weekly = dated.groupBy("area_code", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    series = areas.select(F.col("area").alias("area_code")).distinct().join(weekly, "area_code", "left")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.dropna(subset=["week"])
        counts = np.zeros(weeks, np.int64)
        counts[known["week"].astype(int)] = known["n"].astype(int)
        return pd.DataFrame(
            [(rows["area_code"].iloc[0], first + dt.timedelta(weeks=a), b - a, int(counts[a:b].sum()), counts[a:b].mean()) for a, b in level_shifts(counts)],
            columns=["area_code", "first_week", "weeks", "n", "weekly_mean"])

    return series.groupBy("area_code").applyInPandas(cut, "area_code string, first_week date, weeks int, n bigint, weekly_mean double")


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _label(month: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def seasonally_adjusted_crimes(incidents: DataFrame, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Each crime type's monthly incidents with their trend, the calendar month's
    seasonal index and the count divided by it.

    The trend is a centred mean over a year, null in the first and last six months.
    Types without a trend above 0 in some calendar month, or without incidents
    in all months that have one, are left out.
    """
    dated = incidents.where(F.col("crime_desc").isNotNull() & F.year("occurred_date").between(first_year, last_year))
    counts = dated.groupBy("crime_desc", _month_number("occurred_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = F.explode(F.sequence(F.lit(first_year * 12), F.lit(last_year * 12 + 11))).alias("month")
    series = counts.select("crime_desc").distinct().select("crime_desc", months).join(counts, ["crime_desc", "month"], "left").fillna(0, ["n"])
    in_time = Window.partitionBy("crime_desc").orderBy("month")
    around = F.sum("n").over(in_time.rowsBetween(-6, 5)) + F.sum("n").over(in_time.rowsBetween(-5, 6))
    inner = F.col("month").between(first_year * 12 + 6, last_year * 12 + 5)
    trend = series.withColumn("trend", F.when(inner, around / 24))
    raw = trend.groupBy("crime_desc", (F.col("month") % 12).alias("season")).agg(F.avg(F.when(F.col("trend") > 0, F.col("n") / F.col("trend"))).alias("raw"))
    year = Window.partitionBy("crime_desc")
    index = raw.select("crime_desc", "season", (F.col("raw") * 12 / F.sum("raw").over(year)).alias("seasonal_index"), F.count("raw").over(year).alias("known"), F.sum("raw").over(year).alias("total"))
    index = index.where("known = 12 and total > 0").drop("known", "total")
    joined = trend.withColumn("season", F.col("month") % 12).join(index, ["crime_desc", "season"])
    return joined.select("crime_desc", _label(F.col("month")).alias("year_month"), "n", "trend", "seasonal_index",
                         F.when(F.col("seasonal_index") != 0, F.col("n") / F.col("seasonal_index")).alias("adjusted_n"))


def late_report_nowcast(incidents: DataFrame, max_delay: int = 24) -> DataFrame:
    """Incidents per month of occurrence as reported so far, and as expected once all
    reports up to `max_delay` months late are in.

    How much a month still grows follows from older months, by age: the number
    reported within k + 1 months by the number reported within k.
    """
    first = incidents.groupBy("incident_id").agg(F.min("occurred_date").alias("occurred"), F.min("reported_date").alias("reported"))
    delays = first.select(_month_number("occurred").alias("month"), (_month_number("reported") - _month_number("occurred")).alias("delay"))
    counts = delays.where(F.col("delay").between(0, max_delay)).groupBy("month", "delay").agg(F.count(F.lit(1)).alias("n"))
    # A few hundred months by delay from here on.
    latest = counts.agg(F.max(F.col("month") + F.col("delay")).alias("latest"))
    aged = counts.join(F.broadcast(latest)).withColumn("age", F.col("latest") - F.col("month"))
    by_step = aged.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_delay - 1))).alias("k")).where("age > k")
    within = [F.coalesce(F.sum(F.when(F.col("delay") <= F.col("k") + more, F.col("n"))), F.lit(0)) for more in (1, 0)]
    growth = by_step.groupBy("k").agg(F.when(within[1] > 0, within[0] / within[1]).otherwise(1.0).alias("growth"))
    months = aged.groupBy("month", "age").agg(F.sum("n").alias("reported"))
    ahead = months.where(F.col("age") < max_delay).select("month", F.explode(F.sequence(F.col("age"), F.lit(max_delay - 1))).alias("k"))
    still = ahead.join(growth, "k").groupBy("month").agg(F.product("growth").alias("growth"))
    expected = months.join(still, "month", "left").select(_label(F.col("month")).alias("year_month"), "reported", (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected"))
    return expected.withColumn("unreported", F.col("expected") - F.col("reported"))


def hotspot_backtest(reports: DataFrame, cell: float = 0.01, percent: int = 5) -> DataFrame:
    """Month by month, the share of reports in the cells that had most in the twelve
    months before: ``hit_rate``, and ``gain``, how many times better that is than
    as many cells picked at random.

    ``reports`` has ``dr_no``, ``occurred_date``, ``lat`` and ``lon``; each number
    counts once.  `percent` of the cells with reports in those months are hot.
    """
    lat, lon = F.col("lat"), F.col("lon")
    finite = ~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    rows = reports.where(F.col("occurred_date").isNotNull() & lat.isNotNull() & lon.isNotNull() & finite & ~((lat == 0) & (lon == 0)))
    once = rows.groupBy("dr_no").agg(F.min(F.struct("occurred_date", "lat", "lon")).alias("p"))
    cells = ["cell_lat", "cell_lon"]
    scale = 1.0 / cell
    counts = once.select(_month_number("p.occurred_date").alias("month"), F.floor(F.col("p.lat") * scale).alias("cell_lat"), F.floor(F.col("p.lon") * scale).alias("cell_lon")).groupBy("month", *cells).agg(F.count(F.lit(1)).alias("n"))
    monthly = counts.groupBy("month").agg(F.sum("n").alias("reports"))
    # A month's reports in a cell count towards the twelve months after it.
    year = counts.select(F.explode(F.sequence(F.col("month") + 1, F.col("month") + 12)).alias("month"), *cells, "n").groupBy("month", *cells).agg(F.sum("n").alias("before"))
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("before"), *cells))
    ranked = year.join(monthly.select("month"), "month", "left_semi").select("month", *cells, place.alias("place"), F.count(F.lit(1)).over(Window.partitionBy("month")).alias("cells"))
    ranked = ranked.withColumn("hot_cells", F.ceil(F.col("cells") * percent / 100))
    hits = ranked.where("place <= hot_cells").join(counts, ["month", *cells], "left").groupBy("month", "cells", "hot_cells").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("hits"))
    rate = F.col("hits") / F.col("reports")
    return hits.join(monthly, "month").select(_label(F.col("month")).alias("year_month"), "cells", "hot_cells", "reports", "hits", rate.alias("hit_rate"), (rate / (F.col("hot_cells") / F.col("cells"))).alias("gain"))
