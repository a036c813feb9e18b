"""Places: repeat addresses, a coordinate grid, incidents linked by place
and time, series of linked incidents, and premise risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import normalise_location, us_date
from blotter.operators.counting import count_by
from blotter.operators.graph import connected_components
from blotter.operators.joins import join_dimension


def repeat_locations(reports: DataFrame, min_reports: int = 20) -> DataFrame:
    """Normalised addresses with at least ``min_reports`` distinct report
    numbers: distinct reports, rows and distinct areas."""
    rows = reports.select(normalise_location("location").alias("location"), "dr_no", "area")
    return rows.groupBy("location").agg(
        F.count_distinct("dr_no").alias("reports"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("area").alias("areas"),
    ).where(F.col("reports") >= min_reports)


def _located(reports: DataFrame) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    return reports.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))


def geo_grid_counts(reports: DataFrame, cell: float = 0.01) -> DataFrame:
    """Rows per grid cell of ``cell`` degrees (withheld 0,0 locations left
    out): rows, distinct reports and the most frequent crime code."""
    scale = 1.0 / cell
    rows = _located(reports).select(
        F.floor(F.col("lat") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * scale).cast("int").alias("cell_lon"),
        "dr_no", "crm_cd")
    # One scan: rows per (cell, report, code); both results read it.
    base = count_by(rows, "cell_lat", "cell_lon", "dr_no", "crm_cd", name="c")
    per_code = base.groupBy("cell_lat", "cell_lon", "crm_cd").agg(F.sum("c").alias("c"))
    # Most rows first, then the smallest code: the minimum of (-rows, code).
    best = F.min(F.struct((F.lit(0) - F.col("c")).alias("neg"), F.col("crm_cd")))
    top = per_code.groupBy("cell_lat", "cell_lon").agg(best.alias("t")).select(
        "cell_lat", "cell_lon", F.col("t.crm_cd").alias("top_crm_cd"))
    totals = base.groupBy("cell_lat", "cell_lon").agg(
        F.sum("c").cast("long").alias("n"), F.count_distinct("dr_no").alias("reports"))
    return totals.join(top, ["cell_lat", "cell_lon"]).select(
        "cell_lat", "cell_lon", "n", "reports", "top_crm_cd")


def _dated_places(reports: DataFrame) -> DataFrame:
    """Distinct report number, normalised address and day of occurrence."""
    return reports.select(
        "dr_no", normalise_location("location").alias("location"),
        us_date("date_occ").alias("day"),
    ).where(F.col("day").isNotNull() & F.col("location").isNotNull()).distinct()


def linked_incident_pairs(reports: DataFrame, max_days: int = 2) -> DataFrame:
    """Pairs of different report numbers ``a < b`` with rows at the same
    normalised address at most ``max_days`` apart, and the smallest gap.

    Each (number, address, day) is kept once, and each row of the probe
    side is repeated once per allowed day offset, so the self-join is an
    equi-join on (address, day): only candidate pairs within the window
    ever meet.  A hot address is split by day, and adaptive execution
    splits any skewed (address, day) partition further.
    """
    rows = _dated_places(reports)
    offsets = F.explode(F.sequence(F.lit(-max_days), F.lit(max_days))).alias("offset")
    probe = rows.select(F.col("dr_no").alias("dr_b"), "location",
                        F.col("day").alias("day_b"), offsets) \
        .withColumn("day", F.date_add("day_b", F.col("offset")))
    a = rows.select(F.col("dr_no").alias("dr_a"), "location", "day")
    # Both sides are the fact table, so the join is a shuffled sort-merge
    # join on (address, day), never a broadcast of either side.
    pairs = a.hint("merge").join(probe, ["location", "day"]).where(F.col("dr_a") < F.col("dr_b"))
    return pairs.groupBy("dr_a", "dr_b", "location").agg(
        F.min(F.abs(F.col("offset"))).cast("int").alias("days_apart"))


def neighbour_links(reports: DataFrame, max_days: int = 2) -> DataFrame:
    """Links (``src``, ``dst``) that connect the same reports as
    ``linked_incident_pairs``, at most one for each row.

    At each address, a run of rows with at most ``max_days`` from one to the
    next is one group, and each report in it is linked to its smallest number.
    Runs are cut into periods, so that an address with very many reports is
    divided among tasks.  The last days of a period belong to the next one
    too, which joins the parts of a run.
    """
    width = 14 * max(max_days, 1)
    number = F.unix_date("day")
    periods = F.sequence(F.floor(number / width), F.floor((number + max_days) / width))
    # Out of a generator, each date is parsed once for all its uses.
    rows = reports.select("dr_no", normalise_location("location").alias("location"), F.explode(F.array(us_date("date_occ"))).alias("day"))
    rows = rows.where("day is not null and location is not null").select("dr_no", "location", "day", F.explode(periods).alias("period"))
    by_day = Window.partitionBy("location", "period").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > max_days, F.lit(True))
    runs = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_day))
    in_run = Window.partitionBy("location", "period", "run")
    # Rows of the period before are linked there; one of them joins both parts.
    again = F.col("period") > F.floor(number / width)
    joins = ~again | (F.col("dr_no") == F.min(F.when(again, F.col("dr_no"))).over(in_run))
    links = runs.select(F.col("dr_no").alias("src"), F.min("dr_no").over(in_run).alias("dst"), joins.alias("joins"))
    return links.where("joins and src <> dst").drop("joins")


def linked_incident_series(reports: DataFrame, max_days: int = 2) -> DataFrame:
    """Series of reports linked by place and time (any address): each report
    number with its series id (smallest number) and series size."""
    comps = connected_components(neighbour_links(reports, max_days))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("series_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("dr_no"), F.col("component").alias("series_id"), "series_size")


def premise_risk_ranking(reports: DataFrame, premises: DataFrame) -> DataFrame:
    """Premise types ranked by incidents per distinct normalised address:
    a premise with many incidents spread over many addresses is busy, one
    with many incidents at few addresses is risky.  ``rank`` orders by
    incidents per address, descending, ties by premise code; the premise
    description comes from the premise table (null when unlisted)."""
    rows = reports.select("premis_cd", normalise_location("location").alias("location"))
    per = rows.groupBy("premis_cd").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("location").alias("addresses"))
    per = per.withColumn("incidents_per_address",
                         F.when(F.col("addresses") > 0, F.col("incidents") / F.col("addresses")))
    # One row per premise code: a ranking over the whole (small) aggregate.
    w = Window.orderBy(F.col("incidents_per_address").desc_nulls_last(), F.col("premis_cd").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    named = join_dimension(ranked, premises.select("premis_cd", "premis_desc"), "premis_cd", "left")
    return named.select("rank", "premis_cd", "premis_desc", "incidents", "addresses",
                        "incidents_per_address")
