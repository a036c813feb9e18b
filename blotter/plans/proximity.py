"""Crimes close to each other: how often one follows another nearby, and where
crimes of one type crowd together.

Coordinates are whole ten-thousandths of a degree.  Rows are joined by grid cells,
and reports at one place and day count as one row, so the work around a place
depends on the area searched and not on how many reports it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import us_date
from blotter.operators.graph import connected_components
from blotter.workspace import work_root

UNITS = 10_000


def _is_located() -> Column:
    lat, lon = F.col("lat"), F.col("lon")
    finite = [F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)) for c in (lat, lon)]
    return finite[0] & finite[1] & ~((lat == 0) & (lon == 0))


def _units(name: str) -> Column:
    return F.round(F.col(name) * UNITS).cast("long").alias(name)


def _cells(low: Column, high: Column, size: int) -> Column:
    """The numbers of the cells of `size` that a range touches."""
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _outline(core: DataFrame, end: Callable[[str], Column], of: str, along: str) -> DataFrame:
    """The last places of each cell on one side: the `end` (smallest or largest) of
    one coordinate for each value of the other one."""
    return core.groupBy("crm_cd", "row", "column", "node", along).agg(end(of).alias(of))


def near_repeat_rates(reports: DataFrame, distance: int = 40, days: int = 14) -> DataFrame:
    """For each crime code: ``reports``, those followed by another report nearby
    within `days` days (``soon``), those followed in as many days after these
    (``later``), and ``ratio``, soon by later.

    Near means at most `distance` ten-thousandths of a degree in latitude and in
    longitude.  A ratio above 1 says that a crime raises the risk next door.
    """
    work_root(reports.sparkSession)
    place = ["crm_cd", "lat", "lon", "day"]
    rows = reports.where(_is_located()).select("dr_no", "crm_cd", _units("lat"), _units("lon"), us_date("date_occ").alias("day"))
    rows = rows.where("day is not null and crm_cd is not null").distinct().checkpoint()
    # Two different numbers tell whether any report has another one here.
    events = rows.groupBy(*place).agg(F.min("dr_no").alias("least"), F.max("dr_no").alias("most")).checkpoint()

    width = 2 * distance + 1
    day = F.unix_date("day")
    cells = ["crm_cd", "row", "column", "period"]
    later = events.select(
        "crm_cd", F.floor(F.col("lat") / width).alias("row"), F.floor(F.col("lon") / width).alias("column"), F.floor(day / (2 * days)).alias("period"),
        F.col("lat").alias("lat_2"), F.col("lon").alias("lon_2"), F.col("day").alias("day_2"), "least", "most")
    earlier = events.select(*place, _cells(F.col("lat") - distance, F.col("lat") + distance, width).alias("row"))
    earlier = earlier.select("*", _cells(F.col("lon") - distance, F.col("lon") + distance, width).alias("column"))
    earlier = earlier.select("*", _cells(day + 1, day + 2 * days, 2 * days).alias("period"))
    gap = F.date_diff("day_2", "day")
    near = (F.abs(F.col("lat_2") - F.col("lat")) <= distance) & (F.abs(F.col("lon_2") - F.col("lon")) <= distance) & gap.between(1, 2 * days)
    met = earlier.hint("merge").join(later, cells).where(near)
    ends = [f(F.when(when, F.col(c))).alias(f"{name}_{c}")
            for name, when in (("soon", gap <= days), ("later", gap > days)) for f, c in ((F.min, "least"), (F.max, "most"))]
    followed = met.groupBy(*place).agg(*ends)

    def other(name: str) -> Column:
        return F.coalesce((F.col(f"{name}_least") != F.col("dr_no")) | (F.col(f"{name}_most") != F.col("dr_no")), F.lit(False)).alias(name)

    found = rows.join(followed, place, "left").select("crm_cd", "dr_no", other("soon"), other("later"))
    each = found.groupBy("crm_cd", "dr_no").agg(F.max("soon").alias("soon"), F.max("later").alias("later"))
    counts = each.groupBy("crm_cd").agg(F.count(F.lit(1)).alias("reports"), F.count_if("soon").alias("soon"), F.count_if("later").alias("later"))
    return counts.withColumn("ratio", F.when(F.col("later") > 0, F.col("soon") / F.col("later")))


def crime_density_clusters(reports: DataFrame, distance: int = 50, min_reports: int = 5) -> DataFrame:
    """Clusters of reports of one crime code, by density: ``cluster_id`` (the
    smallest report number of its core), ``crm_cd``, ``core_reports``, ``reports`` and
    the core's mean coordinates.

    A report with at least `min_reports` reports within `distance` ten-thousandths
    of a degree, itself included, belongs to a core; core reports within that
    distance of each other belong to one cluster, and so do the other reports near
    them.  One of these can belong to several clusters.

    Cells are so small that all reports in one are near each other.  A cell with
    enough reports is core as a whole, and clusters grow from cell to cell.  Only the
    outlines of two cells are compared, since their nearest places lie there.
    """
    work_root(reports.sparkSession)
    located = F.when(_is_located(), F.struct("crm_cd", "lat", "lon"))
    points = reports.where(F.col("crm_cd").isNotNull()).groupBy("dr_no").agg(F.min(located).alias("p")).where("p is not null").select("dr_no", "p.*")
    side = int(distance / 2**0.5)
    cell = ["crm_cd", "row", "column"]
    places = points.select("dr_no", "crm_cd", _units("lat"), _units("lon")).groupBy("crm_cd", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.min("dr_no").alias("first"))
    places = places.select("*", F.floor(F.col("lat") / side).alias("row"), F.floor(F.col("lon") / side).alias("column")).checkpoint()

    around = (-distance, distance)

    def near(left: DataFrame, right: DataFrame, lat: tuple[int, int] = around, lon: tuple[int, int] = around) -> DataFrame:
        """Pairs of places within the distance, the right ones' columns ending in _2.
        Cells are searched from the first to the second offset in `lat` and `lon`."""
        right = right.select("crm_cd", "row", "column", *(F.col(c).alias(f"{c}_2") for c in right.columns if c not in cell))
        for name, by, (low, high) in (("row", "lat", lat), ("column", "lon", lon)):
            left = left.select(*(c for c in left.columns if c != name), _cells(F.col(by) + low, F.col(by) + high, side).alias(name))
        apart = (F.col("lat") - F.col("lat_2")) ** 2 + (F.col("lon") - F.col("lon_2")) ** 2
        return left.hint("merge").join(right, cell).where(apart <= distance**2)

    # Only places in thinly filled cells need their neighbours counted.
    full = places.groupBy(*cell).agg(F.sum("n").alias("total")).where(F.col("total") >= min_reports).drop("total").checkpoint()
    thin = places.join(full, cell, "left_anti")
    key = ["crm_cd", "lat", "lon"]
    dense = near(thin.select(*key, "row", "column"), places.select(*cell, "lat", "lon", "n")).groupBy(*key).agg(F.sum("n_2").alias("around")).where(F.col("around") >= min_reports)
    core = places.join(full, cell, "left_semi").unionByName(thin.join(dense.select(*key), key, "left_semi")).checkpoint()

    # A cell's core is one node, named by its smallest report number.
    nodes = core.groupBy(*cell).agg(F.min("first").alias("node"))
    core = core.join(nodes, cell).checkpoint()
    # Of two cells in different columns, the eastern edge of one meets the western
    # edge of the other; in the same column, the northern edge meets the southern one.
    beside = near(_outline(core, F.max, "lon", "lat"), _outline(core, F.min, "lon", "lat"), lon=(0, distance))
    above = near(_outline(core, F.max, "lat", "lon"), _outline(core, F.min, "lat", "lon"), lat=(0, distance), lon=(0, 0))
    links = beside.unionByName(above).where("node <> node_2").select(F.least("node", "node_2").alias("src"), F.greatest("node", "node_2").alias("dst")).distinct()
    found = connected_components(links)
    core = core.join(found, "node", "left").withColumn("cluster_id", F.coalesce("component", "node")).checkpoint()

    cores = core.groupBy("cluster_id", "crm_cd").agg(
        F.sum("n").alias("core_reports"), *((F.sum(F.col(c) * F.col("n")) / F.sum("n") / UNITS).alias(f"center_{c}") for c in ("lat", "lon")))
    outer = thin.join(core.select(*key), key, "left_anti").select(*key, "row", "column", "n")
    border = near(outer, core.select(*cell, "lat", "lon", "cluster_id")).select(*key, "n", F.col("cluster_id_2").alias("cluster_id")).distinct()
    border = border.groupBy("cluster_id").agg(F.sum("n").alias("more"))
    return cores.join(border, "cluster_id", "left").select(
        "cluster_id", "crm_cd", "core_reports", (F.col("core_reports") + F.coalesce("more", F.lit(0))).alias("reports"), "center_lat", "center_lon")
