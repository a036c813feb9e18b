"""Density clusters of made-up reports that lie close together."""

import random

from pyspark.sql import functions as F

from blotter.plans import proximity


def test_clusters_equal_a_search_of_all_pairs(spark):
    rng = random.Random(1)
    points = [(i, rng.randrange(900), rng.randrange(900)) for i in range(900)]
    reports = spark.createDataFrame([(i, "A", (360_000 + a) / 10_000, (b - 1_200_000) / 10_000) for i, a, b in points], "dr_no long, crm_cd string, lat double, lon double")
    near = {i: {j for j, c, d in points if (a - c) ** 2 + (b - d) ** 2 <= 30**2} for i, a, b in points}
    core = {i for i in near if len(near[i]) >= 5}
    expected, left = {}, set(core)
    while left:
        cluster, new = set(), {min(left)}
        while new:
            cluster |= new
            new = {j for i in new for j in near[i] & core} - cluster
        left -= cluster
        expected[min(cluster)] = (len(cluster), len(set().union(*(near[i] for i in cluster))))
    got = proximity.crime_density_clusters(reports, distance=30).collect()
    assert len(expected) > 5 and {r.cluster_id: (r.core_reports, r.reports) for r in got} == expected


def test_a_full_cell_is_compared_by_its_outline(spark):
    core = spark.range(35 * 35).select(F.lit("A").alias("crm_cd"), F.lit(0).alias("row"), F.lit(0).alias("column"), F.lit(1).alias("node"), (F.col("id") % 35).alias("lat"), F.floor(F.col("id") / 35).alias("lon"))
    assert {(r.lat, r.lon) for r in proximity._outline(core, F.max, "lon", "lat").collect()} == {(i, 34) for i in range(35)}
