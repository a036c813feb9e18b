"""Relations that must hold between reports, and results that must not
depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from blotter import queries
from blotter.plans import demographics, mo_codes, rankings, seasonal
from blotter.sources import load_incidents, read_incidents
from blotter.tables import read_reports


@pytest.fixture(scope="module")
def incidents(spark, sf_mid):
    return read_incidents(spark, sf_mid)


def total(df, col="n"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_series_sum_to_their_rows(incidents):
    rows = incidents.count()
    with_hour = incidents.where(F.col("hour").isNotNull()).count()
    with_date = incidents.where(F.col("occurred_date").isNotNull()).count()
    assert total(seasonal.incidents_by_hour(incidents)) == with_hour
    assert total(seasonal.incidents_by_weekday(incidents)) == with_date
    assert total(seasonal.incidents_by_weekday(incidents, as_written=True)) == with_date
    assert demographics.victim_counts(incidents).first()["total"] == rows


def test_top_k_series_sum_to_the_top_list(incidents):
    top = {r["crime_desc"]: r["n"] for r in seasonal.top_crime_types(incidents).collect()}
    by_hour = seasonal.top_crimes_by_hour(incidents).groupBy("crime_desc").agg(F.sum("n").alias("n"))
    null_hours = incidents.where(F.col("hour").isNull()).groupBy("crime_desc").count()
    missing = {r["crime_desc"]: r["count"] for r in null_hours.collect()}
    assert {r["crime_desc"]: r["n"] + missing.get(r["crime_desc"], 0) for r in by_hour.collect()} == top
    weapons = {r["weapon_desc"]: r["n"] for r in seasonal.top_weapons(incidents).collect()}
    by_hour_w = seasonal.top_weapons_by_hour(incidents).groupBy("weapon_desc").agg(F.sum("n").alias("n"))
    null_w = {r["weapon_desc"]: r["count"] for r in
              incidents.where(F.col("hour").isNull()).groupBy("weapon_desc").count().collect()}
    assert {r["weapon_desc"]: r["n"] + null_w.get(r["weapon_desc"], 0) for r in by_hour_w.collect()} == weapons


def test_shares_sum_to_100(incidents):
    r = demographics.victim_share(incidents).first()
    assert r["pct_with_victim"] + r["pct_without_victim"] == 100


def test_mo_rows_equal_mo_counts(incidents):
    assert mo_codes.mo_code_rows(incidents).count() == total(mo_codes.mo_code_counts(incidents))


@pytest.mark.parametrize("report", [
    lambda inc, rep: seasonal.top_crimes_by_month(inc),
    lambda inc, rep: seasonal.age_bands_by_month(inc),
    lambda inc, rep: demographics.mean_victim_age(inc),
    lambda inc, rep: demographics.busiest_report_dates(inc),
    lambda inc, rep: rankings.weapon_desc_counts(rep),
    lambda inc, rep: mo_codes.mo_code_counts(inc),
])
def test_repartitioning_changes_nothing(spark, sf_mid, report):
    reports = read_reports(spark, sf_mid)
    a = report(read_incidents(spark, sf_mid), reports).collect()
    shuffled = reports.repartition(13)
    b = report(load_incidents(shuffled), shuffled).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_results_are_the_same_in_every_time_zone(spark, sf_small):
    """Days and hours of status changes are those of UTC."""
    names = ["clearance_by_report_month", "time_to_arrest_by_crime_type", "stream_status_change_counts"]
    results = []
    for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found = [getattr(queries, n)(spark, sf_small) for n in names]
            found[2] = found[2].select(F.unix_seconds("window_start"), "status", "n")
            results.append([sorted(map(tuple, df.collect()), key=str) for df in found])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
