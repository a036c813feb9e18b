"""Every report on a small export built here: quoted commas, nulls, age-band
edges, ages 0 and -1, a leap day, month ends, both sides of the 2022
cutoff, a date before 2020, repeated and empty MO tokens, and ties.

The rows are made up for the test; expected values are worked out by hand
from each report's definition (``k=2`` for the top-k lists and series)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import demographics, jobs, mo_codes, rankings, seasonal
from blotter.sources import export, load_incidents
from blotter.tables import REPORT_COLUMNS

HEADER = ("DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA,AREA NAME,Rpt Dist No,Part 1-2,Crm Cd,"
          "Crm Cd Desc,Mocodes,Vict Age,Vict Sex,Vict Descent,Premis Cd,Premis Desc,"
          "Weapon Used Cd,Weapon Desc,Status,Status Desc,Crm Cd 1,Crm Cd 2,Crm Cd 3,Crm Cd 4,"
          "LOCATION,Cross Street,LAT,LON")
ROWS = [
    '1,02/01/2020 12:00:00 AM,01/31/2020 12:00:00 AM,0001,01,North,0101,1,310,BURGLARY,0344 1822,17,F,W,101,STREET,400,"FISTS, FEET",IC,Open,310,,,,1 A ST,,34.1,-118.1',
    '2,03/01/2020 12:00:00 AM,02/29/2020 12:00:00 AM,2359,01,North,0101,1,310,BURGLARY,0344,18,M,W,101,STREET,,,IC,Open,310,,,,1 A ST,,34.1,-118.1',
    '3,01/01/2022 12:00:00 AM,12/31/2021 12:00:00 AM,1200,02,South,0201,2,440,"THEFT, PETTY",,24,F,B,101,STREET,102,HAND GUN,IC,Open,440,,,,2 B ST,,34.2,-118.2',
    '4,01/01/2022 12:00:00 AM,01/01/2022 12:00:00 AM,0059,02,South,0201,1,310,BURGLARY,0344 0344,25,M,B,101,STREET,102,HAND GUN,IC,Open,310,,,,2 B ST,,34.2,-118.2',
    '5,02/01/2020 12:00:00 AM,01/15/2020 12:00:00 AM,0100,03,East,0301,1,210,ROBBERY,1822  0416,39,,,402,"STORE, RETAIL",,,IC,Open,210,,,,3 C ST,,34.3,-118.3',
    '6,02/01/2020 12:00:00 AM,01/15/2020 12:00:00 AM,1200,01,North,0101,1,210,ROBBERY,0416,40,X,X,101,STREET,400,"FISTS, FEET",IC,Open,210,,,,1 A ST,,34.1,-118.1',
    '7,02/01/2020 12:00:00 AM,02/01/2020 12:00:00 AM,0930,03,East,0301,2,440,"THEFT, PETTY",,59,F,H,101,STREET,,,IC,Open,440,,,,3 C ST,,34.3,-118.3',
    '8,01/20/2020 12:00:00 AM,12/15/2019 12:00:00 AM,0930,01,North,0101,1,310,BURGLARY,0344,60,M,H,101,STREET,,,IC,Open,310,,,,1 A ST,,34.1,-118.1',
    '9,01/20/2020 12:00:00 AM,01/20/2020 12:00:00 AM,1200,02,South,0201,2,740,VANDALISM,,0,F,W,101,STREET,,,IC,Open,740,,,,2 B ST,,34.2,-118.2',
    '10,01/20/2020 12:00:00 AM,01/20/2020 12:00:00 AM,1845,01,North,0101,1,310,BURGLARY,1822,-1,M,W,101,STREET,,,IC,Open,310,,,,1 A ST,,34.1,-118.1',
    '11,03/01/2020 12:00:00 AM,02/10/2020 12:00:00 AM,0005,03,East,0301,2,740,VANDALISM,,30,H,W,101,STREET,,,IC,Open,740,,,,3 C ST,,34.3,-118.3',
]


@pytest.fixture(scope="module")
def lines(spark):
    values = [HEADER] + ROWS
    return spark.createDataFrame([("golden.csv", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


@pytest.fixture(scope="module")
def reports(lines):
    strings = export.csv_scan_strings(lines)
    cols = [F.col(c) for c in REPORT_COLUMNS]
    cols[0] = cols[0].cast("long").alias("dr_no")
    cols[-2] = cols[-2].cast("double").alias("lat")
    cols[-1] = cols[-1].cast("double").alias("lon")
    return strings.select(*cols)


@pytest.fixture(scope="module")
def incidents(reports):
    return load_incidents(reports)


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(s):
    return dt.date.fromisoformat(s)


def test_rankings(incidents):
    assert rows(seasonal.top_crime_types(incidents, k=2)) == [("BURGLARY", 5), ("ROBBERY", 2)]
    assert rows(seasonal.top_weapons(incidents, k=2)) == [("FISTS, FEET", 2), ("HAND GUN", 2)]


def test_series(incidents):
    assert rows(seasonal.incidents_by_hour(incidents)) == [
        (0, 3), (1, 1), (9, 2), (12, 3), (18, 1), (23, 1)]
    assert rows(seasonal.incidents_by_weekday(incidents)) == [(1, 3), (3, 2), (5, 2), (6, 3), (7, 1)]
    assert rows(seasonal.incidents_by_weekday(incidents, as_written=True)) == [
        (4, 1), (1, 2), (2, 2), (3, 2), (5, 2), (7, 2)]
    assert rows(seasonal.incidents_by_month(incidents)) == [
        ("2019-12", 1), ("2020-01", 5), ("2020-02", 3), ("2021-12", 1)]


def test_top_k_series(incidents):
    assert rows(seasonal.top_crimes_by_hour(incidents, k=2)) == [
        (0, "BURGLARY", 2), (1, "ROBBERY", 1), (9, "BURGLARY", 1), (12, "ROBBERY", 1),
        (18, "BURGLARY", 1), (23, "BURGLARY", 1)]
    assert rows(seasonal.top_crimes_by_month(incidents, k=2)) == [
        ("2019-12", "BURGLARY", 1), ("2020-01", "BURGLARY", 2), ("2020-01", "ROBBERY", 2),
        ("2020-02", "BURGLARY", 1)]
    assert rows(seasonal.top_weapons_by_hour(incidents, k=2)) == [
        (0, "FISTS, FEET", 1), (0, "HAND GUN", 1), (12, "FISTS, FEET", 1), (12, "HAND GUN", 1)]
    assert rows(seasonal.top_weapons_by_month(incidents, k=2)) == [
        ("2020-01", "FISTS, FEET", 2), ("2021-12", "HAND GUN", 1)]


def test_demographic_series(incidents):
    assert rows(seasonal.age_bands_by_month(incidents)) == [
        ("2019-12", ">=60", 1), ("2020-01", "25-40", 1), ("2020-01", "40-60", 1),
        ("2020-01", "<18", 1), ("2020-02", "18-25", 1), ("2020-02", "25-40", 1),
        ("2020-02", "40-60", 1), ("2021-12", "18-25", 1)]
    assert rows(seasonal.victim_sex_by_month(incidents)) == [
        ("2019-12", "M", 1), ("2020-01", "F", 2), ("2020-01", "M", 1), ("2020-02", "F", 1),
        ("2020-02", "M", 1), ("2021-12", "F", 1)]


def test_demographics(incidents):
    assert rows(demographics.victim_counts(incidents)) == [(11, 4, 4)]
    assert rows(demographics.mean_victim_age(incidents)) == [(25, 38)]
    assert rows(demographics.mean_victim_age_by_sex(incidents)) == [("F", 25), ("M", 25)]
    assert rows(demographics.victim_share(incidents)) == [(72, 28)]
    assert rows(demographics.busiest_report_dates(incidents)) == [
        (d("2020-02-01"), 4), (d("2020-01-20"), 3), (d("2020-03-01"), 2), (d("2022-01-01"), 2)]
    assert rows(demographics.busiest_report_dates(incidents, armed_only=True)) == [
        (d("2020-02-01"), 2), (d("2022-01-01"), 2)]


def test_areas_and_weapons(reports, lines):
    assert rows(rankings.rank_areas(reports)) == [("02", 3), ("03", 3), ("01", 5)]
    assert rows(rankings.rank_areas(reports, ascending=False)) == [("01", 5), ("02", 3), ("03", 3)]
    assert rows(jobs.safest_areas_job(lines)) == [("AREA", 1), ("02", 3), ("03", 3), ("01", 5)]
    assert rows(rankings.weapon_desc_counts(reports)) == [
        (None, 7), ("FISTS, FEET", 2), ("HAND GUN", 2)]
    assert rows(rankings.weapon_code_counts(reports)) == [(None, 7), ("102", 2), ("400", 2)]
    got = rows(jobs.weapon_trends_job(lines))
    assert [r[1:] for r in got if r[0] == "desc"] == [
        ("", 7), ('"FISTS', 2), ("102", 1), ("HAND GUN", 1), ("Weapon Desc", 1)]
    assert [r[1:] for r in got if r[0] == "code"] == [
        ("", 5), ("400", 2), ("STREET", 2), (' RETAIL"', 1), ("102", 1), ("Weapon Used Cd", 1)]


def test_mo_codes(incidents):
    assert rows(mo_codes.mo_code_counts(incidents)) == [
        ("0344", 5), ("1822", 3), ("0416", 2), ("", 1)]
    assert mo_codes.mo_code_rows(incidents).count() == 11


def test_features(incidents):
    feats = {r["id"]: r for r in seasonal.incident_features(incidents).collect()}
    assert feats["5"]["gender"] == "X" and feats["5"]["weapon"] == "None"
    assert (feats["2"]["year"], feats["2"]["month"], feats["2"]["day"]) == (2020, 2, 29)
    assert feats["1"]["hour"] == 0 and feats["10"]["age"] == -1
