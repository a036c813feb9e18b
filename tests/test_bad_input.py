"""Odd and bad input: empty tables, blank or impossible fields, texts that
collide with defaults, and short raw lines.  Rows are made up for the test."""

import datetime as dt

import pytest

from blotter.plans import demographics, jobs, rankings, seasonal
from blotter.sources import load_incidents
from blotter.tables import REPORT_COLUMNS, REPORT_SCHEMA


def report(dr_no, date_occ="01/15/2020 12:00:00 AM", time_occ="1200", crime="BURGLARY",
           age="30", sex="F", weapon_cd=None, weapon=None, date_rptd="01/20/2020 12:00:00 AM",
           area="01", mocodes="0344"):
    row = dict.fromkeys(REPORT_COLUMNS)
    row.update(dr_no=dr_no, date_rptd=date_rptd, date_occ=date_occ, time_occ=time_occ, area=area,
               area_name="North", crm_cd="310", crm_cd_desc=crime, mocodes=mocodes, vict_age=age,
               vict_sex=sex, weapon_used_cd=weapon_cd, weapon_desc=weapon, lat=34.1, lon=-118.1)
    return tuple(row[c] for c in REPORT_COLUMNS)


@pytest.fixture()
def make(spark):
    def build(*rows):
        reports = spark.createDataFrame(list(rows), REPORT_SCHEMA)
        return reports, load_incidents(reports)
    return build


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_empty_table(make):
    _, inc = make()
    assert rows(demographics.victim_counts(inc)) == [(0, 0, 0)]
    assert rows(demographics.mean_victim_age(inc)) == [(None, None)]
    assert rows(demographics.victim_share(inc)) == [(None, None)]
    for report_df in seasonal.seasonal_reports(inc).values():
        assert report_df.count() == 0


def test_blank_and_impossible_dates(make):
    _, inc = make(report(1, date_occ=None), report(2, date_occ="02/30/2020"),
                  report(3, date_occ="1/5/2020"))
    got = {r["incident_id"]: r["occurred_date"] for r in inc.collect()}
    assert got == {1: None, 2: None, 3: dt.date(2020, 1, 5)}
    assert rows(seasonal.incidents_by_weekday(inc)) == [(7, 1)]
    assert rows(seasonal.incidents_by_month(inc)) == [("2020-01", 1)]
    assert rows(seasonal.top_crime_types(inc)) == [("BURGLARY", 3)]
    assert rows(demographics.victim_counts(inc)) == [(3, 3, 0)]


def test_times(make):
    _, inc = make(report(1, time_occ=None), report(2, time_occ="noon"), report(3, time_occ="45"),
                  report(4, time_occ="12:30"))
    got = {r["incident_id"]: (r["time_hhmm"], r["hour"]) for r in inc.collect()}
    assert got == {1: (0, 0), 2: (None, None), 3: (45, 0), 4: (None, None)}
    assert rows(seasonal.incidents_by_hour(inc)) == [(0, 2)]


def test_ages(make):
    _, inc = make(report(1, age=None, sex="M"), report(2, age="40", sex="M"),
                  report(3, age="-3", sex="F"), report(4, age="x", sex="F"))
    assert rows(demographics.mean_victim_age(inc)) == [(18, 9)]
    assert rows(demographics.mean_victim_age_by_sex(inc)) == [("F", -3), ("M", 40)]
    assert rows(seasonal.age_bands_by_month(inc)) == [("2020-01", "40-60", 1)]


def test_no_female_or_male_rows(make):
    _, inc = make(report(1, sex="X"), report(2, sex=None), report(3, sex="f"), report(4, sex="F "))
    assert rows(demographics.mean_victim_age(inc)) == [(None, None)]
    assert demographics.mean_victim_age_by_sex(inc).count() == 0
    assert rows(demographics.victim_share(inc)) == [(0, 100)]
    assert rows(seasonal.victim_sex_by_month(inc)) == []


def test_literal_none_weapon(make):
    reports, inc = make(report(1, weapon_cd="500", weapon="None"), report(2, weapon_cd="400", weapon="KNIFE"),
                        report(3))
    assert rows(seasonal.top_weapons(inc)) == [("KNIFE", 1)]
    assert rows(seasonal.top_weapons_by_hour(inc)) == [(12, "KNIFE", 1)]
    assert rows(rankings.weapon_desc_counts(reports)) == [("KNIFE", 1), ("None", 1), (None, 1)]
    feats = {r["id"]: r["weapon"] for r in seasonal.incident_features(inc).collect()}
    assert feats == {"1": "None", "2": "KNIFE", "3": "None"}


def test_short_raw_lines_are_dropped(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "a,b,c"), ("f.csv", 2, "1,2,3,4,05"), ("f.csv", 3, "1,2,3,4,05,,,"), ("f.csv", 4, "")],
        "file_name string, line_no long, value string")
    assert rows(jobs.safest_areas_job(lines)) == [("05", 2)]


def test_top_type_only_after_cutoff(make):
    _, inc = make(report(1, crime="ARSON", date_occ="03/01/2022"), report(2, crime="ARSON", date_occ="03/02/2022"),
                  report(3, crime="THEFT", date_occ="03/01/2021"))
    assert rows(seasonal.top_crime_types(inc, k=1)) == [("ARSON", 2)]
    assert rows(seasonal.top_crimes_by_hour(inc, k=1)) == [(12, "ARSON", 2)]
    assert seasonal.top_crimes_by_month(inc, k=1).count() == 0
