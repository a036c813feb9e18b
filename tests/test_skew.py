"""Results stay whole and exact when one key holds most rows: one report
number with many versions, one address with many reports, one report with
a long status history.  Rows are made up for the test."""

import datetime as dt
import itertools

from blotter.plans import places, quality, status
from blotter.tables import REPORT_COLUMNS, REPORT_SCHEMA, STATUS_UPDATE_SCHEMA


def report(dr_no, location="100 MAIN ST", date_occ="01/15/2020", status_code="IC", age="30"):
    row = dict.fromkeys(REPORT_COLUMNS)
    row.update(dr_no=dr_no, date_rptd="01/20/2020", date_occ=date_occ, time_occ="1200", area="01",
               area_name="North", crm_cd="310", crm_cd_desc="BURGLARY", vict_age=age,
               status=status_code, location=location, lat=34.1, lon=-118.1)
    return tuple(row[c] for c in REPORT_COLUMNS)


def test_hot_address_links_every_close_pair(spark):
    # 60 reports at one address over four days, plus a far-away one.
    rows = [report(i, date_occ=f"01/{10 + i % 4}/2020") for i in range(1, 61)]
    rows.append(report(1000, location="9 ELSEWHERE", date_occ="01/10/2020"))
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = {(r["dr_a"], r["dr_b"]): r["days_apart"] for r in places.linked_incident_pairs(df).collect()}
    day = {i: 10 + i % 4 for i in range(1, 61)}
    want = {(a, b): abs(day[a] - day[b]) for a, b in itertools.combinations(range(1, 61), 2)
            if abs(day[a] - day[b]) <= 2}
    assert got == want


def test_hot_report_number_versions(spark):
    # One number with 500 copies in 5 versions, others once or twice.
    rows = [report(7, age=str(20 + i % 5)) for i in range(500)] + [report(8), report(8), report(9)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = {r["dr_no"]: (r["copies"], r["versions"], r["differing"])
           for r in quality.conflicting_reports(df).collect()}
    assert got == {7: (500, 5, ["vict_age"]), 8: (2, 1, [])}
    deduped = quality.dedupe_reports(df).collect()
    assert sorted(r["dr_no"] for r in deduped) == [7, 8, 9]


def test_hot_report_status_history(spark):
    start = dt.datetime(2020, 1, 1)
    updates = [(i, 42, "IC" if i % 2 else "AA", None, start + dt.timedelta(hours=i),
                start + dt.timedelta(hours=i)) for i in range(2000)]
    updates += [(5000, 43, "IC", None, start, start)]
    df = spark.createDataFrame(updates, STATUS_UPDATE_SCHEMA)
    rows = status.status_history(df).collect()
    hist = {r["update_id"]: r for r in rows}
    assert len(hist) == 2001
    assert hist[1999]["is_current"] and hist[1999]["valid_to"] is None
    assert all(hist[i]["valid_to"] == hist[i + 1]["valid_from"] for i in range(1999))
    moves = {(r["from_status"], r["to_status"]): r["n"]
             for r in status.status_transition_counts(df).collect()}
    assert moves == {("AA", "IC"): 1000, ("IC", "AA"): 999}
