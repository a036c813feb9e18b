"""Series of made-up reports at one address."""

from datetime import date, timedelta

from blotter.plans import places


def test_reports_at_one_address_link_to_the_first_of_their_run(spark):
    days = [date(2021, 1, 1) + timedelta(i) for i in range(120)]
    reports = spark.createDataFrame([(i, "1 A ST", f"{d:%m/%d/%Y} 12:00:00 AM") for i, d in enumerate(days)], "dr_no long, location string, date_occ string")
    links = places.neighbour_links(reports).collect()
    assert len({r.dst for r in links}) <= 120 / 28 + 2
    series = places.linked_incident_series(reports).collect()
    assert {r.dr_no for r in series} == set(range(120)) and {(r.series_id, r.series_size) for r in series} == {(0, 120)}
