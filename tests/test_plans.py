"""Physical plans: no Python evaluation, pruned scans, broadcast
semi-joins for the top-k series, and filters pushed into Parquet."""

import re

import pytest

from blotter import queries
from blotter.plans import seasonal
from blotter.plans.storage import read_incidents_by_month, write_incidents_by_month
from blotter.sources import read_incidents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

BATCH_QUERIES = [
    "load_incidents", "top_crime_types", "top_weapons", "incidents_by_hour",
    "incidents_by_weekday_as_written", "incidents_by_month", "top_crimes_by_hour",
    "top_crimes_by_month", "top_weapons_by_hour", "top_weapons_by_month", "age_bands_by_month",
    "victim_sex_by_month", "victim_counts", "mean_victim_age", "busiest_report_dates",
    "safest_areas", "weapon_desc_counts", "mo_code_counts", "mo_code_pairs",
    "top_mo_codes_by_crime_type", "validate_incidents", "conflicting_reports",
    "description_conflicts", "unknown_code_references", "crime_counts_rollup",
    "victim_profile_cube", "crime_weekday_pivot", "rolling_28day_area_counts",
    "area_daily_anomalies", "year_over_year_monthly_change", "monthly_crime_rank_changes",
    "report_delay_by_crime_type", "linked_incident_pairs", "geo_grid_counts",
    "repeat_locations", "apply_status_updates", "status_history", "case_status_as_of",
    "arrest_rate_by_area", "ingest_export_lines", "csv_scan_strings", "safest_areas_job",
    "weapon_trends_job", "approx_distinct_locations_by_area", "approx_victim_age_quantiles",
]


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, sf_small, capsys, name):
    text = plan(getattr(queries, name)(spark, sf_small), capsys)
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, sf_small, capsys):
    text = plan(queries.top_crime_types(spark, sf_small), capsys)
    assert "ReadSchema: struct<crm_cd_desc:string>" in text


@pytest.mark.parametrize("name", ["top_crimes_by_hour", "top_crimes_by_month",
                                  "top_weapons_by_hour", "top_weapons_by_month"])
def test_top_k_series_use_broadcast_semi_join(spark, sf_small, capsys, name):
    text = plan(getattr(queries, name)(spark, sf_small), capsys)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "TakeOrderedAndProject" in text


def test_cutoff_filter_reaches_a_stored_date(spark, sf_small, tmp_path, capsys):
    incidents = read_incidents(spark, sf_small)
    path = str(tmp_path / "by_month")
    write_incidents_by_month(incidents, path)
    stored = read_incidents_by_month(spark, path, incidents.schema)
    text = plan(seasonal.incidents_by_month(stored), capsys)
    assert "PushedFilters: [IsNotNull(occurred_date), LessThan(occurred_date,2022-01-01)]" in text


def test_seasonal_reports_share_one_scan(spark, sf_small, capsys):
    counts = seasonal.seasonal_counts(read_incidents(spark, sf_small))
    text = plan(counts, capsys)
    scans = set(re.findall(r"\((\d+)\) Scan parquet", text))
    assert len(scans) == 1
    assert "Expand" in text
