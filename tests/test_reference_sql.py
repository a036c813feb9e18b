"""Every report with a reference query: the Spark result equals the
DuckDB result on the sf0.01 tables and on the odd tables (nulls, repeated
rows, repeated keys)."""

import pytest

from blotter import queries
from blotter.plans import (
    jobs_sql,
    storage_sql,
    calendar_sql,
    demographics_sql,
    leads_sql,
    master_sql,
    mo_codes_sql,
    outcomes_sql,
    places_sql,
    proximity_sql,
    quality_sql,
    rankings_sql,
    status_sql,
    trends_sql,
)
from blotter.sources import export_sql
from conftest import assert_matches_sql

CASES = [
    ("victim_counts", demographics_sql.VICTIM_COUNTS, False),
    ("mean_victim_age", demographics_sql.MEAN_VICTIM_AGE, False),
    ("mean_victim_age_by_sex", demographics_sql.MEAN_VICTIM_AGE_BY_SEX, True),
    ("victim_share", demographics_sql.VICTIM_SHARE, False),
    ("busiest_report_dates", demographics_sql.BUSIEST_REPORT_DATES, True),
    ("busiest_armed_report_dates", demographics_sql.BUSIEST_ARMED_REPORT_DATES, True),
    ("mean_victim_age_by_area", demographics_sql.MEAN_VICTIM_AGE_BY_AREA, False),
    ("safest_areas", rankings_sql.SAFEST_AREAS, True),
    ("busiest_areas", rankings_sql.BUSIEST_AREAS, True),
    ("weapon_desc_counts", rankings_sql.WEAPON_DESC_COUNTS, True),
    ("weapon_code_counts", rankings_sql.WEAPON_CODE_COUNTS, True),
    ("top_weapons_by_premise", rankings_sql.TOP_WEAPONS_BY_PREMISE, False),
    ("top_crimes_per_area", rankings_sql.TOP_CRIMES_PER_AREA, False),
    ("mo_code_counts", mo_codes_sql.MO_CODE_COUNTS, True),
    ("mo_code_rows", mo_codes_sql.MO_CODE_ROWS, False),
    ("mo_code_counts_described", mo_codes_sql.MO_CODE_COUNTS_DESCRIBED, False),
    ("mo_codes_per_report", mo_codes_sql.MO_CODES_PER_REPORT, True),
    ("mo_code_pairs", mo_codes_sql.MO_CODE_PAIRS, False),
    ("top_mo_codes_by_crime_type", mo_codes_sql.TOP_MO_CODES_BY_CRIME_TYPE, False),
    ("incidents_by_weekday_hour", calendar_sql.INCIDENTS_BY_WEEKDAY_HOUR, False),
    ("area_monthly_counts", calendar_sql.AREA_MONTHLY_COUNTS, False),
    ("crime_counts_rollup", calendar_sql.CRIME_COUNTS_ROLLUP, False),
    ("crime_weekday_pivot", calendar_sql.CRIME_WEEKDAY_PIVOT, False),
    ("victim_profile_cube", calendar_sql.VICTIM_PROFILE_CUBE, False),
    ("daily_counts_dense", calendar_sql.DAILY_COUNTS_DENSE, False),
    ("rolling_28day_area_counts", calendar_sql.ROLLING_28DAY_AREA_COUNTS, False),
    ("area_daily_anomalies", calendar_sql.AREA_DAILY_ANOMALIES, False),
    ("year_over_year_monthly_change", calendar_sql.YEAR_OVER_YEAR_MONTHLY_CHANGE, False),
    ("monthly_crime_rank_changes", calendar_sql.MONTHLY_CRIME_RANK_CHANGES, False),
    ("report_delay_by_crime_type", calendar_sql.REPORT_DELAY_BY_CRIME_TYPE, False),
    ("late_reports", calendar_sql.LATE_REPORTS, False),
    ("area_weekly_report", calendar_sql.AREA_WEEKLY_REPORT, False),
    ("validate_incidents", quality_sql.VALIDATE_INCIDENTS, False),
    ("conflicting_reports", quality_sql.CONFLICTING_REPORTS, False),
    ("description_conflicts", quality_sql.DESCRIPTION_CONFLICTS, False),
    ("unknown_code_references", quality_sql.UNKNOWN_CODE_REFERENCES, False),
    ("crime_code_slot_counts", quality_sql.CRIME_CODE_SLOT_COUNTS, False),
    ("apply_status_updates", status_sql.APPLY_STATUS_UPDATES, False),
    ("report_master_job", master_sql.REPORT_MASTER, False),
    ("status_history", status_sql.STATUS_HISTORY, False),
    ("status_transition_counts", status_sql.STATUS_TRANSITION_COUNTS, False),
    ("case_status_as_of", status_sql.CASE_STATUS_AS_OF, False),
    ("arrest_rate_by_area", status_sql.ARREST_RATE_BY_AREA, False),
    ("repeat_locations", places_sql.REPEAT_LOCATIONS, False),
    ("geo_grid_counts", places_sql.GEO_GRID_COUNTS, False),
    ("linked_incident_pairs", places_sql.LINKED_INCIDENT_PAIRS, False),
    ("linked_incident_series", places_sql.LINKED_INCIDENT_SERIES, False),
    ("mo_code_communities", mo_codes_sql.MO_CODE_COMMUNITIES, False),
    ("premise_risk_ranking", places_sql.PREMISE_RISK_RANKING, False),
    ("clearance_by_report_month", outcomes_sql.CLEARANCE_BY_REPORT_MONTH, False),
    ("crime_concentration_by_year", outcomes_sql.CRIME_CONCENTRATION_BY_YEAR, False),
    ("incident_column_profile", outcomes_sql.INCIDENT_COLUMN_PROFILE, False),
    ("time_to_arrest_by_crime_type", outcomes_sql.TIME_TO_ARREST_BY_CRIME_TYPE, False),
    ("mo_leads_for_open_cases", leads_sql.MO_LEADS_FOR_OPEN_CASES, False),
    ("near_repeat_rates", proximity_sql.NEAR_REPEAT_RATES, False),
    ("crime_density_clusters", proximity_sql.CRIME_DENSITY_CLUSTERS, False),
    ("frequent_mo_code_sets", mo_codes_sql.FREQUENT_MO_CODE_SETS, False),
    ("seasonally_adjusted_crimes", trends_sql.SEASONALLY_ADJUSTED_CRIMES, False),
    ("late_report_nowcast", trends_sql.LATE_REPORT_NOWCAST, False),
    ("hotspot_backtest", trends_sql.HOTSPOT_BACKTEST, False),
    ("csv_scan_strings", export_sql.CSV_SCAN_STRINGS, False),
    ("ingest_export_lines", export_sql.INGEST_EXPORT_LINES, False),
    ("mo_code_job", export_sql.MO_CODE_JOB, False),
    ("safest_areas_job", export_sql.SAFEST_AREAS_JOB, True),
    ("weapon_trends_job", export_sql.WEAPON_TRENDS_JOB, False),
    ("victim_demographics_job", export_sql.VICTIM_DEMOGRAPHICS_JOB, False),
    ("seasonal_trends_job", jobs_sql.SEASONAL_TRENDS_JOB, False),
    ("write_incidents_by_month", storage_sql.WRITE_INCIDENTS_BY_MONTH, False),
]


@pytest.mark.parametrize("name,sql,in_order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, in_order):
    data_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(df, sql, data_dir, ordered=in_order)
