"""Every analysis bound to the stored tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns the analysis as a DataFrame.  Jobs that
write tables put them in a new folder under the session's work root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from blotter import tables as t
from blotter.plans import (
    addresses,
    calendar,
    demographics,
    estimates,
    jobs,
    leads,
    master,
    models,
    mo_codes,
    monthly_counts,
    outcomes,
    places,
    proximity,
    quality,
    rankings,
    seasonal,
    status,
    storage,
    trends,
)
from blotter.sources import export
from blotter.sources.reports import read_incidents
from blotter.streaming import jobs as streams
from blotter.workspace import new_run_dir


def _code(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return t.read_table(spark, data_dir, name)


# ----------------------------------------------------------- canonical table

def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the canonical typed incident table built from the stored reports."""
    return jobs.load_job(spark, t.read_reports(spark, data_dir), new_run_dir(spark, "load"))


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column feature table: id, date parts, hour, type, age, sex (X when missing), weapon (None when missing)."""
    return seasonal.incident_features(read_incidents(spark, data_dir))


def incident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 canonical rows in a fixed order."""
    return seasonal.incident_preview(read_incidents(spark, data_dir))


# ------------------------------------------------------------ seasonal

def top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common crime types."""
    return seasonal.top_crime_types(read_incidents(spark, data_dir))


def top_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common weapons, unarmed rows left out."""
    return seasonal.top_weapons(read_incidents(spark, data_dir))


def incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day."""
    return seasonal.incidents_by_hour(read_incidents(spark, data_dir))


def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per ISO weekday of occurrence."""
    return seasonal.incidents_by_weekday(read_incidents(spark, data_dir))


def incidents_by_weekday_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compatibility weekday series: dates shifted a month with overflow, Sunday first, by count."""
    return seasonal.incidents_by_weekday(read_incidents(spark, data_dir), as_written=True)


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per month of occurrence before 2022."""
    return seasonal.incidents_by_month(read_incidents(spark, data_dir))


def top_crimes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of the ten most common crime types."""
    return seasonal.top_crimes_by_hour(read_incidents(spark, data_dir))


def top_crimes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts before 2022 of the ten crime types most common over all years."""
    return seasonal.top_crimes_by_month(read_incidents(spark, data_dir))


def top_weapons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of the ten most common weapons."""
    return seasonal.top_weapons_by_hour(read_incidents(spark, data_dir))


def top_weapons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts before 2022 of the ten weapons most common over all years."""
    return seasonal.top_weapons_by_month(read_incidents(spark, data_dir))


def age_bands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts before 2022 per victim age band."""
    return seasonal.age_bands_by_month(read_incidents(spark, data_dir))


def victim_sex_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts before 2022 of female and male victims."""
    return seasonal.victim_sex_by_month(read_incidents(spark, data_dir))


# -------------------------------------------------------- demographics

def victim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total incidents, and those with a female and with a male victim."""
    return demographics.victim_counts(read_incidents(spark, data_dir))


def mean_victim_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean victim age, corrected and in its compatibility form."""
    return demographics.mean_victim_age(read_incidents(spark, data_dir))


def mean_victim_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean age of female and of male victims."""
    return demographics.mean_victim_age_by_sex(read_incidents(spark, data_dir))


def victim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated percentages of incidents with and without a female or male victim."""
    return demographics.victim_share(read_incidents(spark, data_dir))


def busiest_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten report dates with the most incidents."""
    return demographics.busiest_report_dates(read_incidents(spark, data_dir))


def busiest_armed_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten report dates with the most incidents that record a weapon code."""
    return demographics.busiest_report_dates(read_incidents(spark, data_dir), armed_only=True)


def mean_victim_age_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean victim age per area and sex, positive ages only."""
    return calendar.mean_victim_age_by_area(read_incidents(spark, data_dir))


# ------------------------------------------------------------ rankings

def safest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the fewest incidents."""
    return rankings.rank_areas(t.read_reports(spark, data_dir), ascending=True)


def busiest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the most incidents."""
    return rankings.rank_areas(t.read_reports(spark, data_dir), ascending=False)


def weapon_desc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven largest weapon-description groups, unarmed rows as one null group."""
    return rankings.weapon_desc_counts(t.read_reports(spark, data_dir))


def weapon_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven largest weapon-code groups, unarmed rows as one null group."""
    return rankings.weapon_code_counts(t.read_reports(spark, data_dir))


def top_weapons_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most common weapons at each premise type."""
    return rankings.top_weapons_by_premise(t.read_reports(spark, data_dir))


def top_crimes_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most common crime types in each area."""
    return rankings.top_crimes_per_area(read_incidents(spark, data_dir))


# ------------------------------------------------------------ MO codes

def mo_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every MO code, most frequent first."""
    return mo_codes.mo_code_counts(read_incidents(spark, data_dir))


def mo_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report and MO code token."""
    return mo_codes.mo_code_rows(read_incidents(spark, data_dir))


def mo_code_counts_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """MO code counts with their dictionary descriptions and shares."""
    return mo_codes.mo_code_counts_described(read_incidents(spark, data_dir),
                                             _code(spark, data_dir, t.MO_DICTIONARY))


def mo_codes_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports list each number of MO codes."""
    return mo_codes.mo_codes_per_report(read_incidents(spark, data_dir))


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """MO code pairs that appear together in at least ten reports."""
    return mo_codes.mo_code_pairs(read_incidents(spark, data_dir))


def top_mo_codes_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common MO codes of each crime code."""
    return mo_codes.top_mo_codes_by_crime_type(t.read_reports(spark, data_dir))


def mo_code_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of MO codes that tend to appear together (graph components)."""
    return mo_codes.mo_code_communities(read_incidents(spark, data_dir))


# ------------------------------------------------------------ quality

def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every report against the table's rules; write the quarantine and the clean rows."""
    return jobs.validate_job(spark, t.read_reports(spark, data_dir),
                             _code(spark, data_dir, t.POLICE_AREAS),
                             _code(spark, data_dir, t.CRIME_TYPES),
                             new_run_dir(spark, "validate"))


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per report number."""
    return jobs.dedupe_job(spark, t.read_reports(spark, data_dir), new_run_dir(spark, "dedupe"))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers with several rows: copies, versions and the differing columns."""
    return quality.conflicting_reports(t.read_reports(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts that disagree with the code tables' descriptions."""
    return quality.description_conflicts(t.read_reports(spark, data_dir),
                                         _code(spark, data_dir, t.POLICE_AREAS),
                                         _code(spark, data_dir, t.CRIME_TYPES),
                                         _code(spark, data_dir, t.WEAPON_TYPES))


def unknown_code_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used in reports that their code table does not list."""
    return quality.unknown_code_references(t.read_reports(spark, data_dir),
                                           _code(spark, data_dir, t.POLICE_AREAS),
                                           _code(spark, data_dir, t.CRIME_TYPES),
                                           _code(spark, data_dir, t.WEAPON_TYPES),
                                           _code(spark, data_dir, t.MO_DICTIONARY),
                                           _code(spark, data_dir, t.PREMISES))


def crime_code_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each crime code in each of the four code slots."""
    return quality.crime_code_slot_counts(t.read_reports(spark, data_dir),
                                          _code(spark, data_dir, t.CRIME_TYPES))


# ------------------------------------------------------------ calendar

def incidents_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per weekday and hour: the weekly heat map."""
    return calendar.incidents_by_weekday_hour(read_incidents(spark, data_dir))


def area_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and month, with the area name."""
    return calendar.area_monthly_counts(read_incidents(spark, data_dir),
                                        _code(spark, data_dir, t.POLICE_AREAS))


def crime_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by area, year and crime part with subtotals."""
    return calendar.crime_counts_rollup(read_incidents(spark, data_dir, "part_1_2"))


def crime_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crime type with a count column per weekday."""
    return calendar.crime_weekday_pivot(read_incidents(spark, data_dir))


def victim_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim counts over every grouping of sex, age band and crime part."""
    return calendar.victim_profile_cube(read_incidents(spark, data_dir, "part_1_2"))


def daily_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area for every day of 2020-2025, zero-filled."""
    return calendar.daily_counts_dense(read_incidents(spark, data_dir),
                                       _code(spark, data_dir, t.POLICE_AREAS))


def rolling_28day_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's incidents over the 28 days ending each day."""
    return calendar.rolling_28day_area_counts(daily_counts_dense(spark, data_dir))


def area_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days far above the area's preceding four weeks."""
    return calendar.area_daily_anomalies(daily_counts_dense(spark, data_dir))


def year_over_year_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's monthly count against the same month a year earlier."""
    return calendar.year_over_year_monthly_change(read_incidents(spark, data_dir))


def monthly_crime_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime type's monthly rank and its move since the month before."""
    return calendar.monthly_crime_rank_changes(read_incidents(spark, data_dir))


def report_delay_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from occurrence to report per crime type: count, mean, median, maximum, late share."""
    return calendar.report_delay_by_crime_type(read_incidents(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports filed at least a year after the incident."""
    return calendar.late_reports(read_incidents(spark, data_dir))


# -------------------------------------------------------------- places

def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with at least 20 distinct reports."""
    return places.repeat_locations(t.read_reports(spark, data_dir))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 0.01-degree grid cell with the cell's most common crime code."""
    return places.geo_grid_counts(t.read_reports(spark, data_dir))


def linked_incident_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reports at the same address within two days of each other."""
    return places.linked_incident_pairs(t.read_reports(spark, data_dir))


def linked_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of linked reports: connected components of links by place and time."""
    return places.linked_incident_series(t.read_reports(spark, data_dir))


def geo_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 geographic hot spots by k-means."""
    return models.geo_hotspot_clusters(t.read_reports(spark, data_dir))


# ----------------------------------------------------------- estimates

def approx_distinct_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct addresses per area."""
    return estimates.approx_distinct_locations_by_area(t.read_reports(spark, data_dir))


def approx_victim_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate victim-age quartiles and 90th percentile per area."""
    return estimates.approx_victim_age_quantiles(read_incidents(spark, data_dir))


def approx_top_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """MO codes holding a large share of all code tokens, with their counts."""
    return estimates.approx_top_mo_codes(read_incidents(spark, data_dir))


def sampled_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area estimated from a 1% sample."""
    return estimates.sampled_area_counts(t.read_reports(spark, data_dir))


# -------------------------------------------------------------- models

def weapon_use_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a held-out report involves a weapon, from a trained model."""
    return models.weapon_use_classifier(t.read_reports(spark, data_dir))


def crime_code_from_mo_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted crime code of held-out reports from their MO codes and context."""
    return models.crime_code_from_mo_classifier(t.read_reports(spark, data_dir))


def area_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's daily incident forecast for the next 28 days."""
    return models.area_daily_forecast(read_incidents(spark, data_dir),
                                      _code(spark, data_dir, t.POLICE_AREAS))


# -------------------------------------------------------------- status

def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status feed: write the current status, the updated reports and the rejects."""
    return jobs.status_job(spark, t.read_reports(spark, data_dir),
                           t.read_status_updates(spark, data_dir), new_run_dir(spark, "status"))


def report_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the master table: one clean row per report number with its current status."""
    table = master.report_master(
        t.read_reports(spark, data_dir), t.read_status_updates(spark, data_dir), _code(spark, data_dir, "police_areas"),
        _code(spark, data_dir, "crime_types"), _code(spark, data_dir, "premises"), _code(spark, data_dir, "weapon_types"))
    return jobs.master_job(spark, table, new_run_dir(spark, "master"))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's status history in two deliveries, merging the second into the first."""
    return jobs.history_job(spark, t.read_status_updates(spark, data_dir),
                            new_run_dir(spark, "history"))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often cases move from one status to another."""
    return status.status_transition_counts(t.read_status_updates(spark, data_dir))


def case_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's status at the end of 2024."""
    return status.case_status_as_of(t.read_reports(spark, data_dir),
                                    t.read_status_updates(spark, data_dir))


def arrest_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports per area and year whose current status is an arrest."""
    return status.arrest_rate_by_area(t.read_reports(spark, data_dir),
                                      t.read_status_updates(spark, data_dir))


def status_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes received since 2024 into the stored history; say what became of each interval."""
    return jobs.merge_history_job(spark, t.read_status_updates(spark, data_dir),
                                  status.utc_instant(dt.datetime(2024, 1, 1)), new_run_dir(spark, "history-merge"))


# ------------------------------------------------------- export lines

def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines; write accepted rows and the quarantine."""
    return jobs.ingest_job(t.read_lines(spark, data_dir), new_run_dir(spark, "ingest"))


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export lines as 28 string columns."""
    return export.csv_scan_strings(t.read_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export lines with column types inferred from the values."""
    return export.csv_scan_inferred(t.read_lines(spark, data_dir))


def seasonal_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal job: ingest the export and write the eleven seasonal reports."""
    return jobs.seasonal_trends_job(spark, t.read_lines(spark, data_dir),
                                    new_run_dir(spark, "seasonal"))


def victim_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics job: counts, mean ages and victim share in one row, plus the busiest dates."""
    return jobs.victim_demographics_job(spark, t.read_lines(spark, data_dir),
                                        new_run_dir(spark, "demographics"))


def mo_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MO job: every code counted over the export read as strings."""
    return jobs.mo_code_job(spark, t.read_lines(spark, data_dir), new_run_dir(spark, "mo-codes"))


def safest_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines counted by their fifth plain comma field; the eleven smallest counts."""
    return jobs.safest_areas_job(t.read_lines(spark, data_dir))


def weapon_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven most frequent plain comma fields 16 and 17 of the export lines."""
    return jobs.weapon_trends_job(t.read_lines(spark, data_dir))


# ------------------------------------------------------------- storage

def write_incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the canonical table partitioned by month and summarise each partition."""
    incidents = read_incidents(spark, data_dir)
    path = new_run_dir(spark, "incidents-by-month")
    storage.write_incidents_by_month(incidents, path)
    table = storage.read_incidents_by_month(spark, path, incidents.schema)
    return storage.partition_summary(table)


def monthly_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly counts per area, apply the export lines to them and show what changed."""
    path = new_run_dir(spark, "monthly-counts")
    monthly_counts.store_monthly_counts(read_incidents(spark, data_dir), path)
    monthly_counts.refresh_monthly_counts(export.ingest_export_lines(t.read_lines(spark, data_dir)), path)
    return monthly_counts.monthly_counts(spark, path)


# ----------------------------------------------------------- streaming

def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current status per report up to date from the feed as a stream."""
    return streams.stream_current_status(spark, t.table_path(data_dir, t.STATUS_UPDATES),
                                   new_run_dir(spark, "current-status"))


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, exactly once."""
    return streams.stream_export_ingest(spark, t.table_path(data_dir, t.LINES),
                                  new_run_dir(spark, "export-ingest"))


def stream_status_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly status-change counts from the feed as a stream, late changes dropped."""
    return streams.stream_status_change_counts(spark, t.table_path(data_dir, t.STATUS_UPDATES),
                                         new_run_dir(spark, "status-changes"))


def stream_area_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running incident counts per area and report day from the reports as a stream."""
    return streams.stream_area_daily_counts(spark, t.table_path(data_dir, t.REPORTS),
                                      new_run_dir(spark, "area-daily"))


def stream_mo_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running MO code counts from the reports as a stream."""
    return streams.stream_mo_code_counts(spark, t.table_path(data_dir, t.REPORTS),
                                   new_run_dir(spark, "mo-codes-stream"))


def stream_quiet_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases without a status change for 90 days, from the feed as a stream."""
    return streams.stream_quiet_cases(spark, t.table_path(data_dir, t.STATUS_UPDATES),
                                      new_run_dir(spark, "quiet-cases"))


def stream_status_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose status changes repeatedly within days, from the feed as a stream."""
    return streams.stream_status_change_bursts(spark, t.table_path(data_dir, t.STATUS_UPDATES),
                                               new_run_dir(spark, "status-bursts"))


# ------------------------------------------------------ weekly briefing

def area_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and week: incidents, the top crime type and the change from the week before."""
    return calendar.area_weekly_report(read_incidents(spark, data_dir))


def premise_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premise types ranked by incidents per distinct address."""
    return places.premise_risk_ranking(t.read_reports(spark, data_dir),
                                       _code(spark, data_dir, t.PREMISES))


# ------------------------------------------------------------ outcomes

def clearance_by_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per month, and how many led to an arrest within 30, 90 and 365 days."""
    return outcomes.clearance_by_report_month(t.read_reports(spark, data_dir),
                                              t.read_status_updates(spark, data_dir))


def crime_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few addresses hold a quarter and a half of each year's reports."""
    return outcomes.crime_concentration_by_year(t.read_reports(spark, data_dir))


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, stray spaces and the most frequent value of each report column."""
    return outcomes.incident_column_profile(t.read_reports(spark, data_dir))


def time_to_arrest_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cases of each crime type stay without an arrest, open ones included."""
    return outcomes.time_to_arrest_by_crime_type(t.read_reports(spark, data_dir), t.read_status_updates(spark, data_dir))


# ------------------------------------------- leads, places and patterns

def mo_leads_for_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open case, the solved case of the same crime type with the most similar MO codes."""
    return leads.mo_leads_for_open_cases(t.read_reports(spark, data_dir), t.read_status_updates(spark, data_dir))


def near_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime type, how often a crime is followed by another one nearby within two weeks."""
    return proximity.near_repeat_rates(t.read_reports(spark, data_dir))


def crime_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where crimes of one type crowd together, whatever their shape."""
    return proximity.crime_density_clusters(t.read_reports(spark, data_dir))


def misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that differ by one letter in a name."""
    return addresses.misspelt_addresses(t.read_reports(spark, data_dir))


def approx_distinct_locations_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many addresses had incidents in each twelve months, from stored daily sketches."""
    path = new_run_dir(spark, "daily-locations")
    addresses.write_daily_locations(read_incidents(spark, data_dir, "location"), path)
    return addresses.distinct_locations(spark, path)


def frequent_mo_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more MO codes that keep occurring together."""
    return mo_codes.frequent_mo_code_sets(t.read_reports(spark, data_dir))


# -------------------------------------------------------------- trends

def area_weekly_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each area's weekly number of incidents shifted to a new level."""
    return trends.area_weekly_change_points(read_incidents(spark, data_dir), _code(spark, data_dir, t.POLICE_AREAS))


def seasonally_adjusted_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime type's monthly incidents without their yearly rhythm."""
    return trends.seasonally_adjusted_crimes(read_incidents(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per month as reported, and as expected once late reports are in."""
    return trends.late_report_nowcast(read_incidents(spark, data_dir))


def hotspot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's crime last year's hot spots would have foretold."""
    return trends.hotspot_backtest(read_incidents(spark, data_dir, "lat", "lon").withColumnRenamed("incident_id", "dr_no"))
