"""Reference query (DuckDB) for the seasonal job: the eleven seasonal
reports over the accepted export lines, stacked in long form."""

from blotter.plans import seasonal_sql
from blotter.plans.oracle_common import INCIDENTS_CTE, canonical_select
from blotter.sources.export_sql import PARSED_LINES_CTE

# The canonical incidents of the accepted export lines, as a CTE that the
# seasonal reference queries can start with instead of the report table's.
LINE_INCIDENTS_CTE = PARSED_LINES_CTE + f"""
, incidents AS (SELECT {canonical_select(dr_no="TRY_CAST(dr_no AS BIGINT)")} FROM strings)
"""


def _over_lines(report_sql: str) -> str:
    return LINE_INCIDENTS_CTE + report_sql[len(INCIDENTS_CTE):]


_PARTS = [
    ("top_crime_types", "NULL", "crime_desc", seasonal_sql.TOP_CRIME_TYPES),
    ("top_weapons", "NULL", "weapon_desc", seasonal_sql.TOP_WEAPONS),
    ("incidents_by_hour", "CAST(hour AS VARCHAR)", "NULL", seasonal_sql.INCIDENTS_BY_HOUR),
    ("incidents_by_weekday", "CAST(weekday AS VARCHAR)", "NULL", seasonal_sql.INCIDENTS_BY_WEEKDAY),
    ("incidents_by_month", "year_month", "NULL", seasonal_sql.INCIDENTS_BY_MONTH),
    ("top_crimes_by_hour", "CAST(hour AS VARCHAR)", "crime_desc", seasonal_sql.TOP_CRIMES_BY_HOUR),
    ("top_crimes_by_month", "year_month", "crime_desc", seasonal_sql.TOP_CRIMES_BY_MONTH),
    ("top_weapons_by_hour", "CAST(hour AS VARCHAR)", "weapon_desc", seasonal_sql.TOP_WEAPONS_BY_HOUR),
    ("top_weapons_by_month", "year_month", "weapon_desc", seasonal_sql.TOP_WEAPONS_BY_MONTH),
    ("age_bands_by_month", "year_month", "age_band", seasonal_sql.AGE_BANDS_BY_MONTH),
    ("victim_sex_by_month", "year_month", "victim_sex", seasonal_sql.VICTIM_SEX_BY_MONTH),
]

SEASONAL_TRENDS_JOB = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST({bucket} AS VARCHAR) AS bucket, "
    f"CAST({series} AS VARCHAR) AS series, n FROM ({_over_lines(sql)})"
    for name, bucket, series, sql in _PARTS)
